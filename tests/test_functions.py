import math
from bisect import bisect_left, bisect_right
from datetime import UTC, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from cartcast.functions.bins import Grid
from cartcast.functions.draws import ticket
from cartcast.functions.metrics import softplus
from cartcast.functions.text import format_decimal
from cartcast.functions.times import truncate_to_hour, extract_time_parts, utc_date
from tests.support import assert_same_rows, create_dataframe, collect_rows


def evaluate_expressions(spark, values, data_type, *exprs):
    return collect_rows(
        create_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        ).select(*exprs)
    )


def test_time_parts_are_utc_before_and_after_epoch(spark):
    rng = Random(1)
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    offsets = [-0.5, 0, *(rng.uniform(-2e9, 3e9) for _ in range(99))]
    times = [epoch + timedelta(seconds=seconds) for seconds in offsets]
    actual = evaluate_expressions(
        spark,
        times,
        "timestamp",
        *extract_time_parts("x").values(),
        utc_date("x"),
        truncate_to_hour("x"),
    )
    assert actual == [
        (
            t.day,
            t.hour,
            t.minute,
            t.weekday(),
            t.date(),
            t.replace(minute=0, second=0, microsecond=0),
        )
        for t in times
    ]


def test_format_decimal_uses_shortest_form_without_exponent(spark):
    rng = Random(2)
    values = [
        0.0,
        -0.0,
        10.0,
        49.95,
        0.1 + 0.2,
        1e-3,
        1e-7,
        1e7,
        3e9 + 5,
        12_345_678.9,
        2e23,
        2.0**53,
        -math.inf,
    ]
    for _ in range(3_000):
        values.append(
            float(f"{rng.uniform(-9, 9):.{rng.randrange(17)}f}e{rng.randint(-25, 15)}")
        )
    expected = [(np.format_float_positional(value, trim="0"),) for value in values]
    assert (
        evaluate_expressions(
            spark, [*values, None, math.nan], "double", format_decimal(col("x"))
        )
        == expected + [("nan",)] * 2
    )


@pytest.mark.parametrize("bins", [20, 499])
def test_binning_at_and_near_bin_edges(spark, bins):
    edges = [index * (1 / bins) for index in range(bins)] + [1.0]
    values = [math.nextafter(edge, toward) for edge in edges for toward in (0, edge, 1)]
    grid, x = Grid.unit(bins), col("x")
    index_exprs = (
        grid.last_edge_reached(x),
        grid.left_closed_bin(x),
        grid.right_closed_bin(x),
    )
    actual = evaluate_expressions(spark, values, "double", *index_exprs)
    inner = edges[1:-1]
    assert actual == [
        (bisect_right(edges, v) - 1, bisect_right(inner, v), bisect_left(inner, v))
        for v in values
    ]


def test_softplus_does_not_overflow(spark):
    actual = evaluate_expressions(spark, [-1e4, 0.0, 1e4], "double", softplus(col("x")))
    assert_same_rows(actual, [(0.0,), (math.log(2),), (1e4,)])


def test_similar_composite_keys_hash_differently(spark):
    keys = [("a|b", "c"), ("a", "b|c"), (None, "a"), ("a", None), ("", "a"), ("a", "")]
    hashes_df = create_dataframe(spark, keys, "x string, y string").select(
        ticket(["x", "y"], 1, "test")
    )
    assert hashes_df.distinct().count() == len(keys)
