"""Check that skew handling detects hot keys, balances their rows across partitions and keeps results exact."""

from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from cartcast.operators import skew
from cartcast.operators.ordering import (
    exact_quantiles,
    with_row_index,
    with_running_totals,
    sort_rows,
)
from tests.support import (
    assert_same_rows,
    configured,
    get_executed_plan,
    create_dataframe,
)

NUM_ROWS = 90_000
CLUSTER_LIKE_CONF = {
    skew.HOT_KEY_ROWS: "2000",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows have key 0 and all other keys are unique."""
    with configured(spark, CLUSTER_LIKE_CONF):
        yield spark.range(0, NUM_ROWS, 1, 32).selectExpr(
            "id", "if(id % 3 = 0, 0, id) AS key"
        )


def get_max_partition_fraction(df) -> float:
    sizes = (
        df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
    )
    return max(sizes.to_pylist()) / NUM_ROWS


def test_only_frequent_keys_are_hot(skewed):
    hot_keys, hot_ids = skew.find_hot_keys(skewed, ["key"], ["id"])
    assert not hot_ids
    assert [
        row.key
        for row in skewed.where(hot_keys.is_hot).select("key").distinct().collect()
    ] == [0]


def test_salt_count_scales_with_key_frequency_and_shuffle_partitions(spark, skewed):
    def get_salt_count() -> int:
        [count] = skew.resolve_hot_keys(skewed.coalesce(2), ["key"]).salts.values()
        return count

    assert get_salt_count() == pytest.approx(1_000 / 3, rel=0.1)
    with configured(spark, {"spark.sql.shuffle.partitions": "500"}):
        assert get_salt_count() == pytest.approx(2_000 / 3, rel=0.1)


def test_hash_collision_with_hot_key_loses_no_rows(spark):
    df = create_dataframe(
        spark, [(5, None)] * 20 + [(None, 5)] * 3, "one long, other long"
    )
    with configured(spark, {skew.HOT_KEY_ROWS: "8"}):
        hot_keys = skew.resolve_hot_keys(df, df.columns)
    assert hot_keys
    assert_same_rows(
        hot_keys.route(df, lambda subset: subset, lambda subset: subset), df
    )


def test_salted_join_rejects_hot_keys_for_other_columns(skewed):
    with pytest.raises(ValueError, match="not for"):
        skew.salted_join(skewed, skewed, ["key"], hot=skew.HotKeys(("id",)))


def test_salted_join_balances_duplicate_rows(spark, skewed):
    keys_df = skewed.select("key")
    lookup_df = spark.range(NUM_ROWS).selectExpr("id AS key", "id + 1 AS value")
    joined_df = skew.salted_join(keys_df, lookup_df, ["key"])
    assert get_max_partition_fraction(keys_df.join(lookup_df, "key")) > 1 / 3
    assert get_max_partition_fraction(joined_df) < 0.15
    assert joined_df.where("value = key + 1").count() == joined_df.count() == NUM_ROWS


def test_row_index_for_hot_key_is_balanced_and_exact(skewed):
    indexed_df = with_row_index(skewed, ["key"], ["id"], "position")
    assert get_max_partition_fraction(indexed_df) < 0.1
    assert indexed_df.where("position = if(key = 0, id DIV 3, 0)").count() == NUM_ROWS


def test_group_totals_for_hot_key_are_balanced_and_exact(skewed):
    totals_df = skew.with_group_totals(skewed, {("key",): {"size": F.count("*")}})
    assert get_max_partition_fraction(totals_df) < 0.15
    assert (
        totals_df.where(f"size = if(key = 0, {NUM_ROWS // 3}, 1)").count() == NUM_ROWS
    )


def test_sort_balances_ties_across_partitions(skewed):
    sorted_df = sort_rows(skewed, ["key"])
    keys = sorted_df.toArrow()["key"].to_pylist()
    assert keys == sorted(keys) and get_max_partition_fraction(sorted_df) < 0.15


def test_lookup_is_broadcast_only_within_byte_limit(spark, skewed):
    def get_join_plan(text_length: int) -> str:
        lookup_df = spark.range(10).selectExpr(
            "id AS key", f"struct(repeat('x', {text_length})) AS nested"
        )
        return get_executed_plan(
            skew.lookup_join(skewed.where("id < 10"), lookup_df, ["key"])
        )

    with configured(spark, {skew.BROADCAST_BYTES: "1000"}):
        assert "Broadcast" in get_join_plan(5) and "Broadcast" not in get_join_plan(500)


def test_running_totals_match_reference(spark, either_plan):
    rng = Random(3)
    rows = [
        (rng.choice([None, None, "", "a", "a", "a", str(n)]), n, rng.randrange(4))
        for n in range(300)
    ]
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    expected = []
    for group_rows in groups.values():
        weights = [weight for *_, weight in group_rows]
        for row, running_total, next_weight in zip(
            group_rows, accumulate(weights), [*weights[1:], None]
        ):
            expected.append((*row, running_total, sum(weights), next_weight))
    df = create_dataframe(
        spark, rng.sample(rows, len(rows)), "key string, place long, weight long"
    )
    assert_same_rows(with_running_totals(df, ["key"], ["place"], ["weight"]), expected)


def test_quantiles_match_numpy_for_groups_of_any_size(spark, either_plan):
    rng = np.random.default_rng(4)
    groups = {
        "smooth": rng.normal(size=40_001),
        "tied": rng.integers(0, 3, 15_000) / 2,
        "gap at the median": np.concatenate([rng.random(6_000), rng.random(6_000) + 9]),
        None: rng.random(50),
        "lone": np.array([-2.5]),
    }
    quantiles = {"low": 0, "q1": 0.25, "median": 0.5, "near median": 0.5005, "high": 1}
    df = create_dataframe(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x double",
    )
    expected = [
        (key, len(x), x.mean(), *np.quantile(x, list(quantiles.values())))
        for key, x in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["key"], "x", quantiles), expected, tolerance=1e-12
    )


@pytest.mark.parametrize(("limit", "most"), [("0", 10_000), ("32000", 200)])
def test_bloom_prefilter_has_no_false_negatives_at_any_size(spark, limit, most):
    df = spark.range(10_000).selectExpr("id", "nullif(id, 0) AS key")
    with configured(spark, {skew.BROADCAST_BYTES: limit}):
        matched_ids = [
            row.id
            for row in skew.bloom_prefilter(
                df, df.where("id % 100 = 0"), ["key"]
            ).collect()
        ]
    assert (
        set(range(0, 10_000, 100)) <= set(matched_ids)
        and len(set(matched_ids)) == len(matched_ids) <= most
    )
