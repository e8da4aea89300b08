import math
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql.functions import desc

from cartcast.operators import splitting
from cartcast.operators.splitting import sample_rows, train_test_split, with_folds
from tests.support import assert_same_rows, get_executed_plan


@pytest.mark.parametrize("count", [0, 1, 3, 10, 50_003])
def test_split_and_fold_sizes_are_exact(spark, count):
    result = (
        with_folds(train_test_split(spark.range(count), ["id"]), ["id"])
        .toArrow()
        .to_pydict()
    )
    assert result["split"].count("test") == math.ceil(count / 4)
    for repeat in range(3):
        sizes = Counter(folds[repeat] for folds in result["folds"])
        assert [sizes[fold] for fold in range(4)] == [
            count // 4 + (fold < count % 4) for fold in range(4)
        ]


def test_assignment_is_independent_of_row_order_and_partitioning(spark):
    def assign_splits(df):
        return with_folds(train_test_split(df, ["id"]), ["id"])

    assert_same_rows(
        assign_splits(spark.range(0, 999, 1, 1)),
        assign_splits(spark.range(999).orderBy(desc("id")).repartition(7)),
    )


def test_splits_and_folds_are_independent_across_repeats_and_seeds(spark):
    df = train_test_split(spark.range(20_000), ["id"], seed=41).withColumnRenamed(
        "split", "other_split"
    )
    df = with_folds(train_test_split(df, ["id"]), ["id"]).where("split = 'test'")
    overlaps = [
        "folds[0] = folds[1]",
        "folds[1] = folds[2]",
        "folds[0] = 0",
        "other_split = 'test'",
        "id < 5000",
    ]
    fractions = df.selectExpr(*(f"avg(int({overlap}))" for overlap in overlaps)).first()
    assert list(fractions) == pytest.approx([0.25] * len(overlaps), abs=0.025)


def test_rows_with_same_key_get_same_split(spark):
    df = train_test_split(spark.range(300).selectExpr("id DIV 7 AS key"), ["key"])
    assert df.distinct().count() == df.select("key").distinct().count()


def test_splitting_does_not_shuffle(spark):
    assert "Exchange" not in get_executed_plan(
        with_folds(train_test_split(spark.range(100), ["id"]), ["id"])
    )


@pytest.mark.parametrize(
    ("count", "expected"),
    [(0, 0), (1_500, 1_500), (9_000, 2_000), (20_010, 2_001), (30_001, 3_001)],
)
def test_sample_size(spark, count, expected):
    assert (
        sample_rows(spark.range(count), ["id"], fraction=0.1, at_least=2_000).count()
        == expected
    )


@pytest.mark.parametrize(
    "copies, sizes",
    [(1, [15_001, 15_001, 15_001, 15_000]), (3, [15_000, 15_000, 15_003, 15_000])],
)
def test_fold_assignment_takes_two_passes_even_with_duplicate_keys(
    spark, copies, sizes
):
    df = spark.range(60_003).selectExpr(f"nullif(id DIV {copies}, 7) AS key")
    with patch.object(
        splitting, "_count_prefixes", wraps=splitting._count_prefixes
    ) as count_prefixes_spy:
        folds_df = splitting.repeated_kfold(df, ["key"])
    assert count_prefixes_spy.call_count == 2
    assert [
        size
        for *_, size in sorted(folds_df.groupBy("repeat_no", "fold").count().collect())
    ] == sizes * 3
