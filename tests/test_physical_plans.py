"""Tests for physical plan properties that determine job performance at scale."""

import re

import pytest

from cartcast.operators.dataset import (
    features_at_cart_time,
    build_session_product_dataset,
)
from cartcast.operators.distributions import score_histogram
from cartcast.operators.evaluation import filter_valid_scores
from cartcast.operators.events import SESSION_KEY, labelled_events
from cartcast.operators.skew import HOT_KEY_ROWS, resolve_hot_keys
from cartcast.queries import evaluation, explanation, exploration, labelling, scoring
from cartcast.schemas import FEATURE_ROWS
from cartcast.sources.tables import read_splits, read_table, write_splits
from tests.support import assert_same_rows, configured, get_executed_plan, run_sql


@pytest.fixture(autouse=True)
def no_automatic_broadcast(spark):
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (labelling.labelled_events, 1),
        (labelling.features_at_cart_time, 1),
        (exploration.session_table, 1),
        (evaluation.calibration_curve, 1),
        (evaluation.roc_auc, 2),
        (evaluation.best_f1_threshold, 2),
        (explanation.explain_rows, 1),
    ],
)
def test_single_scan_and_expected_shuffle_count(spark, shop_dir, query, expected):
    plan = get_executed_plan(query(spark, shop_dir))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, expected)


@pytest.mark.parametrize(
    ("table", "operator", "scans"),
    [
        ("shop_events", labelled_events, 3),
        ("shop_events", features_at_cart_time, 3),
        (
            "score_log",
            lambda scores: score_histogram(filter_valid_scores(scores), ["model_name"]),
            4,
        ),
    ],
)
def test_total_scan_count_with_hot_keys(spark, shop_dir, table, operator, scans):
    df = read_table(spark, shop_dir, table)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    with configured(spark, {HOT_KEY_ROWS: "500"}):
        operator(df.mapInArrow(count_rows, df.schema)).collect()
    assert rows_scanned.value == scans * df.count()


def test_labelling_scales_partitions_with_log_size_and_sorts_once(spark, shop_dir):
    with configured(spark, {HOT_KEY_ROWS: "5000", "spark.cartcast.sortRows": "1000"}):
        labelled_df = labelling.labelled_events(spark, shop_dir)
    assert labelled_df.rdd.getNumPartitions() == pytest.approx(
        labelled_df.count() / 1_000, rel=0.25
    )
    assert len(re.findall(r"\bSort \[", get_executed_plan(labelled_df))) == 1
    assert_same_rows(labelled_df, run_sql(shop_dir, labelling.LABELLED_EVENTS_SQL))


def test_hot_key_filter_is_pushed_down(spark, shop_dir):
    events_df = read_table(spark, shop_dir, "shop_events")
    with configured(spark, {HOT_KEY_ROWS: "1000"}):
        assert "EqualTo(user_session," in get_executed_plan(
            resolve_hot_keys(events_df, SESSION_KEY).hot_rows(events_df)
        )


def test_dataset_prunes_columns_of_view_events(spark, shop_dir):
    plan = get_executed_plan(
        build_session_product_dataset(read_table(spark, shop_dir, "shop_events"))
    )
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "event_time:timestamp,event_type:string,user_session:string",
        "event_type:string,product_id:bigint,user_session:string",
    ]
    assert "EqualTo(event_type,view)" in plan and count_shuffles(plan) == 5
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop|Broadcast", plan)


@pytest.mark.parametrize(
    "query",
    [
        scoring.saved_model_pr_sweep,
        scoring.saved_model_metrics_by_category,
        scoring.recount_node_cover,
        explanation.explain_rows,
        explanation.shap_probability,
        explanation.shap_by_outcome,
    ],
)
def test_model_udf_runs_once_with_split_filter_pushed_down(spark, shop_dir, query):
    plan = get_executed_plan(query(spark, shop_dir))
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan
    assert "EqualTo(split," in plan


def test_reading_one_split_prunes_partitions(spark, odd_dir, tmp_path):
    write_splits(read_table(spark, odd_dir, "feature_rows"), f"{tmp_path}/sets")
    plan = get_executed_plan(
        read_splits(spark, f"{tmp_path}/sets", "test", FEATURE_ROWS)
    )
    assert re.search(r"PartitionFilters: \[.*split#\d+ = test", plan)
