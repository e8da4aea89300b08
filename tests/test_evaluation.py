"""Tests for evaluation metrics against hand-computed values, reference calculations and approximation error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from cartcast.operators import evaluation, sketches
from cartcast.operators.calibration import calibration_curve, recalibrate_scores
from cartcast.operators.distributions import score_histogram, score_stats_by_class
from cartcast.operators.ordering import exact_quantiles
from cartcast.queries import evaluation as score_queries
from cartcast.queries import exploration
from tests.support import assert_same_rows, create_dataframe, run_sql, collect_rows

SCORED_SCHEMA = "model_name string, label long, score double"


@pytest.fixture(scope="module")
def tiny(spark):
    return create_dataframe(
        spark,
        [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.5), (0, 0.3), (0, 0.0)],
        "label long, score double",
    )


def test_score_at_threshold_is_positive_only_when_inclusive(tiny):
    assert collect_rows(evaluation.confusion_counts(tiny, inclusive=True)) == [
        (3, 1, 0, 2)
    ]
    assert_same_rows(
        evaluation.precision_recall_f1(tiny), [(2, 1, 1, *[2 / 3] * 3, *["66.7%"] * 3)]
    )


def test_pr_and_roc_curves_for_ungrouped_scores(tiny, either_plan):
    duplicated_df = tiny.union(tiny)
    assert_same_rows(
        evaluation.pr_curve(duplicated_df).select("recall", "precision"),
        [
            (0.0, 1.0),
            (1 / 3, 1.0),
            (2 / 3, 2 / 3),
            (1.0, 3 / 4),
            (1.0, 3 / 5),
            (1.0, 1 / 2),
        ],
    )
    corner_points = [(0.0, 0.0), (0.0, 1 / 3), (1 / 3, 2 / 3), (1 / 3, 1.0), (1.0, 1.0)]
    assert_same_rows(
        evaluation.roc_curve(duplicated_df).select("fpr", "tpr"), corner_points
    )
    full_curve_df = evaluation.roc_curve(duplicated_df, drop_intermediate=False)
    assert_same_rows(full_curve_df.select("fpr", "tpr"), [*corner_points, (2 / 3, 1.0)])
    assert_same_rows(evaluation.roc_auc(duplicated_df), [(6, 6, 5 / 6)])


def test_threshold_sweep_stops_at_max_score(tiny):
    assert sorted(
        row.step for row in evaluation.pr_threshold_sweep(tiny).collect()
    ) == list(range(450))


def test_calibration_assigns_boundary_score_to_lower_bin(tiny):
    curve_df = calibration_curve(tiny).select("bin", "positive_rate")
    assert_same_rows(curve_df, [(0, 0.0), (5, 0.0), (9, 1.0), (15, 0.5), (17, 1.0)])


def test_score_distributions_by_class(tiny):
    assert_same_rows(
        score_stats_by_class(tiny), [(0, 3, 1.1 / 3, 0.3), (1, 3, 2.2 / 3, 0.8)]
    )
    assert_same_rows(
        score_histogram(tiny, bins=2),
        [
            (0, 0, 2, 0.0, 0.4, 2),
            (0, 1, 2, 0.4, 0.8, 1),
            (1, 0, 2, 0.5, 0.7, 1),
            (1, 1, 2, 0.7, 0.9, 2),
        ],
    )


def generate_edge_case_predictions(
    size: int,
) -> dict[str | None, tuple[np.ndarray, np.ndarray]]:
    """Return synthetic (labels, scores) arrays keyed by model name."""
    rng = np.random.default_rng(5)
    margins = rng.normal(size=size)
    labels = (rng.random(size) < 1 / (1 + np.exp(-2 * margins))).astype(int)
    return {
        "overconfident": (labels, 1 / (1 + np.exp(-30 * margins))),
        "narrow": (labels, 0.9 + margins / 1e3),
        "tiny": (labels, np.exp(margins - 40)),
        "coarse": (labels, np.round(1 / (1 + np.exp(-margins)) * 4) / 4),
        "inverted": (labels, 1.0 - labels),
        None: (labels, np.full(size, 0.7)),
        "no purchases": (0 * labels, rng.random(size)),
        "one row": (np.array([1]), np.array([0.0])),
        "three rows": (np.array([1, 0, 0]), np.array([0.5, 0.5, 0.1])),
    }


def create_scored_df(spark, predictions):
    return create_dataframe(
        spark,
        [
            (name, *row)
            for name, columns in predictions.items()
            for row in zip(*columns)
        ],
        SCORED_SCHEMA,
    )


def test_recalibration_converges_to_minimum(spark, either_plan):
    predictions = generate_edge_case_predictions(1_500)
    fits = recalibrate_scores(
        create_scored_df(spark, predictions), ["model_name"]
    ).collect()
    assert len(fits) == len(predictions)
    for fit in fits:
        labels, scores = predictions[fit.model_name]
        clipped = np.clip(scores, 1e-6, 1 - 1e-6)
        logits = np.log(clipped / (1 - clipped))
        calibrated = 1 / (1 + np.exp(-(fit.slope * logits + fit.intercept)))
        # The L2 penalty makes the objective 1-strongly convex, so the gradient norm bounds the distance to the minimum.
        assert (
            math.hypot(
                (calibrated - labels) @ logits + fit.slope,
                (calibrated - labels).sum() + fit.intercept,
            )
            < 1e-7
        )
        losses = [
            -np.log(np.where(labels == 1, probs, 1 - probs)).mean()
            for probs in (clipped, calibrated)
        ]
        assert [fit.num_rows, fit.log_loss_before, fit.log_loss_after] == pytest.approx(
            [len(logits), *losses], abs=1e-7
        )


def test_approx_roc_auc_is_accurate_for_clustered_or_tied_scores(spark):
    predictions = generate_edge_case_predictions(6_000)
    auc_rows = sketches.approx_roc_auc(
        create_scored_df(spark, predictions), ["model_name"]
    ).collect()
    assert len(auc_rows) == len(predictions)
    for row in auc_rows:
        labels, scores = predictions[row.model_name]
        positive_scores = scores[labels == 1]
        negative_scores = scores[labels == 0]
        assert (row.positives, row.negatives) == (
            len(positive_scores),
            len(negative_scores),
        )
        if len(positive_scores) and len(negative_scores):
            assert row.auc == pytest.approx(
                (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2,
                abs=0.001,
            )
        else:
            assert row.auc is None


def assert_within_rank_bounds(values, percentile, count, estimate):
    target_rank = percentile / 100 * len(values)
    rank_tolerance = 0.001 * len(values) + 1
    assert count == len(values) and estimate in values
    assert sum(value < estimate for value in values) <= target_rank + rank_tolerance
    assert sum(value <= estimate for value in values) >= target_rank - rank_tolerance


@pytest.mark.parametrize("value", ["id", "id * 7919 % 400000"], ids=["sorted", "mixed"])
def test_quantiles_across_many_partitions(spark, value):
    df = spark.range(0, 400_000, 1, 150).selectExpr(f"double({value}) AS x")
    for percentile, count, estimate in sketches.approx_quantiles(
        df, "x", [1, 50, 99]
    ).collect():
        assert count == 400_000 and abs(estimate / count - percentile / 100) < 0.0004
    exact_df = exact_quantiles(df, [], "x", {"q1": 0.25, "median": 0.5})
    assert collect_rows(exact_df) == [(400_000, 199_999.5, 99_999.75, 199_999.5)]


def test_detects_heavy_keys_when_input_exceeds_sample_size(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id < 7500 THEN -2 WHEN id < 14998 THEN -3 WHEN id < 99999 THEN id END"
    heavy_keys_df = sketches.heavy_keys(
        spark.range(1_000_000).selectExpr(f"{key_expr} AS key"), ["key"]
    )
    assert_same_rows(
        heavy_keys_df,
        [("key", "-1", 333_334, 1_000_000), ("key", "-2", 5_000, 1_000_000)],
    )


@pytest.fixture(params=["shop_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_score_quantiles_are_within_rank_bounds(spark, data_dir):
    scores_by_group = defaultdict(list)
    for _, name, _, label, score, _ in collect_rows(
        run_sql(data_dir, score_queries.PREDICT_LABEL_SQL)
    ):
        scores_by_group[name, label].append(score)
    estimates = collect_rows(score_queries.approx_score_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(scores_by_group)
    for name, label, *estimate in estimates:
        assert_within_rank_bounds(scores_by_group[name, label], *estimate)


def test_approx_span_quantiles_are_within_rank_bounds(spark, data_dir):
    sessions = run_sql(
        data_dir, f"FROM ({exploration.SESSION_TABLE_SQL}) WHERE num_events > 1"
    )
    spans = sessions["span_seconds"].to_pylist()
    estimates = collect_rows(exploration.approx_span_quantiles(spark, data_dir))
    assert [percentile for percentile, *_ in estimates] == (
        [25, 50, 75, 90, 95, 99] if spans else []
    )
    for estimate in estimates:
        assert_within_rank_bounds(spans, *estimate)


def test_approx_daily_reach_is_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT event_time::DATE, event_type, count(*), count(DISTINCT user_id), count(DISTINCT user_session),
               count(DISTINCT product_id)
        FROM shop_events WHERE event_type IN ('view', 'cart', 'purchase') GROUP BY ALL ORDER BY ALL"""
    estimates = sorted(collect_rows(exploration.approx_daily_reach(spark, data_dir)))
    for estimate, expected in zip(
        estimates, collect_rows(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert estimate[:3] == expected[:3] and estimate[3:] == pytest.approx(
            expected[3:], rel=0.03
        )


def test_approx_roc_auc_and_recalibration_cover_all_logged_models(spark, data_dir):
    exact_auc_rows = collect_rows(run_sql(data_dir, score_queries.ROC_AUC_SQL))
    assert_same_rows(
        score_queries.approx_roc_auc(spark, data_dir), exact_auc_rows, tolerance=0.001
    )
    fits_df = score_queries.recalibrate_scores(spark, data_dir).select(
        "model_name", "num_rows"
    )
    assert_same_rows(
        fits_df,
        [
            (name, positives + negatives)
            for name, positives, negatives, _ in exact_auc_rows
        ],
    )
