"""Evaluate a saved model on the test set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cartcast.functions.metrics import sigmoid
from cartcast.models import explain
from cartcast.models.learners import select_features
from cartcast.models.scoring import score_rows
from cartcast.operators.calibration import calibration_curve
from cartcast.operators.distributions import score_histogram, score_stats_by_class
from cartcast.operators.encoding import label_decode
from cartcast.operators.evaluation import (
    pr_curve,
    pr_threshold_sweep,
    quality_report,
    roc_auc,
    roc_curve,
)
from cartcast.operators.ordering import get_first_n_rows
from cartcast.runtime import run_concurrently, create_small_dataframe
from cartcast.schemas import DOUBLE, LABEL, LONG, TEXT, schema
from cartcast.sources.saved_models import load_encoder, load_model
from cartcast.sources.tables import store

_SUMMARY_SCHEMA = schema(
    num_rows=LONG,
    positives=LONG,
    auc=DOUBLE,
    mean_score_0=DOUBLE,
    median_score_0=DOUBLE,
    mean_score_1=DOUBLE,
    median_score_1=DOUBLE,
    base_value=DOUBLE,
    top_feature=TEXT,
    top_mean_abs_shap=DOUBLE,
)


def saved_model_pr_sweep(
    test: DataFrame, model_folder: str, num_thresholds: int = 500
) -> DataFrame:
    """Compute a saved model's precision and recall at evenly spaced thresholds."""
    return pr_threshold_sweep(
        _score_test_set(test, model_folder), thresholds=num_thresholds
    )


def saved_model_metrics_by_category(test: DataFrame, model_folder: str) -> DataFrame:
    """Compute a saved model's classification metrics for each product category."""
    report = quality_report(_score_test_set(test, model_folder), ["category"])
    decoded = label_decode(
        report, load_encoder(test.sparkSession, model_folder), "category"
    )
    return decoded.select(
        "category",
        "category_name",
        "num_rows",
        "tp",
        "fp",
        "fn",
        "precision",
        "recall",
        "f1",
        "auc",
    )


def validate_saved_model(
    test: DataFrame,
    keys: Sequence[str],
    model_folder: str,
    output: str,
    explain_filter: Column | None = None,
    model_name: str = "saved",
) -> DataFrame:
    """Write all diagnostic and explanation tables for a saved model under ``output`` and return a summary row.

    Scores and SHAP values are computed once and written to ``attributions``, which all other tables read.
    ``explain_filter`` selects the rows for ``explain_rows`` and defaults to the row with the lowest key.
    """
    spark = test.sparkSession
    model = load_model(spark, model_folder, select_features(test))
    score_cols = {
        "model_name": lit(model_name),
        "label": col(LABEL),
        "score": sigmoid(col("margin")),
    }
    scored = store(
        explain.with_shap_values(model, test).withColumns(score_cols),
        f"{output}/attributions",
    )
    shap_values = explain.shap_values(scored, features=model.features)
    rows_to_explain = (
        get_first_n_rows(scored, keys, 1)
        if explain_filter is None
        else scored.where(explain_filter)
    )
    by = ["model_name"]
    builders = {
        "score_histogram": lambda: score_histogram(scored, by),
        "score_stats_by_class": lambda: score_stats_by_class(scored, by),
        "calibration_curve": lambda: calibration_curve(scored, by),
        "roc_curve": lambda: roc_curve(scored, by),
        "roc_auc": lambda: roc_auc(scored, by),
        "pr_curve": lambda: pr_curve(scored, by),
        "explain_rows": lambda: explain.explain_rows(
            rows_to_explain, keys, model.features
        ),
        "shap_importance": lambda: explain.shap_importance(shap_values).drop(
            "num_rows"
        ),
        "shap_summary": lambda: explain.shap_summary(shap_values),
        "shap_dependence": lambda: explain.shap_dependence(
            scored, features=model.features
        ),
    }
    tables = run_concurrently(
        spark, lambda name: store(builders[name](), f"{output}/{name}"), builders
    )
    return create_small_dataframe(
        spark,
        [
            {
                "base_value": model.base_value(),
                **_collect_summary_metrics(dict(zip(builders, tables))),
            }
        ],
        _SUMMARY_SCHEMA,
    )


def _collect_summary_metrics(tables: dict[str, DataFrame]) -> dict:
    summary = {"num_rows": 0, "positives": 0}
    if auc_row := tables["roc_auc"].first():
        summary.update(
            num_rows=auc_row.positives + auc_row.negatives,
            positives=auc_row.positives,
            auc=auc_row.auc,
        )
    for stats in tables["score_stats_by_class"].take(2):
        summary[f"mean_score_{stats.label}"] = stats.mean_score
        summary[f"median_score_{stats.label}"] = stats.median_score
    if top_row := tables["shap_importance"].where(col("place") == 1).first():
        summary.update(
            top_feature=top_row.feature, top_mean_abs_shap=top_row.mean_abs_shap
        )
    return summary


def _score_test_set(test: DataFrame, model_folder: str) -> DataFrame:
    model = load_model(test.sparkSession, model_folder, select_features(test))
    return score_rows(model, test).withColumnRenamed(LABEL, "label")
