"""SHAP explanations of the saved model's predictions on the test set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartcast.models import explain
from cartcast.operators.splitting import TEST, TRAIN, sample_rows
from cartcast.plans import diagnostics
from cartcast.queries.features import read_stored_split
from cartcast.queries.scoring import SCORED_ROWS_SQL
from cartcast.runtime import new_scratch_path
from cartcast.schemas import ROW_KEY
from cartcast.sources.saved_models import load_model
from cartcast.sources.tables import store


def _compute_test_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.with_shap_values(
        load_model(spark, data_dir), read_stored_split(spark, data_dir, TEST)
    )


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SHAP value, in log-odds, of every feature for every test row."""
    return store(
        explain.shap_values(_compute_test_attributions(spark, data_dir), ROW_KEY),
        new_scratch_path(spark, "attributions"),
    )


SHAP_BASE_VALUE_SQL = f"""
SELECT count(*) AS num_trees, sum(leaves)::BIGINT AS num_leaves, sum(mean) AS base_value,
       1 / (1 + exp(-base_value)) AS base_probability,
       (SELECT avg(margin) FROM ({SCORED_ROWS_SQL}) WHERE split = 'train') AS mean_train_margin
FROM (SELECT count(*) AS leaves, sum(leaf_value * cover) / sum(cover) AS mean
      FROM model_nodes WHERE left_node = -1 GROUP BY tree)"""


def shap_base_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SHAP base value in log-odds, along with the mean margin on the current training set."""
    return explain.shap_base_value(
        load_model(spark, data_dir), read_stored_split(spark, data_dir, TRAIN)
    )


def shap_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each test row's purchase probability from its positive and negative SHAP values."""
    model = load_model(spark, data_dir)
    attributions = explain.with_shap_values(
        model, read_stored_split(spark, data_dir, TEST)
    )
    return explain.shap_probability(attributions, model.base_value(), ROW_KEY)


def explain_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each test row's features by contribution and annotate them with their values."""
    return explain.explain_rows(_compute_test_attributions(spark, data_dir), ROW_KEY)


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute SHAP value."""
    return explain.shap_importance(
        explain.shap_values(_compute_test_attributions(spark, data_dir))
    ).drop("num_rows")


def sampled_shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature importance from a 10% sample of the test set, with a minimum of 2,000 rows."""
    sample = sample_rows(
        read_stored_split(spark, data_dir, TEST), ROW_KEY, fraction=0.1, at_least=2_000
    )
    importance = explain.shap_importance(
        explain.shap_values(
            explain.with_shap_values(load_model(spark, data_dir), sample)
        )
    )
    return importance.select(
        "feature", col("num_rows").alias("sample_rows"), "mean_abs_shap"
    )


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of each feature's SHAP values and whether they rise or fall with its value."""
    return explain.shap_summary(shap_values(spark, data_dir))


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHAP contributions by feature value for product, hour and session views."""
    return explain.shap_dependence(_compute_test_attributions(spark, data_dir))


def shap_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature contributions across false positives, false negatives and correct predictions."""
    return explain.shap_by_outcome(_compute_test_attributions(spark, data_dir))


def validate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all diagnostic and explanation tables and return the run's summary row."""
    test_df = read_stored_split(spark, data_dir, TEST)
    return diagnostics.validate_saved_model(
        test_df, ROW_KEY, data_dir, new_scratch_path(spark, "diagnostics")
    )
