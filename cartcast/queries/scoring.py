"""Queries for scoring, evaluation and model refresh using the saved model in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.models import renewal, scoring
from cartcast.operators.splitting import TEST, TRAIN
from cartcast.plans import diagnostics
from cartcast.plans import scoring as jobs
from cartcast.queries.evaluation import (
    OUTCOME_COUNTS_SQL,
    PR_THRESHOLD_SWEEP_SQL,
    QUALITY_RATIOS_SQL,
    RANK_SUM_AREA_SQL,
    mid_rank_sql,
)
from cartcast.queries.features import (
    LABELLED_CARTS_SQL,
    SAVED_CODES_SQL,
    read_stored_split,
)
from cartcast.runtime import new_scratch_path
from cartcast.schemas import FEATURES, LABEL, ROW_KEY
from cartcast.sources.saved_models import load_model
from cartcast.sources.tables import read_table, store

VISITED_NODES_SQL = f"""
WITH RECURSIVE walk AS (
    SELECT row_id, [{", ".join(FEATURES)}]::DOUBLE[] AS x,
           unnest((SELECT list(tree) FROM model_nodes WHERE node = 0)) AS tree, 0::BIGINT AS node
    FROM feature_rows
    UNION ALL
    SELECT row_id, x, tree, if(if(value IS NULL OR isnan(value), null_left, value <= threshold), left_node, right_node)
    FROM (SELECT *, x[list_position({list(FEATURES)}, feature)] AS value
          FROM walk JOIN model_nodes USING (tree, node) WHERE left_node <> -1))
SELECT row_id, tree, node, leaf_value, left_node = -1 AS is_leaf FROM walk JOIN model_nodes USING (tree, node)"""

SCORED_ROWS_SQL = f"""
SELECT *, purchased AS label, 1 / (1 + exp(-margin)) AS score, (score > 0.5)::BIGINT AS predicted
FROM feature_rows JOIN (
    SELECT row_id, sum(leaf_value ORDER BY tree) AS margin FROM ({VISITED_NODES_SQL}) WHERE is_leaf GROUP BY row_id
) USING (row_id)"""

SCORE_SAVED_MODEL_SQL = f"SELECT row_id, split, purchased, margin, score, predicted FROM ({SCORED_ROWS_SQL})"


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write the margin, score and predicted class for each feature row."""
    scored_df = scoring.score_rows(
        load_model(spark, data_dir), read_table(spark, data_dir, "feature_rows")
    )
    output_df = scored_df.select(
        *ROW_KEY, "split", LABEL, "margin", "score", "predicted"
    )
    return store(output_df, new_scratch_path(spark, "scores"))


SCORE_EVENT_LOG_SQL = f"""
WITH cart_rows AS ({LABELLED_CARTS_SQL}),
     feature_rows AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({SAVED_CODES_SQL}))
SELECT user_session, product_id, user_id, purchased, score, predicted FROM ({SCORED_ROWS_SQL})"""


def score_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write the purchase probability for each cart in the event log."""
    return jobs.score_event_log(
        read_table(spark, data_dir, "shop_events"),
        data_dir,
        new_scratch_path(spark, "scores"),
    )


SAVED_MODEL_PR_SWEEP_SQL = f"""
WITH score_log AS MATERIALIZED (
    SELECT 'saved' AS model_name, label, score FROM ({SCORED_ROWS_SQL}) WHERE split = 'test')
SELECT * EXCLUDE (model_name) FROM ({PR_THRESHOLD_SWEEP_SQL})"""


def saved_model_pr_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall on the test set at 500 evenly spaced thresholds."""
    return diagnostics.saved_model_pr_sweep(
        read_stored_split(spark, data_dir, TEST), data_dir
    )


SAVED_MODEL_METRICS_BY_CATEGORY_SQL = f"""
SELECT category, text_value AS category_name, count(*) AS num_rows,
       {OUTCOME_COUNTS_SQL}, {QUALITY_RATIOS_SQL}, {RANK_SUM_AREA_SQL}
FROM (SELECT *, {mid_rank_sql("category")} FROM ({SCORED_ROWS_SQL}) WHERE split = 'test')
LEFT JOIN model_codes ON feature = 'category' AND code = category
GROUP BY category, text_value"""


def saved_model_metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test set metrics per product category."""
    return diagnostics.saved_model_metrics_by_category(
        read_stored_split(spark, data_dir, TEST), data_dir
    )


METRICS_BY_TREE_COUNT_SQL = f"""
SELECT split, num_trees, count(*) FILTER (m > 0 AND purchased = 1) AS tp,
       count(*) FILTER (m > 0 AND purchased = 0) AS fp, count(*) FILTER (m <= 0 AND purchased = 1) AS fn,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, avg(ln(1 + exp(if(purchased = 1, -m, m)))) AS log_loss
FROM feature_rows JOIN (
    SELECT row_id, count(*) OVER so_far AS num_trees, sum(leaf_value) OVER so_far AS m
    FROM ({VISITED_NODES_SQL}) WHERE is_leaf WINDOW so_far AS (PARTITION BY row_id ORDER BY tree)
) USING (row_id)
GROUP BY split, num_trees"""


def metrics_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test metrics after each boosting iteration to show where overfitting starts."""
    return scoring.metrics_by_tree_count(
        load_model(spark, data_dir), read_table(spark, data_dir, "feature_rows")
    )


RECOUNT_NODE_COVER_SQL = f"""
SELECT tree, node, cover AS old_cover, count(row_id) AS new_cover, count(*) FILTER (purchased = 1) AS num_purchased
FROM model_nodes LEFT JOIN (
    SELECT * FROM ({VISITED_NODES_SQL}) JOIN feature_rows USING (row_id) WHERE split = 'train'
) USING (tree, node)
GROUP BY tree, node, cover"""


def recount_node_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's cover (row count) on the current training set alongside its saved cover."""
    return renewal.recount_node_cover(
        load_model(spark, data_dir), read_stored_split(spark, data_dir, TRAIN)
    )


def refresh_leaf_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the leaf values on the current training set, save the new model and return the values."""
    return jobs.refresh_model(
        read_stored_split(spark, data_dir, TRAIN),
        data_dir,
        new_scratch_path(spark, "model"),
    )
