"""Model evaluation queries over the score log. Rows without a valid label or score are excluded."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.functions.times import utc_date
from cartcast.operators import calibration, distributions, evaluation, sketches
from cartcast.sources.tables import read_table

BY_MODEL = ("model_name",)
SCORE_PERCENTS = (5, 25, 50, 75, 95)

_SCORES = "(SELECT * FROM score_log WHERE label IN (0, 1) AND score BETWEEN 0 AND 1)"

OUTCOME_COUNTS_SQL = """
    count(*) FILTER (score > 0.5 AND label = 1) AS tp, count(*) FILTER (score > 0.5 AND label = 0) AS fp,
    count(*) FILTER (score <= 0.5 AND label = 1) AS fn"""

QUALITY_RATIOS_SQL = """
    tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1"""

# AUC via the Mann-Whitney statistic. Requires mid_rank: the score's rank within its group, averaged over ties.
RANK_SUM_AREA_SQL = """
    (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc"""


def mid_rank_sql(partition_by: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY {partition_by}, score)"
    return f"rank() OVER (PARTITION BY {partition_by} ORDER BY score) + ({tie_count} - 1) / 2 AS mid_rank"


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_scores(read_table(spark, data_dir, "score_log"))


PREDICT_LABEL_SQL = f"SELECT *, (score > 0.5)::BIGINT AS predicted FROM {_SCORES}"


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the predicted class for each logged score."""
    return evaluation.predict_label(_read_scores(spark, data_dir))


CONFUSION_COUNTS_SQL = f"""
SELECT model_name, count(*) FILTER (score >= 0.5 AND label = 1) AS tp,
       count(*) FILTER (score >= 0.5 AND label = 0) AS fp, count(*) FILTER (score < 0.5 AND label = 1) AS fn,
       count(*) FILTER (score < 0.5 AND label = 0) AS tn
FROM {_SCORES} GROUP BY model_name"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, treating scores of 0.5 or more as predicted purchases."""
    return evaluation.confusion_counts(
        _read_scores(spark, data_dir), BY_MODEL, inclusive=True
    )


PRECISION_RECALL_F1_SQL = f"""
SELECT *, printf('%.1f%%', round(100 * precision, 1)) AS precision_text,
       printf('%.1f%%', round(100 * recall, 1)) AS recall_text, printf('%.1f%%', round(100 * f1, 1)) AS f1_text
FROM (SELECT model_name, {OUTCOME_COUNTS_SQL}, {QUALITY_RATIOS_SQL} FROM {_SCORES} GROUP BY model_name)"""


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 for the purchase class."""
    return evaluation.precision_recall_f1(_read_scores(spark, data_dir), BY_MODEL)


OPERATING_POINTS_SQL = f"""
SELECT *, (sum(hits) OVER down)::BIGINT AS tp, (sum(misses) OVER down)::BIGINT AS fp,
       nullif(sum(hits) OVER whole, 0) AS positives, nullif(sum(misses) OVER whole, 0) AS negatives,
       row_number() OVER down = 1 OR lead([hits, misses]) OVER down IS DISTINCT FROM [hits, misses] AS kept
FROM (SELECT model_name, score AS threshold, sum(label) AS hits, sum(1 - label) AS misses FROM {_SCORES} GROUP BY ALL)
WINDOW whole AS (PARTITION BY model_name), down AS (PARTITION BY model_name ORDER BY threshold DESC)"""

PR_CURVE_SQL = f"""
SELECT model_name, threshold, tp, fp, tp / (tp + fp) AS precision, tp / positives AS recall
FROM ({OPERATING_POINTS_SQL})
UNION ALL SELECT DISTINCT model_name, NULL, 0, 0, 1, 0 FROM {_SCORES}"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall curve."""
    return evaluation.pr_curve(_read_scores(spark, data_dir), BY_MODEL)


ROC_CURVE_SQL = f"""
WITH points AS ({OPERATING_POINTS_SQL})
SELECT model_name, threshold, tp, fp, fp / negatives AS fpr, tp / positives AS tpr FROM points WHERE kept
UNION ALL SELECT DISTINCT model_name, NULL, 0, 0, 0 / negatives, 0 / positives FROM points"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, dropping redundant intermediate points."""
    return evaluation.roc_curve(_read_scores(spark, data_dir), BY_MODEL)


ROC_AUC_SQL = f"""
SELECT model_name, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives, {RANK_SUM_AREA_SQL}
FROM (SELECT *, {mid_rank_sql("model_name")} FROM {_SCORES}) GROUP BY model_name"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return evaluation.roc_auc(_read_scores(spark, data_dir), BY_MODEL)


CALIBRATION_CURVE_SQL = f"""
SELECT model_name, len([i FOR i IN range(1, 20) IF i * 0.05::DOUBLE < score]) AS bin, count(*) AS num_rows,
       avg(score) AS mean_score, avg(label) AS positive_rate
FROM {_SCORES} GROUP BY ALL"""


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted and observed purchase rates across 20 score bins."""
    return calibration.calibration_curve(_read_scores(spark, data_dir), BY_MODEL)


SCORE_HISTOGRAM_SQL = f"""
WITH shapes AS (
    SELECT model_name, label, count(*) AS n, min(score) AS lo, max(score) AS hi,
           quantile_cont(score, 0.75) - quantile_cont(score, 0.25) AS iqr,
           greatest(log2(n) + 1, (hi - lo) * n ** (1 / 3) / nullif(2 * iqr, 0)) AS wanted,
           if(lo = hi, 1, ceil(wanted))::BIGINT AS num_bins
    FROM {_SCORES} GROUP BY model_name, label),
bins AS (
    SELECT *, lo + bin * ((hi - lo) / num_bins) AS from_score,
           if(bin + 1 = num_bins, hi, lo + (bin + 1) * ((hi - lo) / num_bins)) AS to_score
    FROM (SELECT *, unnest(range(num_bins)) AS bin FROM shapes))
SELECT s.model_name, s.label, bin, num_bins, from_score, to_score, count(*) AS num_rows
FROM {_SCORES} s ASOF JOIN bins b ON s.model_name = b.model_name AND s.label = b.label AND score >= from_score
GROUP BY ALL"""


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a score histogram for each model and true class."""
    return distributions.score_histogram(_read_scores(spark, data_dir), BY_MODEL)


SCORE_STATS_BY_CLASS_SQL = f"""
SELECT model_name, label, count(*) AS num_rows, avg(score) AS mean_score, median(score) AS median_score
FROM {_SCORES} GROUP BY ALL"""


def score_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median score for each model and true class."""
    return distributions.score_stats_by_class(_read_scores(spark, data_dir), BY_MODEL)


PR_THRESHOLD_SWEEP_SQL = f"""
WITH grid AS (
    SELECT *, if(step = 499, 1, step * (1 / 499)) AS threshold
    FROM (SELECT model_name, unnest(range(500)) AS step FROM (SELECT DISTINCT model_name FROM {_SCORES})))
SELECT g.model_name, step, g.threshold, tp, fp, (coalesce(positives, 0) - tp)::BIGINT AS fn,
       tp / (tp + fp) AS precision, tp / positives AS recall
FROM grid g ASOF JOIN ({OPERATING_POINTS_SQL}) p ON g.model_name = p.model_name AND g.threshold <= p.threshold"""


def pr_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at 500 evenly spaced thresholds."""
    return evaluation.pr_threshold_sweep(_read_scores(spark, data_dir), BY_MODEL)


BEST_F1_THRESHOLD_SQL = f"""
SELECT * FROM (SELECT model_name, step, threshold, tp, fp, fn, {QUALITY_RATIOS_SQL} FROM ({PR_THRESHOLD_SWEEP_SQL}))
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, step) = 1"""


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold that maximizes each model's F1 from 500 candidates."""
    return evaluation.best_f1_threshold(_read_scores(spark, data_dir), BY_MODEL)


DAILY_MODEL_METRICS_SQL = f"""
SELECT * EXCLUDE (tp, fp, fn) FROM (
    SELECT model_name, scored_at::DATE AS score_date, count(*) AS num_rows, avg(label) AS positive_rate,
           avg(score) AS mean_score, {OUTCOME_COUNTS_SQL}, {QUALITY_RATIOS_SQL}, {RANK_SUM_AREA_SQL}
    FROM (SELECT *, {mid_rank_sql("model_name, scored_at::DATE")} FROM {_SCORES}) GROUP BY model_name, score_date)"""


def daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's performance and calibration metrics per UTC day, to detect when it needs retraining."""
    scores = _read_scores(spark, data_dir).withColumn(
        "score_date", utc_date("scored_at")
    )
    return evaluation.quality_report(scores, [*BY_MODEL, "score_date"]).select(
        *BY_MODEL,
        "score_date",
        "num_rows",
        "positive_rate",
        "mean_score",
        "precision",
        "recall",
        "f1",
        "auc",
    )


COMPARE_MODELS_SQL = f"""
WITH verdicts AS (SELECT DISTINCT cart_id, model_name, label, (score > 0.5) = (label = 1) AS ok FROM {_SCORES})
SELECT * EXCLUDE (tp_a, tp_b), 2 * tp_a / greatest(2 * tp_a + only_b_right + both_wrong, 1) AS f1_a,
       2 * tp_b / greatest(2 * tp_b + only_a_right + both_wrong, 1) AS f1_b
FROM (
    SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_carts,
           count(*) FILTER (a.ok AND b.ok) AS both_right, count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
           count(*) FILTER (b.ok AND NOT a.ok) AS only_b_right, count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong,
           count(*) FILTER (a.ok AND a.label = 1) AS tp_a, count(*) FILTER (b.ok AND b.label = 1) AS tp_b
    FROM verdicts a JOIN verdicts b ON a.cart_id = b.cart_id AND a.model_name < b.model_name GROUP BY ALL)"""


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the carts that both have scored."""
    return evaluation.compare_models(_read_scores(spark, data_dir))


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic recalibration of each model's scores and report the log loss before and after."""
    return calibration.recalibrate_scores(_read_scores(spark, data_dir), BY_MODEL)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score percentiles for each model and true class."""
    return sketches.approx_quantiles(
        _read_scores(spark, data_dir), "score", SCORE_PERCENTS, [*BY_MODEL, "label"]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC in a single pass, without sorting its scores."""
    return sketches.approx_roc_auc(_read_scores(spark, data_dir), BY_MODEL)
