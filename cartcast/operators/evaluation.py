"""Binary classification metrics for cart purchase predictions.

Every operator takes a DataFrame with a 0/1 ``label`` and a ``score`` in [0, 1], and reports metrics
per ``group_by`` group. Curves and areas are exact: scores are neither binned nor sampled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from cartcast.functions.bins import Grid
from cartcast.functions.metrics import (
    DEFAULT_THRESHOLD,
    flag,
    confusion_matrix_aggs,
    precision,
    classification_metrics,
)
from cartcast.functions.text import format_percent
from cartcast.operators.ordering import get_first_row_per_group, with_running_totals
from cartcast.operators.skew import resolve_hot_keys


def filter_valid_scores(scored_df: DataFrame) -> DataFrame:
    """Drop rows whose label is unknown or whose scoring failed."""
    return scored_df.where(col("label").isin(0, 1) & col("score").between(0.0, 1.0))


def predict_label(
    scored_df: DataFrame, threshold: float = DEFAULT_THRESHOLD, inclusive: bool = False
) -> DataFrame:
    """Add ``predicted``, which is 1 if the score exceeds the threshold, or equals it when ``inclusive``."""
    score = col("score")
    return scored_df.withColumn(
        "predicted", flag(score >= threshold if inclusive else score > threshold)
    )


def confusion_counts(
    scored_df: DataFrame,
    group_by: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
    inclusive: bool = False,
) -> DataFrame:
    """Compute the confusion matrix (``tp``, ``fp``, ``fn`` and ``tn``) at the given threshold."""
    count_aggs = confusion_matrix_aggs(col("label") == 1, col("predicted") == 1)
    return (
        predict_label(scored_df, threshold, inclusive)
        .groupBy(*group_by)
        .agg(*count_aggs)
    )


def precision_recall_f1(
    scored_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall and F1 for the purchase class, as numbers and formatted percentages."""
    metrics = classification_metrics()
    formatted_metrics = {
        f"{name}_text": format_percent(metric) for name, metric in metrics.items()
    }
    return (
        confusion_counts(scored_df, group_by)
        .drop("tn")
        .withColumns({**metrics, **formatted_metrics})
    )


def operating_points(scored_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return one operating point per distinct score, using that score as ``threshold``.

    ``hits`` and ``misses`` count the positive and negative rows with exactly that score, ``tp`` and
    ``fp`` count those at or above it, and ``positives`` and ``negatives`` are group totals. ``is_corner``
    is false for an intermediate point with the same ``hits`` and ``misses`` as the next point.
    """
    class_counts = scored_df.groupBy(*group_by, col("score").alias("threshold")).agg(
        *_class_count_aggs()
    )
    class_counts = class_counts.withColumn("_descending", -col("threshold"))
    points = with_running_totals(
        class_counts,
        group_by,
        ["_descending"],
        ["hits", "misses"],
        resolve_hot_keys(scored_df, group_by),
    )
    is_first = col("hits_running") + col("misses_running") == col("hits") + col(
        "misses"
    )
    has_same_counts_as_next = col("hits").eqNullSafe(col("hits_next")) & col(
        "misses"
    ).eqNullSafe(col("misses_next"))
    return points.select(
        *group_by,
        "threshold",
        "hits",
        "misses",
        col("hits_running").alias("tp"),
        col("misses_running").alias("fp"),
        col("hits_total").alias("positives"),
        col("misses_total").alias("negatives"),
        (is_first | ~has_same_counts_as_next).alias("is_corner"),
        is_first.alias("is_first"),
    )


def pr_curve(scored_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute precision and recall at every distinct score, plus the endpoint at recall 0 and precision 1."""
    is_endpoint = col("threshold").isNull()
    return _with_origin(operating_points(scored_df, group_by)).select(
        *group_by,
        "threshold",
        "tp",
        "fp",
        when(is_endpoint, 1.0).otherwise(precision()).alias("precision"),
        when(is_endpoint, 0.0).otherwise(try_divide("tp", "positives")).alias("recall"),
    )


def roc_curve(
    scored_df: DataFrame, group_by: Sequence[str] = (), drop_intermediate: bool = True
) -> DataFrame:
    """Compute false and true positive rates, including the origin. A rate is null if its class is absent."""
    points = operating_points(scored_df, group_by)
    return _with_origin(
        points.where("is_corner") if drop_intermediate else points
    ).select(
        *group_by,
        "threshold",
        "tp",
        "fp",
        try_divide("fp", "negatives").alias("fpr"),
        try_divide("tp", "positives").alias("tpr"),
    )


def quality_report(scored_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Report row counts, calibration, metrics at the default threshold and ROC AUC for each group.

    ``auc`` is the fraction of (positive, negative) row pairs that the scores rank correctly, with ties
    counting as half. It is derived from running totals, so the pairs are never generated.
    """
    positive_count = col("hits")
    negative_count = col("misses")
    is_predicted_positive = col("threshold") > DEFAULT_THRESHOLD
    negatives_ranked_below = col("negatives") - col("fp") + negative_count / 2

    def sum_or_zero(count: Column) -> Column:
        return coalesce(F.sum(count), lit(0))

    report = (
        operating_points(scored_df, group_by)
        .groupBy(*group_by)
        .agg(
            sum_or_zero(positive_count + negative_count).alias("num_rows"),
            sum_or_zero(positive_count).alias("positives"),
            sum_or_zero(negative_count).alias("negatives"),
            try_divide(
                sum_or_zero(positive_count),
                sum_or_zero(positive_count + negative_count),
            ).alias("positive_rate"),
            try_divide(
                F.sum(col("threshold") * (positive_count + negative_count)),
                sum_or_zero(positive_count + negative_count),
            ).alias("mean_score"),
            sum_or_zero(when(is_predicted_positive, positive_count)).alias("tp"),
            sum_or_zero(when(is_predicted_positive, negative_count)).alias("fp"),
            sum_or_zero(when(~is_predicted_positive, positive_count)).alias("fn"),
            try_divide(
                F.sum(positive_count * negatives_ranked_below),
                sum_or_zero(positive_count).cast("double")
                * sum_or_zero(negative_count),
            ).alias("auc"),
        )
    )
    return report.withColumns(classification_metrics())


def roc_auc(scored_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact area under the ROC curve, or null if either class is absent."""
    return quality_report(scored_df, group_by).select(
        *group_by, "positives", "negatives", "auc"
    )


def pr_threshold_sweep(
    scored_df: DataFrame, group_by: Sequence[str] = (), thresholds: int = 500
) -> DataFrame:
    """Compute precision and recall at evenly spaced thresholds in [0, 1], up to the group's maximum score.

    A single pass bins each row by the highest threshold it meets. Later stages process at most
    ``thresholds`` rows per group.
    """
    grid = Grid.unit(thresholds - 1)
    class_counts = scored_df.groupBy(
        *group_by, grid.last_edge_reached(col("score")).alias("highest")
    ).agg(*_class_count_aggs())
    group_window = Window.partitionBy(*group_by)
    descending_window = group_window.orderBy(desc("highest"))
    threshold_ranges = class_counts.select(
        *group_by,
        sequence(
            lead("highest", default=-1).over(descending_window) + 1, "highest"
        ).alias("steps"),
        F.sum("hits").over(descending_window).alias("tp"),
        F.sum("misses").over(descending_window).alias("fp"),
        F.sum("hits").over(group_window).alias("positives"),
    )
    return threshold_ranges.withColumn("step", explode("steps")).select(
        *group_by,
        "step",
        grid.edge(col("step")).alias("threshold"),
        "tp",
        "fp",
        (col("positives") - col("tp")).alias("fn"),
        precision().alias("precision"),
        try_divide("tp", "positives").alias("recall"),
    )


def best_f1_threshold(
    scored_df: DataFrame, group_by: Sequence[str] = (), thresholds: int = 500
) -> DataFrame:
    """Return the sweep row with the highest F1 per group, breaking ties by the lowest threshold."""
    sweep = pr_threshold_sweep(scored_df, group_by, thresholds).withColumns(
        classification_metrics()
    )
    return get_first_row_per_group(
        sweep.withColumn("_loss", -col("f1")), group_by, ["_loss", "step"]
    ).select(*sweep.columns)


def compare_models(
    scored_df: DataFrame, item_column: str = "cart_id", model: str = "model_name"
) -> DataFrame:
    """Compare each pair of models on the items that both have scored. Duplicate rows count once.

    Items are first aggregated by prediction pattern. Models are paired only within the distinct
    patterns, whose number depends on the model count rather than the item count.
    """
    prediction = struct(col(model).alias("model"), "label", "predicted")
    pattern_counts = (
        predict_label(scored_df)
        .select(item_column, prediction.alias("verdict"))
        .groupBy(item_column)
        .agg(sort_array(collect_set("verdict")).alias("verdicts"))
        .where(size("verdicts") > 1)
        .groupBy("verdicts")
        .count()
    )
    model_pairs = (
        pattern_counts.withColumn("a", explode("verdicts"))
        .withColumn("b", explode("verdicts"))
        .where(col("a.model") < col("b.model"))
    )

    def count_items(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def is_correct(side: str) -> Column:
        return col(f"{side}.predicted") == col(f"{side}.label")

    def f1_score(side: str) -> Column:
        doubled_tp = 2 * count_items(is_correct(side) & (col(f"{side}.label") == 1))
        return coalesce(
            try_divide(doubled_tp, doubled_tp + count_items(~is_correct(side))),
            lit(0.0),
        )

    return model_pairs.groupBy(
        col("a.model").alias("model_a"), col("b.model").alias("model_b")
    ).agg(
        F.sum("count").alias("shared_carts"),
        count_items(is_correct("a") & is_correct("b")).alias("both_right"),
        count_items(is_correct("a") & ~is_correct("b")).alias("only_a_right"),
        count_items(~is_correct("a") & is_correct("b")).alias("only_b_right"),
        count_items(~is_correct("a") & ~is_correct("b")).alias("both_wrong"),
        f1_score("a").alias("f1_a"),
        f1_score("b").alias("f1_b"),
    )


def _class_count_aggs() -> list[Column]:
    return [
        count_if(col("label") == 1).alias("hits"),
        count_if(col("label") == 0).alias("misses"),
    ]


def _with_origin(points: DataFrame) -> DataFrame:
    """Add an origin (no predicted positives, null threshold) derived from each group's first point."""
    source_row_flags = when(col("is_first"), lit([False, True])).otherwise(lit([True]))
    is_source_row = col("_real")
    return points.withColumn("_real", explode(source_row_flags)).withColumns(
        {
            "threshold": when(is_source_row, col("threshold")),
            "tp": when(is_source_row, col("tp")).otherwise(0),
            "fp": when(is_source_row, col("fp")).otherwise(0),
        }
    )
