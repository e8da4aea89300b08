"""Score distributions by true class (purchased or not purchased)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    length,
    lit,
    try_divide,
    when,
)

from cartcast.functions.bins import Grid
from cartcast.operators.ordering import exact_quantiles
from cartcast.operators.skew import null_safe_key, lookup_join
from cartcast.runtime import materialize


def score_stats_by_class(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the mean and exact median score for each true class."""
    stats_df = exact_quantiles(
        scored_df, [*group_cols, "label"], "score", {"median_score": 0.5}
    )
    return stats_df.withColumnRenamed("mean", "mean_score")


def score_histogram(
    scored_df: DataFrame, group_cols: Sequence[str] = (), bins: int | None = None
) -> DataFrame:
    """Compute an equal-width histogram between each true class's min and max score, omitting empty bins.

    If ``bins`` is None, each class uses the larger of the Sturges and Freedman-Diaconis bin counts.
    """
    keys = [*group_cols, "label"]
    if bins is None:
        stats_df = exact_quantiles(
            scored_df, keys, "score", {"low": 0, "q1": 0.25, "q3": 0.75, "high": 1}
        )
        target_bins = greatest(_sturges_bins(), _freedman_diaconis_bins())
    else:
        stats_df = scored_df.groupBy(*keys).agg(
            F.min("score").alias("low"), F.max("score").alias("high")
        )
        target_bins = lit(bins).cast("long")
    num_bins = when(col("low") == col("high"), 1).otherwise(target_bins)
    grids_df = materialize(
        stats_df.select(
            null_safe_key(keys).alias("_group"),
            "low",
            "high",
            num_bins.alias("num_bins"),
        )
    )

    grid = Grid(col("low"), col("high"), col("num_bins"))
    counts_df = (
        lookup_join(
            scored_df.withColumn("_group", null_safe_key(keys)), grids_df, ["_group"]
        )
        .groupBy(
            *keys,
            "low",
            "high",
            "num_bins",
            grid.left_closed_bin(col("score")).alias("bin"),
        )
        .agg(count("*").alias("num_rows"))
    )
    return counts_df.select(
        *keys,
        "bin",
        "num_bins",
        grid.edge(col("bin")).alias("from_score"),
        grid.edge(col("bin") + 1).alias("to_score"),
        "num_rows",
    )


def _sturges_bins() -> Column:
    """Return the Sturges bin count, ``ceil(log2(n)) + 1``, using bit length to avoid floating-point error."""
    return length(F.bin(col("num_rows") - 1)).cast("long") + 1


def _freedman_diaconis_bins() -> Column:
    """Return the Freedman-Diaconis bin count, or null if the interquartile range is zero."""
    scaled_range = (col("high") - col("low")) * F.pow("num_rows", 1 / 3)
    return ceil(try_divide(scaled_range, 2 * (col("q3") - col("q1"))))
