"""Approximate aggregations using bounded-size sketches, for tables where exact computation is too expensive."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    try_divide,
    when,
    xxhash64,
)

from cartcast.functions.draws import DEFAULT_SEED
from cartcast.functions.times import utc_date
from cartcast.operators.events import FUNNEL_TYPES, is_event_type
from cartcast.operators.ordering import shard_quantiles

# Each point represents one quantile interval, so the rank error is at most half its width: 0.00025.
_POINTS_PER_SHARD = 2_000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# At this expected sample count, the probability of seeing a key less than half as often is below 1e-50.
_SAMPLED_ROWS_PER_HEAVY_KEY = 1_000


def approx_quantiles(
    df: DataFrame, value_col: str, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and ``percent``, with the exact ``num_rows`` and a quantile within 0.04% rank error."""
    window = Window.partitionBy(*by)
    points = _weighted_points(df, value_col, by).withColumns(
        {
            "running": F.sum("weight").over(window.orderBy(value_col)),
            "total": F.sum("weight").over(window),
        }
    )
    cdf_lower = (col("running") - col("weight")) / col("total")
    cdf_upper = col("running") / col("total")
    matched_percents = F.filter(
        lit(list(percents)), lambda p: (cdf_lower < p / 100) & (p / 100 <= cdf_upper)
    )
    return points.select(
        *by,
        explode(matched_percents.cast("array<long>")).alias("percent"),
        _weight_to_row_count(col("total")).alias("num_rows"),
        value_col,
    )


def approx_roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate ROC AUC to within 0.001 from evenly spaced score quantiles of each class.

    Unlike fixed bins, quantiles adapt to clustered or tied scores.
    """
    pos_weight, neg_weight = (
        when(col("label") == label, col("weight")).otherwise(0) for label in (1, 0)
    )
    neg_at_or_below = F.sum(neg_weight).over(Window.partitionBy(*by).orderBy("score"))
    neg_tied = F.sum(neg_weight).over(Window.partitionBy(*by, "score"))
    return (
        _weighted_points(scored, "score", [*by, "label"])
        .withColumn("outranked", neg_at_or_below - neg_tied / 2)
        .groupBy(*by)
        .agg(
            _weight_to_row_count(F.sum(pos_weight)).alias("positives"),
            _weight_to_row_count(F.sum(neg_weight)).alias("negatives"),
            try_divide(
                F.sum(pos_weight * col("outranked")),
                F.sum(pos_weight).cast("double") * F.sum(neg_weight),
            ).alias("auc"),
        )
        .withColumn("auc", when(col("auc") > 1, 1.0).otherwise(col("auc")))
    )


def approx_daily_reach(events: DataFrame) -> DataFrame:
    """Count views, carts and purchases per UTC date, with approximate distinct users, sessions and products."""
    return (
        events.where(is_event_type(*FUNNEL_TYPES))
        .groupBy(utc_date("event_time").alias("event_date"), "event_type")
        .agg(
            count("*").alias("num_events"),
            _distinct_estimate("user_id").alias("num_users"),
            _distinct_estimate("user_session").alias("num_sessions"),
            _distinct_estimate("product_id").alias("num_products"),
        )
    )


def heavy_keys(
    events: DataFrame,
    columns: Sequence[str] = ("user_session", "user_id", "product_id"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find heavy hitters, such as crawlers and shared accounts, that occur in at least ``min_share`` of all rows.

    Candidates are selected from a fixed-size sample, then counted exactly in a full scan.
    The long tail of keys is never shuffled.
    """

    def unpivot_keys(df: DataFrame) -> DataFrame:
        string_keys = df.select(*(col(name).cast("string") for name in columns))
        keys = string_keys.unpivot([], None, "key_name", "key_value").dropna()
        return keys.withColumn("hash", xxhash64("key_name", "key_value"))

    total = events.count()
    sample = events.sample(
        min(_SAMPLED_ROWS_PER_HEAVY_KEY / min_share / max(total, 1), 1.0),
        seed=DEFAULT_SEED,
    )
    # Upper bound on the number of keys that can reach half of min_share in the sample.
    max_candidates = round(2 / min_share) * len(columns)
    candidates = (
        unpivot_keys(sample)
        .groupBy("hash")
        .count()
        .orderBy(desc("count"))
        .limit(max_candidates)
    )
    return (
        unpivot_keys(events)
        .join(broadcast(candidates), "hash", "left_semi")
        .groupBy("key_name", "key_value")
        .agg(
            count("*").alias("num_events"),
            lit(total).cast("long").alias("total_events"),
        )
        .where(try_divide("num_events", "total_events") >= min_share)
    )


def _weighted_points(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return a bounded number of values per group, each with a ``weight`` proportional to the rows it represents."""
    midpoints = (np.arange(_POINTS_PER_SHARD) + 0.5) / _POINTS_PER_SHARD
    points = shard_quantiles(df, by, value_col, midpoints).withColumn(
        value_col, explode("quantiles")
    )
    return points.groupBy(*by, value_col).agg(F.sum("n").alias("weight"))


def _weight_to_row_count(weight: Column) -> Column:
    return call_function("div", weight, lit(_POINTS_PER_SHARD))


def _distinct_estimate(col_name: str) -> Column:
    # Hash the values first because the HLL sketch ignores empty strings.
    hashed = when(col(col_name).isNotNull(), xxhash64(col_name))
    return hll_sketch_estimate(hll_sketch_agg(hashed, _REGISTER_BITS))
