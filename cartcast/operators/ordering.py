"""Exact running totals, row indexes and quantiles within groups of any size."""

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lead,
    least,
    lit,
    min_by,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from cartcast.operators.skew import HotKeys, null_safe_key, resolve_hot_keys
from cartcast.runtime import materialize, shuffle_partitions
from cartcast.sources.scratch import stored

# A sketch's relative rank error is at most 1 / accuracy. A band with ten times that margin on each side
# therefore contains the exact quantile and its neighbour, provided the group has at least _SKETCH_ACCURACY rows.
_SKETCH_ACCURACY = 10_000
_QUANTILE_MARGIN = 10 / _SKETCH_ACCURACY
_SKETCH_SHARDS = 64


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight_columns: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add running totals of non-null ``weight_columns`` per group, ascending by ``order_by``, which must have no ties.

    For each column ``w``, this adds ``w_running`` (up to and including the current row), ``w_total`` (the
    group total) and ``w_next`` (the next row's value, null for the last row). Spark prunes any that
    are unused.

    Hot groups are range-partitioned into contiguous slices. Running totals are computed per slice
    and then adjusted by the sums of the group's other slices.
    """

    def add_window_totals(input_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
        ordered_window = Window.partitionBy(*group_by).orderBy(*order_by)
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {}
        for weight in weight_columns:
            columns[f"{weight}_running"] = F.sum(weight).over(running_window)
            columns[f"{weight}_total"] = F.sum(weight).over(full_window)
            columns[f"{weight}_next"] = lead(weight).over(ordered_window)
        return input_df.withColumns(columns)

    def add_range_partitioned_totals(hot_df: DataFrame) -> DataFrame:
        num_partitions = shuffle_partitions(hot_df.sparkSession)
        partitioned_df = hot_df.repartitionByRange(
            num_partitions, *keys, *order_by
        ).withColumn("_slice", spark_partition_id())
        # Range boundaries are sampled, so materialize the slices to keep both uses below consistent.
        sliced_df = materialize(partitioned_df).withColumn(
            "_group", null_safe_key(keys)
        )
        slice_totals = add_window_totals(
            sliced_df.repartitionById(num_partitions, "_slice"), [*keys, "_slice"]
        )
        # Groups are contiguous, so this has at most one row per slice plus one per hot key.
        offsets = broadcast(_compute_slice_offsets(sliced_df, order_by, weight_columns))
        columns = {}
        for weight in weight_columns:
            columns[f"{weight}_running"] = col(f"{weight}_running") + col(
                f"_{weight}.earlier"
            )
            columns[f"{weight}_total"] = col(f"_{weight}.total")
            columns[f"{weight}_next"] = coalesce(f"{weight}_next", f"_{weight}.next")
        return (
            slice_totals.join(offsets, ["_group", "_slice"])
            .withColumns(columns)
            .drop(*offsets.columns)
        )

    return resolve_hot_keys(df, keys, hot_keys).route(
        df,
        lambda non_hot_df: add_window_totals(non_hot_df, keys),
        add_range_partitioned_totals,
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, order_by: Sequence[str], weight_columns: Sequence[str]
) -> DataFrame:
    """Compute the preceding slices' sum, group total and next slice's first value per group, slice and weight."""
    slice_summary = sliced_df.groupBy("_group", "_slice").agg(
        struct(*(F.sum(weight).alias(weight) for weight in weight_columns)).alias(
            "sum"
        ),
        struct(
            *(
                min_by(weight, struct(*order_by)).alias(weight)
                for weight in weight_columns
            )
        ).alias("first"),
    )
    group_window = Window.partitionBy("_group")
    ordered_window = group_window.orderBy("_slice")

    def offset_struct(weight: str) -> Column:
        slice_sum = col(f"sum.{weight}")
        return struct(
            (F.sum(slice_sum).over(ordered_window) - slice_sum).alias("earlier"),
            F.sum(slice_sum).over(group_window).alias("total"),
            lead(f"first.{weight}").over(ordered_window).alias("next"),
        )

    return slice_summary.select(
        "_group",
        "_slice",
        *(offset_struct(weight).alias(f"_{weight}") for weight in weight_columns),
    )


def with_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add a zero-based row index within each group."""
    numbered_df = with_running_totals(
        df.withColumn("_row", lit(1)), keys, order_by, ["_row"], hot_keys
    )
    return numbered_df.select(
        *df.columns, (col("_row_running") - 1).alias(output_column)
    )


def shard_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Sequence[float],
) -> DataFrame:
    """Compute the count ``n`` and approximate ``quantiles`` per group and input shard.

    Every input task emits a sketch per group. Without sharding, a single task would merge them all.
    """
    approx_quantiles = percentile_approx(
        value_column, lit(np.array(probabilities, float)), _SKETCH_ACCURACY
    )
    sharded_df = df.withColumn("_shard", spark_partition_id() % _SKETCH_SHARDS)
    return sharded_df.groupBy(*keys, "_shard").agg(
        count(value_column).alias("n"), approx_quantiles.alias("quantiles")
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``num_rows``, ``mean`` and the named quantiles of each group's non-null values.

    Quantile ``p`` is interpolated linearly at position ``p * (n - 1)`` of the sorted values. Spark's
    built-in ``percentile`` would collect all distinct values of a group in one task.
    """
    df = df.where(col(value_column).isNotNull()).select(
        *keys, value_column, col(value_column).alias("_ranked")
    )
    hot_keys = resolve_hot_keys(df, keys)
    if hot_keys:
        df = _clamp_to_quantile_bands(df, hot_keys, quantiles.values())
    value_counts = df.groupBy(*keys, "_ranked").agg(
        count("*").alias("n"), F.sum(value_column).alias("_sum")
    )
    cumulative_counts = with_running_totals(
        stored(value_counts, "value-counts") if hot_keys else value_counts,
        keys,
        ["_ranked"],
        ["n"],
        hot_keys,
    )

    def value_at(position: Column) -> Column:
        contains_position = position.between(
            col("n_running") - col("n"), col("n_running") - 1
        )
        return F.max(when(contains_position, col("_ranked")))

    def interpolate_quantile(probability: float) -> Column:
        position = (col("n_total") - 1) * float(probability)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + F.max(position - floor(position)) * (upper - lower)

    return cumulative_counts.groupBy(*keys).agg(
        F.sum("n").alias("num_rows"),
        (F.sum("_sum") / F.sum("n")).alias("mean"),
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )


def _clamp_to_quantile_bands(
    df: DataFrame, hot_keys: HotKeys, probabilities: Iterable[float]
) -> DataFrame:
    """Clamp ``_ranked`` values in hot groups to narrow bands around the requested quantiles.

    This preserves the sort order and the values within the bands, so the quantiles are unchanged. Only a
    small fraction of the distinct values then needs to be shuffled.
    """
    edge_probabilities = [
        min(max(probability + margin, 0.0), 1.0)
        for probability in sorted(probabilities)
        for margin in (-_QUANTILE_MARGIN, _QUANTILE_MARGIN)
    ]
    df = df.withColumn("_group", null_safe_key(hot_keys.columns))
    # A group's band lies between the minimum lower bound and maximum upper bound of its shards' bands.
    edge_aggs = [
        (F.max if index % 2 else F.min)(col("quantiles")[index])
        for index in range(len(edge_probabilities))
    ]
    sketches = (
        shard_quantiles(
            hot_keys.hot_rows(df), ["_group"], "_ranked", edge_probabilities
        )
        .groupBy("_group")
        .agg(array(*edge_aggs).alias("_edges"), F.sum("n").alias("n"))
    )
    # One row per hot key. Materialize it because sketch results depend on merge order.
    bands = broadcast(
        materialize(sketches.where(col("n") >= _SKETCH_ACCURACY).drop("n"))
    )
    value, edges = col("_ranked"), col("_edges")
    clamped_value = when(edges.isNull(), value)
    for lower_index in reversed(range(0, len(edge_probabilities), 2)):
        clamped_value = clamped_value.when(
            value >= edges[lower_index], least(value, edges[lower_index + 1])
        )
    return df.join(bands, "_group", "left").withColumn(
        "_ranked", clamped_value.otherwise(edges[0])
    )


def get_first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each group's first row by ``order_by``, plus the named aggregates. The remaining columns break ties.

    Taking the minimum of a struct instead of using a window allows partial aggregation before the shuffle.
    """
    remaining_columns = [
        name for name in df.columns if name not in {*keys, *order_by, *aggregates}
    ]
    return (
        df.groupBy(*keys)
        .agg(
            F.min(struct(*order_by, *remaining_columns)).alias("_first"),
            *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
        )
        .select(*keys, "_first.*", *aggregates)
    )


def sort_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last. Rows with equal sort keys may span adjacent partitions."""
    tagged_df = df.withColumn("_source", spark_partition_id())
    return tagged_df.orderBy(*map(asc_nulls_last, order_by), "_source").drop("_source")


def get_first_n_rows(
    df: DataFrame, order_by: Sequence[str], num_rows: int = 5
) -> DataFrame:
    return df.orderBy(*map(asc_nulls_last, order_by)).limit(num_rows)
