"""Skew-tolerant joins and group aggregations.

A crawler's session, a shared guest account or the main model's scores can be a large share of all
rows. ``groupBy`` handles this through partial aggregation before the shuffle, but windows and joins
send every row of a key to one task. These operators detect hot keys first and distribute their rows
across tasks. The set of hot keys affects only the query plan, never the result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    isnull,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, NumericType, StringType

from cartcast.runtime import shuffle_partitions
from cartcast.sources.scratch import stored

HOT_KEY_ROWS = "spark.cartcast.hotKeyRows"
BROADCAST_BYTES = "spark.cartcast.broadcastBytes"
SORT_ROWS = "spark.cartcast.sortRows"

# A portion is the maximum fraction of all rows that one key may send to a task: 1/1000, or less on a large cluster.
_FEWEST_PORTIONS, _PORTIONS_PER_TASK = 1_000, 4
_SAMPLED_ROWS_PER_HOT_KEY = 100
_BYTES_PER_VALUE = 16

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """The keys of ``columns`` that have too many rows for one task.

    ``salts`` maps each key's hash to its number of salt buckets. ``values`` holds the keys' values for columns
    that support predicate pushdown. ``table_rows`` is the estimated total row count, or 0 for a small table.
    """

    columns: tuple[str, ...]
    salts: Mapping[int, int] = field(default_factory=dict)
    values: Mapping[str, set] = field(default_factory=dict)
    table_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.salts)

    @cached_property
    def is_hot(self) -> Column:
        return coalesce(self._scan_filter, lit(False))

    @cached_property
    def portions(self) -> Column:
        salt_counts = map_from_arrays(
            *(lit(np.array(items)) for items in zip(*self.salts.items()))
        )
        return when(self.is_hot, salt_counts[_key_hash(self.columns)]).otherwise(1)

    @cached_property
    def _scan_filter(self) -> Column:
        """True for a hot key, otherwise false or null. Also filters on raw values to enable predicate pushdown."""
        predicate = _key_hash(self.columns).isin(*self.salts)
        for name, values in self.values.items():
            in_values = col(name).isin(*(values - {None}))
            predicate &= in_values | isnull(name) if None in values else in_values
        return predicate

    def hot_rows(self, df: DataFrame) -> DataFrame:
        return df.where(self._scan_filter)

    def route(
        self,
        df: DataFrame,
        default_transform: Transform,
        hot_transform: Transform,
        rereads: bool = False,
    ) -> DataFrame:
        """Apply ``hot_transform`` to hot-key rows and ``default_transform`` to the rest, then union the results.

        Set ``rereads`` to materialize the hot-key rows first if ``hot_transform`` scans them more than once.
        """
        if not self:
            return default_transform(df)
        hot_df = stored(self.hot_rows(df), "hot-rows") if rereads else self.hot_rows(df)
        return default_transform(df.where(~self.is_hot)).unionByName(
            hot_transform(hot_df)
        )


def find_hot_keys(df: DataFrame, *key_sets: Sequence[str]) -> list[HotKeys]:
    """Estimate the hot keys for each set of key columns in one pass over a small sample.

    A key is hot if it reaches the configured row count and exceeds one portion of all rows. Each set therefore
    has fewer hot keys than there are portions, so limiting the collected counts drops none of them.
    """
    spark = df.sparkSession
    key_cols = list(dict.fromkeys(name for keys in key_sets for name in keys))
    row_threshold = int(spark.conf.get(HOT_KEY_ROWS, "100000"))
    sample_threshold = min(row_threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    num_buckets = max(_FEWEST_PORTIONS, _PORTIONS_PER_TASK * shuffle_partitions(spark))
    pushdown_cols = [
        name
        for name in key_cols
        if isinstance(df.schema[name].dataType, IntegralType | StringType)
    ]
    # The extra empty key set forms a single group, whose count is the total sample size.
    hashes = posexplode(array(*map(_key_hash, [*key_sets, ()]))).alias("_set", "_hash")
    counts = (
        df.select(*key_cols)
        .sample(sample_threshold / row_threshold, seed=0)
        .select(hashes, *pushdown_cols)
        .groupBy("_set", "_hash")
        .agg(
            count("*").alias("_rows"),
            *(first(name).alias(name) for name in pushdown_cols),
        )
    )
    top_keys = (
        counts.where(col("_rows") >= sample_threshold)
        .orderBy(desc("_rows"))
        .take(num_buckets * len(key_sets) + 1)
    )

    def build_hot_keys(index: int, keys: Sequence[str]) -> HotKeys:
        hot = [
            row
            for row in top_keys
            if row["_set"] == index
            and row["_rows"] * num_buckets > top_keys[0]["_rows"]
        ]
        salts = {
            row["_hash"]: math.ceil(row["_rows"] * num_buckets / top_keys[0]["_rows"])
            for row in hot
        }
        values = {
            name: {row[name] for row in hot} for name in keys if name in pushdown_cols
        }
        return HotKeys(
            tuple(keys),
            salts,
            values,
            top_keys[0]["_rows"] * row_threshold // sample_threshold if top_keys else 0,
        )

    return [build_hot_keys(index, keys) for index, keys in enumerate(key_sets)]


def resolve_hot_keys(
    df: DataFrame, keys: Sequence[str], precomputed: HotKeys | None = None
) -> HotKeys:
    """Detect the hot values of ``keys``, or validate and reuse those ``precomputed`` from a cheaper table."""
    if precomputed is None:
        return find_hot_keys(df, keys)[0]
    if set(precomputed.columns) != set(keys):
        raise ValueError(
            f"Hot keys were found for {precomputed.columns}, not for {tuple(keys)}."
        )
    return precomputed


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a salted inner, left, semi or anti join against a lookup table of any size with one row per key.

    Lookup rows for hot keys are replicated once per salt. Input rows are salted by partition ID,
    which distributes exact duplicates and is stable across task retries.
    """
    hot = resolve_hot_keys(df, keys, hot)
    if not hot:
        return _join(df, lookup_df, keys, how)
    salted_df = df.withColumn("_salt", spark_partition_id() % hot.portions)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), hot.portions - 1))
    )
    return _join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame to estimate its size and return whether it fits within the broadcast limit."""
    row_bytes = lit(_BYTES_PER_VALUE * len(df.columns))
    for column in df.schema:
        if not isinstance(column.dataType, NumericType):
            row_bytes += coalesce(octet_length(col(column.name).cast("string")), lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= _broadcast_limit(df)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    small: bool | None = None,
) -> DataFrame:
    """Join a lookup table with one row per key, by broadcast if it is small and by :func:`salted_join` otherwise.

    Estimating its size takes an extra scan. Pass the result of :func:`fits_broadcast` as ``small`` to skip it.
    """
    if fits_broadcast(lookup_df) if small is None else small:
        return _join(df, broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df, keys, how)


def semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in ``keys_df``."""
    return lookup_join(df, keys_df.select(key).dropna().distinct(), [key], "left_semi")


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], size: float = 1
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it. Matching is null-safe and allows false positives.

    The keys are broadcast as a bounded-size Bloom filter, so the false positive rate grows with the key count.
    ``size`` is the fraction of the broadcast limit that the filter may use.
    """
    num_words = max(int(size * _broadcast_limit(df)) // (2 * _BYTES_PER_VALUE), 1)
    key_hash = _key_hash(keys)
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    word_index = pmod(shiftright(key_hash, 12), lit(num_words))
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``other_df``, using null-safe equality. Assumes few rows per key."""
    join_condition = [
        col(f"kept.{key}").eqNullSafe(col(f"other.{key}")) for key in keys
    ]
    return df.alias("kept").join(other_df.alias("other"), join_condition, "left_anti")


def repartition_for_sort(
    df: DataFrame, keys: Sequence[str], num_rows: int
) -> DataFrame:
    """Repartition by ``keys``, exceeding the configured shuffle partitions if tasks would sort too many rows."""
    spark = df.sparkSession
    min_partitions = _required_partitions(spark, num_rows)
    return (
        df.repartition(min_partitions, *keys)
        if min_partitions > shuffle_partitions(spark)
        else df.repartition(*keys)
    )


def repartition_with_slots(df: DataFrame, hot: HotKeys) -> DataFrame:
    """Repartition by ``hot.columns`` into small partitions and add the partition ID as ``slot``.

    All non-hot keys in a slot share a :func:`hash_bucket` over the configured shuffle partition count, so a table
    bucketed that way can be written without another shuffle. Hot keys are salted across multiple slots.
    """
    spark = df.sparkSession
    num_buckets = shuffle_partitions(df.sparkSession)
    num_partitions = num_buckets * max(
        math.ceil(_required_partitions(spark, hot.table_rows) / num_buckets), 1
    )
    salt = spark_partition_id() % hot.portions if hot else lit(0)
    partition_id = (hash_bucket(hot.columns, num_partitions) + salt) % num_partitions
    return df.withColumn("slot", partition_id.cast("int")).repartitionById(
        num_partitions, "slot"
    )


def hash_bucket(columns: Sequence[str], num_buckets: int) -> Column:
    """Hash the key columns to a uniformly distributed, zero-based bucket index."""
    return pmod(_key_hash(columns), lit(num_buckets))


def with_group_totals(
    df: DataFrame, aggs_by_keys: Mapping[tuple[str, ...], Mapping[str, Column]]
) -> DataFrame:
    """Add group-level aggregates to every row. An aggregate is null where any of its key columns is null.

    ``aggs_by_keys`` maps key columns to named aggregates. Each later grouping must refine the first, so that
    non-hot groups need a single shuffle and sort. Hot groups are aggregated and joined back instead.
    """
    hot = dict(zip(aggs_by_keys, find_hot_keys(df, *aggs_by_keys)))
    coarsest = next(iter(hot.values()))

    def aggregate_with_window(subset: DataFrame) -> DataFrame:
        if coarsest.columns:
            subset = repartition_for_sort(subset, coarsest.columns, coarsest.table_rows)
        # Process the finest grouping first so that coarser windows can reuse its sort order.
        for keys, aggregates in reversed(list(aggs_by_keys.items())):
            window, has_key = Window.partitionBy(*keys), all_not_null(keys)
            subset = subset.withColumns(
                {
                    name: when(has_key, expr.over(window))
                    for name, expr in aggregates.items()
                }
            )
        return subset.select(*dict.fromkeys(chain(df.columns, *aggs_by_keys.values())))

    def aggregate_with_join(subset: DataFrame) -> DataFrame:
        result = subset
        for keys, aggregates in aggs_by_keys.items():
            totals = subset.groupBy(*keys).agg(
                *(expr.alias(name) for name, expr in aggregates.items())
            )
            result = salted_join(result, totals, keys, hot=hot[keys])
        return result

    return coarsest.route(df, aggregate_with_window, aggregate_with_join, rereads=True)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all of the columns are non-null."""
    predicate = lit(True)
    for name in columns:
        predicate &= col(name).isNotNull()
    return predicate


def null_safe_key(columns: Sequence[str]) -> Column:
    """Combine zero or more columns into one join key in which nulls compare equal, as in ``groupBy``."""
    return struct(lit(0), *columns)


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on ``keys``, preserving the column order of ``left``."""
    joined = left.join(right, list(keys), how)
    return joined.select(
        *left.columns, *(name for name in joined.columns if name not in left.columns)
    )


def _required_partitions(spark: SparkSession, num_rows: int) -> int:
    return math.ceil(num_rows / int(spark.conf.get(SORT_ROWS, "500000")))


def _broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_BYTES, str(32 << 20)))


def _key_hash(columns: Sequence[str]) -> Column:
    return xxhash64(lit(0), *columns)
