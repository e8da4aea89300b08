"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed word count.
The training stream is a sequence of slots. Slot ``i`` is assigned the point ``i / golden ratio`` modulo 1, and
the cumulative weights map that point to a source, whose next block fills the slot. Any contiguous range of the
stream therefore matches the overall source proportions to within a few blocks.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from cartcast.functions.draws import DEFAULT_SEED
from cartcast.llm.documents import (
    Columns,
    map_texts,
    select_document_texts,
    deduplicate_by_doc_id,
    text_column,
)
from cartcast.llm.ragged import parent_indices
from cartcast.llm.words import count_words, split_words_with_whitespace
from cartcast.operators.ordering import with_row_index, with_running_totals
from cartcast.operators.skew import null_safe_key, lookup_join
from cartcast.runtime import shuffle_partitions
from cartcast.schemas import LONG, TEXT, schema
from cartcast.sources.scratch import stored

BLOCK_WORDS = 2_048

_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2
_NUM_STRIDE_CANDIDATES = 64
_MAX_SLICE_ROWS = 100_000
_SLICES_PER_TASK = 4
_ZONES_PER_SOURCE = 16

_PLACEMENT_SCHEMA = schema(
    slot=LONG, offset=LONG, source=TEXT, epoch=LONG, first_word=LONG, n_words=LONG
)


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialized table of ``doc_id``, ``source`` and ``size`` (word count, 0 for null text).

    Rows with a null ID are dropped and the result is deduplicated. A null source is treated as a regular source.
    """
    word_count = text_column(
        lambda texts: {"size": count_words(texts)}, schema(size=LONG)
    )["size"]
    valid_docs = docs.where(col("doc_id").isNotNull())
    sizes = valid_docs.select(
        col("doc_id").cast(LONG), col("source").cast(TEXT), word_count.alias("size")
    )
    return stored(sizes.distinct(), "document-sizes")


def assign_round_robin_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, with sources sorted by code point, nulls last."""
    sources = sizes.select("source").distinct().withColumn("unnamed", isnull("source"))
    weight = lit([float(weight) for weight in weights])[col("number") % len(weights)]
    return with_row_index(sources, [], ["unnamed", "source"], "number").select(
        "source", weight.alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Return a materialized table of ``source``, ``source_docs``, ``source_size``, ``weight`` and ``target``.

    Sizes and targets are in words. A budget of ``total_share`` times the total word count is allocated by weight.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other
    sources. A source without a positive weight gets a target of 0.
    """
    sources = sizes.groupBy("source").agg(
        F.count("*").alias("source_docs"), F.sum("size").alias("source_size")
    )
    max_weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    sources = stored(
        join_on_source(sources, max_weights).withColumn(
            "weight", greatest("weight", lit(0.0))
        ),
        "sources",
    )
    scale = _words_per_weight(sources, float(total_share), float(max_epochs))
    return sources.withColumn(
        "target", least(col("source_size") * float(max_epochs), col("weight") * scale)
    )


def mix(
    sizes: DataFrame,
    targets: DataFrame,
    block_words: int = BLOCK_WORDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build the training stream as document chunks. Each row places ``n_words`` words of ``doc_id``, starting at
    ``first_word``, at ``offset`` in block ``slot``, and records the chunk's ``source`` and ``epoch``.

    Each source contributes its target, rounded down to whole words, so only its last block can be partial.
    Documents are sampled without replacement within an epoch. The result depends on the seed, but not on row order.
    """
    quota = floor("target")
    quotas = targets.where(quota > 0).withColumns(
        {"quota": quota, "blocks": _ceil_div(quota, block_words)}
    )
    first_cell = (col("blocks_running") - col("blocks")).alias("first_cell")
    allocations = stored(
        with_running_totals(quotas, [], ["source"], ["blocks"]).select(
            *quotas.columns, first_cell
        ),
        "shares",
    )
    chunks = _assign_blocks(sizes, allocations, block_words, seed).join(
        build_slot_schedule(allocations), ["first_cell", "block"]
    )
    return chunks.select("doc_id", *_PLACEMENT_SCHEMA.names)


def build_slot_schedule(allocations: DataFrame) -> DataFrame:
    """Map each ``slot`` to its source's ``first_cell`` and to ``block``, its rank among that source's slots.

    The unit interval has one cell per slot, and each source covers ``blocks`` cells starting at ``first_cell``.
    The golden ratio step is approximated by an integer stride that visits every cell once, so each source gets
    exactly its allocated number of slots.
    """
    spark = allocations.sparkSession
    num_sources, num_slots = allocations.agg(
        F.count("*"), coalesce(F.sum("blocks"), lit(0))
    ).first()
    cell = (
        col("slot").cast("decimal(19, 0)")
        * find_golden_ratio_stride(num_slots)
        % max(num_slots, 1)
    ).cast(LONG)
    # Bin cells into zones to turn the range join on cumulative weights into an equi-join.
    zone_width = num_slots // (_ZONES_PER_SOURCE * num_sources + 1) + 1
    last_cell = col("first_cell") + col("blocks") - 1
    zones = explode(
        sequence(_part(col("first_cell"), zone_width), _part(last_cell, zone_width))
    ).alias("zone")
    slots = (
        spark.range(num_slots)
        .toDF("slot")
        .withColumn("cell", cell)
        .withColumn("zone", _part(col("cell"), zone_width))
    )
    assignments = lookup_join(
        slots, allocations.select("first_cell", "blocks", zones), ["zone"], "inner"
    )
    assignments = assignments.where(
        col("cell").between(col("first_cell"), last_cell)
    ).select("slot", "first_cell")
    sliced = assignments.withColumn(
        "slice", _part(col("slot"), _rows_per_slice(allocations, num_slots))
    )
    return _with_offsets(sliced, ["first_cell"], ["slot"], lit(1), "block").drop(
        "slice"
    )


def find_golden_ratio_stride(num_cells: int) -> int:
    """Return a stride near ``num_cells / golden ratio`` that is coprime with ``num_cells``.

    Smaller continued fraction terms spread the points more evenly; the golden ratio's terms are all 1.
    """

    def discrepancy_score(stride: int) -> float:
        dividend = num_cells
        divisor = stride
        quotient_sum = 0
        while divisor:
            dividend, divisor, quotient_sum = (
                divisor,
                dividend % divisor,
                quotient_sum + dividend // divisor,
            )
        return quotient_sum if dividend == 1 else math.inf

    nearest = round(num_cells / _GOLDEN_RATIO)
    candidates = range(
        max(nearest - _NUM_STRIDE_CANDIDATES, 1), nearest + _NUM_STRIDE_CANDIDATES
    )
    return min(
        candidates,
        key=lambda stride: (discrepancy_score(stride), abs(stride - nearest)),
    )


def attach_chunk_texts(docs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add ``text`` to the chunks from :func:`mix`, preserving each word's trailing whitespace."""
    placements = chunks.groupBy("doc_id").agg(
        collect_list(struct(*_PLACEMENT_SCHEMA.names)).alias("places")
    )
    matched_docs = deduplicate_by_doc_id(select_document_texts(docs)).join(
        placements, "doc_id"
    )
    return map_texts(
        matched_docs,
        _extract_chunks,
        schema(*schema(doc_id=LONG), *_PLACEMENT_SCHEMA, text=TEXT),
    )


def join_on_source(df: DataFrame, sources: DataFrame, how: str = "left") -> DataFrame:
    """Join to a lookup table with one row per ``source``, using a null-safe join key."""
    join_key = null_safe_key(["source"])
    lookup_df = sources.withColumn("source_key", join_key).drop("source")
    return lookup_join(
        df.withColumn("source_key", join_key), lookup_df, ["source_key"], how
    ).drop("source_key")


def _words_per_weight(
    sources: DataFrame, total_share: float, max_epochs: float
) -> float:
    """Return the number of words allocated per unit of weight to sources below their epoch cap.

    Sources are sorted by size-to-weight ratio, descending, so uncapped sources come first. Each candidate cutoff
    between uncapped and capped sources gives a lower bound on the result. The bound is exact at the correct
    cutoff, so the result is the maximum over all cutoffs.
    """
    ranked = sources.withColumn("scarcity", -try_divide("source_size", "weight"))
    totals = with_running_totals(
        ranked, [], ["scarcity", "source"], ["source_size", "weight"]
    )
    total_words = col("source_size_total")
    remaining_budget = (
        total_words * total_share
        - (total_words - col("source_size_running")) * max_epochs
    )
    return (
        totals.agg(F.max(try_divide(remaining_budget, "weight_running"))).first()[0]
        or 0.0
    )


def _assign_blocks(
    sizes: DataFrame, allocations: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents and split them into chunks, each assigned to a ``block``."""
    epochs = explode(sequence(lit(0), _ceil_div(col("quota"), col("source_size")) - 1))
    doc_epochs = join_on_source(
        sizes.where(col("size") > 0), allocations, "inner"
    ).withColumn("epoch", epochs)
    sort_key = xxhash64(lit(seed), "epoch", "doc_id")
    # Slices are ranges of the sort key, so the slice count does not affect the order.
    num_slices = _ceil_div(col("source_docs"), _rows_per_slice(sizes, sizes.count()))
    shuffled = doc_epochs.withColumns(
        {"ticket": sort_key, "slice": floor((sort_key / 2.0**64 + 0.5) * num_slices)}
    )
    doc_offsets = _with_offsets(
        shuffled, ["first_cell", "epoch"], ["ticket", "doc_id"], col("size"), "earlier"
    )
    doc_start = col("epoch") * col("source_size") + col("earlier")
    doc_end = least(doc_start + col("size"), "quota")
    blocks = explode(
        sequence(_part(doc_start, block_words), _part(doc_end - 1, block_words))
    )
    start = greatest(doc_start, col("block") * block_words)
    end = least(doc_end, (col("block") + 1) * block_words)
    placement_cols = {
        "offset": start % block_words,
        "first_word": start - doc_start,
        "n_words": end - start,
    }
    return (
        doc_offsets.where(doc_start < doc_end)
        .withColumn("block", blocks)
        .withColumns(placement_cols)
    )


def _with_offsets(
    df: DataFrame, keys: list[str], order_by: list[str], value: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group, ordered by ``slice`` and then ``order_by``.

    Each window partition holds only one slice of a group or the group's per-slice totals.
    """
    slice_totals = df.groupBy(*keys, "slice").agg(F.sum(value).alias("total"))
    slice_offset = F.sum("total").over(
        Window.partitionBy(*keys).orderBy("slice")
    ) - col("total")
    joined = df.join(
        slice_totals.select(*keys, "slice", slice_offset.alias(output_col)),
        [*keys, "slice"],
    )
    offset_in_slice = (
        F.sum(value).over(Window.partitionBy(*keys, "slice").orderBy(*order_by)) - value
    )
    return joined.withColumn(output_col, col(output_col) + offset_in_slice)


def _extract_chunks(batch: pa.RecordBatch) -> Columns:
    chunk_counts = batch["places"].value_lengths().to_numpy()
    placements = dict(zip(_PLACEMENT_SCHEMA.names, batch["places"].flatten().flatten()))
    starts = placements["first_word"].to_numpy()
    spans = iter(
        np.stack([starts, starts + placements["n_words"].to_numpy()], axis=1).tolist()
    )
    chunk_texts = []
    for text, count in zip(batch["text"].to_pylist(), chunk_counts.tolist()):
        words = split_words_with_whitespace(text)
        chunk_texts += ["".join(words[slice(*next(spans))]) for _ in range(count)]
    return {
        "doc_id": batch["doc_id"].take(parent_indices(chunk_counts)),
        **placements,
        "text": chunk_texts,
    }


def _rows_per_slice(df: DataFrame, num_rows: int) -> int:
    return min(
        num_rows // (_SLICES_PER_TASK * shuffle_partitions(df.sparkSession)) + 1,
        _MAX_SLICE_ROWS,
    )


def _part(position: Column, size: Column | int) -> Column:
    return call_function("div", position, lit(size))


def _ceil_div(value: Column, size: Column | int) -> Column:
    return _part(value + size - 1, size)
