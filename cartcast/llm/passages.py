"""Deduplicate passages across documents using sharded Aho-Corasick automata.

A window is a fixed number of consecutive words. A corpus has too many repeated windows for a single automaton,
and scanning every document against every shard does not scale, so windows are bucketed by content:

1. A window's anchor is its minimum n-gram hash (Schleimer et al., 2003). A window whose anchor appears in no
   other document cannot be a duplicate. The rest are bucketed by the location of their anchor's first occurrence.
2. Documents are split into segments of consecutive windows in the same bucket, which co-locates identical windows.
3. Each shard of buckets verifies repeated windows by exact comparison and merges them into passages.
4. Each shard compiles its passages into an automaton and scans its segments for all occurrences.

The bucket id is stored in the ``home`` column. Hashes are used only for partitioning; removal requires an exact match.
"""

import math
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from cartcast.llm.documents import Columns, map_groups, map_texts, select_document_texts
from cartcast.llm.ragged import parent_indices, runs
from cartcast.llm.words import Words, split_words_with_whitespace
from cartcast.operators.skew import fits_broadcast, lookup_join, salted_join
from cartcast.schemas import LONG, TEXT, schema
from cartcast.sources.scratch import Scratch, stored

WINDOW_WORDS = 50

_ANCHOR_FRACTION = 1 / 3
_WINDOWS_PER_BUCKET = 256
_SHARDS_PER_SKEWED_BUCKET = 8

_ANCHOR_RUNS_SCHEMA = schema(
    doc_id=LONG, origin=LONG, start=LONG, windows=LONG, anchor=LONG
)
_SEGMENTS_SCHEMA = schema(doc_id=LONG, origin=LONG, home=LONG, text=TEXT)
_PASSAGES_SCHEMA = schema(shard=LONG, text=TEXT, first_doc_id=LONG)
_OCCURRENCES_SCHEMA = schema(doc_id=LONG, start=LONG, stop=LONG, first_doc_id=LONG)
_CLEANED_SCHEMA = schema(
    doc_id=LONG,
    text=TEXT,
    n_words=LONG,
    n_removed=LONG,
    removed=ArrayType(schema(start=LONG, stop=LONG)),
)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, keep_layout: bool = True
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the ``removed`` word spans for each
    row. Matching uses the original input. Repeats within a single document and texts shorter than a window are
    kept, and null text is treated as empty. Rows with a null id are dropped. Duplicate rows are preserved and
    do not match each other. If ``keep_layout`` is false, the remaining words are joined with single spaces.
    """
    duplicates = find_repeated_passages(docs, window).where(
        col("doc_id") > col("first_doc_id")
    )
    spans = duplicates.groupBy("doc_id").agg(
        sort_array(collect_set(struct("start", "stop"))).alias("spans")
    )
    docs_with_spans = select_document_texts(docs).join(spans, "doc_id", "left")
    return map_texts(
        docs_with_spans,
        partial(_remove_spans, keep_layout=keep_layout),
        _CLEANED_SCHEMA,
    )


def find_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = 128 << 10
) -> DataFrame:
    """Find all occurrences of passages of at least ``window`` words shared by two or more documents.

    Each row has ``doc_id``, the half-open word span ``[start, stop)`` and ``first_doc_id``, the smallest id of a
    document containing the passage. Together the rows cover every repeated window. ``shard_bytes`` is the target
    text size per automaton and only affects where passages are split.
    """
    with Scratch(docs.sparkSession, "passages") as scratch:
        full_texts = select_document_texts(docs).withColumn("origin", lit(0).cast(LONG))
        segments = _build_bucketed_segments(
            full_texts, window, math.ceil(window * _ANCHOR_FRACTION), scratch
        )
        segments = _split_skewed_buckets(
            segments, window, shard_bytes * _SHARDS_PER_SKEWED_BUCKET, scratch
        )
        num_shards = (
            segments.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) // shard_bytes + 1
        segments = segments.withColumn("shard", pmod("home", lit(num_shards))).drop(
            "home"
        )
        deduped = segments.groupBy("shard", "text").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        passages = scratch.store(
            map_groups(
                deduped,
                "shard",
                partial(_verify_repeated_passages, window=window),
                _PASSAGES_SCHEMA,
            )
        )
        return stored(
            _scan_shards(segments, passages, 2 * shard_bytes, scratch),
            "passage-occurrences",
        )


def _build_bucketed_segments(
    texts: DataFrame, window: int, anchor_words: int, scratch: Scratch
) -> DataFrame:
    """Build segments of windows whose anchor spans documents. ``origin`` is a text's word offset in its document."""
    anchor_runs = scratch.store(
        map_texts(
            texts,
            partial(_find_anchor_runs, window=window, size=anchor_words),
            _ANCHOR_RUNS_SCHEMA,
        )
    )
    bucket_id = xxhash64(
        F.min("doc_id"), floor(min_by("start", "doc_id") / _WINDOWS_PER_BUCKET)
    )
    buckets = anchor_runs.groupBy("anchor").agg(
        bucket_id.alias("home"), (F.min("doc_id") < F.max("doc_id")).alias("recurs")
    )
    bucketed_runs = salted_join(
        anchor_runs,
        scratch.store(buckets.where("recurs").drop("recurs")),
        ["anchor"],
        "inner",
    )
    sorted_runs = sort_array(collect_set(struct("start", "windows", "home")))
    runs_by_text = scratch.store(
        bucketed_runs.groupBy("doc_id", "origin").agg(sorted_runs.alias("runs"))
    )
    texts_with_runs = texts.join(runs_by_text, ["doc_id", "origin"])
    return scratch.store(
        map_texts(
            texts_with_runs, partial(_extract_segments, window=window), _SEGMENTS_SCHEMA
        ),
        replacing=anchor_runs,
    )


def _split_skewed_buckets(
    stretches: DataFrame, window: int, max_bytes: int, scratch: Scratch
) -> DataFrame:
    """Split buckets with more than ``max_bytes`` of distinct text, using full windows as anchors.

    A very common n-gram causes skew by sending all of its contexts to one bucket. After the split, a bucket holds
    only windows that occur in one short range of one document, no matter how many documents repeat them.
    """
    segment_sizes = stretches.select(
        "home", xxhash64("text"), octet_length("text").alias("bytes")
    ).distinct()
    bucket_sizes = segment_sizes.groupBy("home").agg(F.sum("bytes").alias("bytes"))
    skewed_buckets = scratch.store(
        bucket_sizes.where(col("bytes") > max_bytes).select("home")
    )
    if skewed_buckets.isEmpty():
        return stretches
    unskewed, skewed = (
        lookup_join(stretches, skewed_buckets, ["home"], how)
        for how in ("left_anti", "left_semi")
    )
    return unskewed.unionByName(
        _build_bucketed_segments(skewed.drop("home"), window, window, scratch)
    )


def _scan_shards(
    stretches: DataFrame, passages: DataFrame, max_bytes: int, scratch: Scratch
) -> DataFrame:
    """Scan segments with their shard's automaton. Skewed shards are salted, with one automaton per salt."""
    salt_counts = stretches.groupBy("shard").agg(
        ceil(F.sum(octet_length("text")) / max_bytes).alias("salts")
    )
    skewed_shards = scratch.store(salt_counts.where(col("salts") > 1))
    can_broadcast = fits_broadcast(skewed_shards)
    num_salts = coalesce("salts", lit(1))
    salted_segments = lookup_join(
        stretches, skewed_shards, ["shard"], small=can_broadcast
    )
    salted_segments = salted_segments.withColumn(
        "salt", pmod(xxhash64("doc_id", "origin"), num_salts)
    )
    replicated_passages = lookup_join(
        passages, skewed_shards, ["shard"], small=can_broadcast
    )
    replicated_passages = replicated_passages.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    groups = [
        df.drop("salts").groupBy("shard", "salt")
        for df in (replicated_passages, salted_segments)
    ]
    return (
        groups[0].cogroup(groups[1]).applyInArrow(_match_passages, _OCCURRENCES_SCHEMA)
    )


def _find_anchor_runs(batch: pa.RecordBatch, window: int, size: int) -> Columns:
    """Find runs of consecutive windows that share an anchor of ``size`` words."""
    words = Words.split(batch["text"])
    window_starts, row_idx = words.grams(window)
    min_hashes, width = words.hashes(size), 1
    while step := min(width, window - size + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    run_starts, run_lengths = runs(min_hashes[window_starts], row_idx)
    window_starts = window_starts[run_starts]
    row_idx = row_idx[run_starts]
    origin = batch["origin"].to_numpy()[row_idx]
    return {
        "doc_id": batch["doc_id"].take(row_idx),
        "origin": origin,
        "start": origin + window_starts - words.bounds[row_idx],
        "windows": run_lengths,
        "anchor": min_hashes[window_starts].view(np.int64),
    }


def _extract_segments(batch: pa.RecordBatch, window: int) -> Columns:
    """Merge adjacent runs in the same bucket into segments and extract their text."""
    words = Words.split(batch["text"])
    row_idx = parent_indices(batch["runs"].value_lengths().to_numpy())
    starts, window_counts, bucket_ids = (
        field.to_numpy() for field in batch["runs"].flatten().flatten()
    )
    cumulative_gaps = starts + window_counts - np.cumsum(window_counts)
    segment_starts, _ = runs(row_idx, bucket_ids, cumulative_gaps)
    row_idx = row_idx[segment_starts]
    starts = starts[segment_starts]
    word_offsets = words.bounds[row_idx] + starts - batch["origin"].to_numpy()[row_idx]
    texts = words.phrases(
        word_offsets, np.add.reduceat(window_counts, segment_starts) + window - 1
    )
    return {
        "doc_id": batch["doc_id"].take(row_idx),
        "origin": starts,
        "home": bucket_ids[segment_starts],
        "text": texts,
    }


def _verify_repeated_passages(stretches: pa.Table, window: int) -> Columns:
    """Find repeated passages in distinct segments, given each segment's ``first`` and ``last`` document id.

    Two adjacent windows are merged into one passage if they only ever occur together. Every occurrence of a
    repeated window is therefore an occurrence of its entire passage.
    """
    words = Words.split(stretches["text"])
    window_starts, row_idx = words.grams(window)
    window_ids = words.identities(window)[window_starts]

    def aggregate_by_window_id(agg_func: np.ufunc, values: np.ndarray) -> np.ndarray:
        aggregated = np.empty(len(words), np.int64)
        aggregated[window_ids] = values
        agg_func.at(aggregated, window_ids, values)
        return aggregated[window_ids]

    def has_constant_neighbour(offset: int) -> np.ndarray:
        neighbour_ids = np.where(
            np.roll(window_starts, -offset) == window_starts + offset,
            np.roll(window_ids, -offset),
            -1,
        )
        neighbour_ids[np.roll(row_idx, -offset) != row_idx] = -1
        min_ids = aggregate_by_window_id(np.minimum, neighbour_ids)
        return (min_ids >= 0) & (
            min_ids == aggregate_by_window_id(np.maximum, neighbour_ids)
        )

    extends_previous = has_constant_neighbour(-1) & np.roll(
        has_constant_neighbour(1), 1
    )
    run_starts, run_lengths = runs(np.cumsum(~extends_previous))
    first_doc_ids = aggregate_by_window_id(
        np.minimum, stretches["first"].to_numpy()[row_idx]
    )[run_starts]
    last_doc_ids = aggregate_by_window_id(
        np.maximum, stretches["last"].to_numpy()[row_idx]
    )[run_starts]
    _, passage_idx = np.unique(window_ids[run_starts], return_index=True)
    passage_idx = passage_idx[first_doc_ids[passage_idx] < last_doc_ids[passage_idx]]
    return {
        "shard": np.full(len(passage_idx), stretches["shard"][0].as_py()),
        "text": words.phrases(
            window_starts[run_starts[passage_idx]],
            run_lengths[passage_idx] + window - 1,
        ),
        "first_doc_id": first_doc_ids[passage_idx],
    }


def _match_passages(passages: pa.Table, stretches: pa.Table) -> pa.Table:
    """Build an automaton from the passages and return its matches. Space padding enforces word boundaries."""
    automaton = ahocorasick.Automaton()
    for text, first_doc_id in zip(
        passages["text"].to_pylist(), passages["first_doc_id"].to_pylist()
    ):
        automaton.add_word(f" {text} ", (text.count(" ") + 1, first_doc_id))
    automaton.make_automaton()

    def iter_matches() -> Iterator[tuple[int, int, int, int]]:
        for segment in stretches.to_pylist():
            text = f" {segment['text']} "
            stop = segment["origin"]
            prev_end = 0
            for end, (length, first_doc_id) in automaton.iter(text):
                stop = stop + text.count(" ", prev_end, end)
                prev_end = end
                yield segment["doc_id"], stop - length, stop, first_doc_id

    matches = np.fromiter(
        iter_matches() if len(automaton) else (), (np.int64, len(_OCCURRENCES_SCHEMA))
    )
    return pa.table(list(matches.T), names=_OCCURRENCES_SCHEMA.names)


def _remove_spans(batch: pa.RecordBatch, keep_layout: bool) -> Columns:
    cleaned = [
        _remove_spans_from_text(row["text"], row["spans"] or [], keep_layout)
        for row in batch.to_pylist()
    ]
    return {
        "doc_id": batch["doc_id"],
        **dict(zip(_CLEANED_SCHEMA.names[1:], zip(*cleaned))),
    }


def _remove_spans_from_text(
    text: str, spans: list[dict], keep_layout: bool
) -> tuple[str, int, int, list[dict]]:
    """Remove the sorted ``spans`` and return (cleaned text, original word count, removed word count, merged spans)."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(span)
    words = (
        split_words_with_whitespace(text)
        if keep_layout and merged
        else text.encode().split()
    )
    num_words = len(words)
    for span in reversed(merged):
        del words[span["start"] : span["stop"]]
    if not keep_layout:
        text = b" ".join(words).decode()
    elif merged:
        text = "".join(words)
    return text, num_words, num_words - len(words), merged
