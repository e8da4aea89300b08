"""Text quality classifier: an additive model of lookup tables over surface-level text features."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cartcast.llm.additive import AdditiveModel, CyclicBoosting, logistic
from cartcast.llm.documents import Columns, select_document_texts, text_column
from cartcast.llm.ragged import parent_indices, runs
from cartcast.llm.samples import sample_labels
from cartcast.llm.words import (
    CONTROL,
    DIGIT,
    KINDS,
    LOWER,
    PUNCTUATION,
    SYMBOL,
    UPPER,
    Words,
    classify_bytes,
    is_whitespace,
    encode_texts,
)
from cartcast.schemas import DOUBLE, TEXT, schema

FEATURES = (
    "words",
    "mean_word_bytes",
    "longest_word_bytes",
    "words_per_line",
    "lower_case_share",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "unlettered_ending_share",
    "sentence_ending_share",
    "stutter_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

_SHORT_WORD_BYTES = 3
_HASH_BITS = 40
_FEATURES_SCHEMA = schema(**dict.fromkeys(FEATURES, DOUBLE))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 50_000,
    estimator: CyclicBoosting = CyclicBoosting(),
) -> AdditiveModel:
    """Train on at most ``max_rows`` documents whose ``label_col`` is 0 or 1. Collects features, never raw text.

    Duplicate rows count once. With no labelled documents, the model scores every text 0.5.
    """
    sample = select_document_texts(docs).join(
        broadcast(sample_labels(docs, labels, label_col, max_rows)), "doc_id"
    )
    features = sample.select(
        "doc_id", "label", text_column(measure, _FEATURES_SCHEMA).alias("measured")
    )
    table = (
        features.select("doc_id", "label", "measured.*")
        .distinct()
        .toArrow()
        .sort_by("doc_id")
    )
    return estimator.fit(
        np.array([table[name].to_numpy() for name in FEATURES]),
        table["label"].to_numpy(),
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (probability of label 1) and ``weakest`` (most negative term) for each row.

    Null and empty texts are scored with all features set to 0. ``weakest`` is null if no term is negative.
    """
    prediction = text_column(
        partial(_score_batch, model=model), schema(score=DOUBLE, weakest=TEXT)
    )
    return docs.select("doc_id", prediction.alias("scored")).select(
        "doc_id", "scored.*"
    )


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``FEATURES`` over each full text. Ratios with a zero denominator are 0."""
    data, offsets = encode_texts(texts)
    words = Words.where(data, offsets, ~is_whitespace(data))
    lines = Words.where(data, offsets, data != ord("\n"))
    text_idx = parent_indices(words.counts)
    word_lengths = np.diff(words.starts) - 1
    last_byte_idx = words.starts[1:] - 2
    byte_kinds = classify_bytes(words.data)
    text_sizes = np.diff(words.starts[words.bounds])
    kind_counts = np.bincount(
        parent_indices(text_sizes) * len(KINDS) + byte_kinds,
        minlength=len(texts) * len(KINDS),
    )
    kind_ratios = kind_counts.reshape(-1, len(KINDS)).T / np.maximum(
        text_sizes - words.counts, 1
    )

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, len(texts)) / np.maximum(words.counts, 1)

    hashes = words.hashes(1)
    max_word_lengths = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_lengths, text_idx, word_lengths)
    repeats_previous = np.ones(len(words), bool)
    repeats_previous[runs(hashes, text_idx)[0]] = False
    repeated_word_ratio, top_word_ratio = _ngram_repetition_ratios(words, 1)
    return {
        "words": words.counts.astype(float),
        "mean_word_bytes": mean_over_words(word_lengths),
        "longest_word_bytes": max_word_lengths.astype(float),
        "words_per_line": words.counts / np.maximum(lines.counts, 1),
        "lower_case_share": kind_ratios[LOWER],
        "upper_case_share": kind_ratios[UPPER],
        "digit_share": kind_ratios[DIGIT],
        "punctuation_share": kind_ratios[PUNCTUATION],
        "symbol_share": kind_ratios[SYMBOL] + kind_ratios[CONTROL],
        "short_word_share": mean_over_words(word_lengths <= _SHORT_WORD_BYTES),
        "letterless_word_share": mean_over_words(
            np.minimum.reduceat(byte_kinds, words.starts[:-1]) > UPPER
        ),
        "unlettered_ending_share": mean_over_words(byte_kinds[last_byte_idx] > UPPER),
        "sentence_ending_share": mean_over_words(
            np.isin(words.data[last_byte_idx], list(b".!?"))
        ),
        "stutter_share": mean_over_words(repeats_previous),
        "top_word_share": top_word_ratio,
        "repeated_word_share": repeated_word_ratio,
        "repeated_trigram_share": _ngram_repetition_ratios(words, 3)[0],
        "repeated_line_share": _ngram_repetition_ratios(lines, 1)[0],
    }


def _ngram_repetition_ratios(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text fractions of n-grams that repeat any earlier n-gram and that repeat the most frequent one."""
    (ngram_starts, text_idx), ngram_counts = words.grams(size), words.gram_counts(size)
    keys = np.sort(
        text_idx << _HASH_BITS
        | (words.hashes(size)[ngram_starts] >> 64 - _HASH_BITS).view(np.int64)
    )
    run_starts, freqs = runs(keys)
    text_idx = keys[run_starts] >> _HASH_BITS
    max_repeats = np.zeros(len(ngram_counts), np.int64)
    np.maximum.at(max_repeats, text_idx, freqs - 1)
    return np.bincount(text_idx, freqs - 1, len(ngram_counts)) / np.maximum(
        ngram_counts, 1
    ), max_repeats / np.maximum(ngram_counts, 1)


def _score_batch(texts: pa.Array, model: AdditiveModel) -> Columns:
    features = measure(texts)
    contributions = model.contributions(np.array([features[name] for name in FEATURES]))
    term_names = np.array(
        [" & ".join(FEATURES[feature] for feature in term) for term in model.tables],
        object,
    )
    weakest = np.where(
        contributions.min(axis=0) < 0, term_names[contributions.argmin(axis=0)], None
    )
    return {
        "score": logistic(model.intercept + contributions.sum(axis=0)),
        "weakest": weakest,
    }
