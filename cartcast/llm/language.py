"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed from left to right into the longest phrases that occur in a language's sample. A suffix
automaton of the sample finds them in one step per byte. The better the sample predicts the text, the fewer
phrases are needed. Texts are normalized to lowercase letters and single spaces, and compared as UTF-8 bytes.

Licences, footers and other passages shared across languages carry no signal about the surrounding text. This
boilerplate is learned along with the samples and excluded from the phrase counts of every language.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, row_number, xxhash64
from pyspark.sql.types import BinaryType

from cartcast.llm.documents import Columns, map_texts, text_column, sanitize_text
from cartcast.llm.ragged import counts_to_offsets, parent_indices, concat_ranges
from cartcast.llm.samples import draw
from cartcast.llm.words import Words
from cartcast.runtime import create_small_dataframe
from cartcast.schemas import DOUBLE, LONG, TEXT, schema
from cartcast.sources.scratch import Scratch

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
MAX_SAMPLE_BYTES = 4 << 20

_NUM_EXCERPTS = 512
_SHINGLE_WORDS = 5
# If a text's fraction of non-boilerplate words is below this, the whole text is parsed, boilerplate included.
_MIN_NON_BOILERPLATE_RATIO = 0.1
_BATCH_BYTES = 4 << 20
_CHUNK_BYTES, _LEAD_BYTES = 512, 64
# Adjacent phrases are not independent evidence, so it takes this many bits to double the odds.
_BITS_PER_DOUBLING = 4

_PREDICTION_SCHEMA = schema(lang_pred=TEXT, score=DOUBLE, bits_per_byte=DOUBLE)


@dataclass(frozen=True)
class SuffixAutomaton:
    """Automaton matching exactly the substrings of a sample from state 0, with at most three transitions per byte."""

    sample_bytes: int
    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> Self:
        """Build the automaton using the online construction of Blumer et al. (1985)."""
        adjacency = [{}]
        links = [-1]
        max_len = [0]
        last = 0

        def add_state(
            transitions: dict[int, int], suffix_link: int, length: int
        ) -> int:
            adjacency.append(transitions)
            links.append(suffix_link)
            max_len.append(length)
            return len(adjacency) - 1

        for byte in sample:
            state, last = last, add_state({}, 0, max_len[last] + 1)
            while state >= 0 and byte not in adjacency[state]:
                adjacency[state][byte] = last
                state = links[state]
            if state < 0:
                continue
            target = links[last] = adjacency[state][byte]
            if max_len[target] > max_len[state] + 1:
                clone = links[target] = links[last] = add_state(
                    dict(adjacency[target]), links[target], max_len[state] + 1
                )
                while state >= 0 and adjacency[state].get(byte) == target:
                    adjacency[state][byte] = clone
                    state = links[state]
        edges = (
            (state, *edge)
            for state, transitions in enumerate(adjacency)
            for edge in transitions.items()
        )
        sources, labels, targets = np.fromiter(edges, (np.int32, 3)).T
        return cls(len(sample), sources.copy(), labels.astype(np.uint8), targets.copy())

    @property
    def bits_per_phrase(self) -> float:
        """Bits to encode a phrase as a sample position or a literal byte, making samples of any size comparable."""
        return math.log2(self.sample_bytes + 256)

    def parsing_table(self) -> tuple[np.ndarray, bytes, int]:
        """Return a flat transition table, a byte-to-symbol mapping and the limit that identifies phrase starts.

        ``table[state + symbol]`` is the next state, and parsing starts in state 0. Where the automaton has no
        transition, the symbol starts a new phrase and leads to a copy of the state reached by that symbol alone.
        Only these copies are numbered below the limit.
        """
        alphabet = np.unique(self.labels)
        width = len(alphabet) + 1
        symbols = np.zeros(256, np.uint8)
        symbols[alphabet] = np.arange(1, width)
        table = np.tile(
            np.arange(width, dtype=np.int32) * width,
            (width + self.targets.max() + 1, 1),
        )
        table[width + self.sources, symbols[self.labels]] = (
            width + self.targets
        ) * width
        table[1:width] = table[table[width, 1:] // width]
        return table.ravel(), symbols.tobytes(), width * width


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language, plus the hashes of the ``boilerplate`` word shingles."""

    automata: Mapping[str, SuffixAutomaton]
    boilerplate: pd.Index = field(default_factory=lambda: pd.Index([], np.int64))


def fit_languages(
    docs: DataFrame,
    sample_bytes: int = 64 << 10,
    max_documents: int = 2_000,
    max_boilerplate: int = 200_000,
) -> LanguageModel:
    """Fit an automaton for each non-null ``lang`` whose ``text`` contains letters.

    About ``max_documents`` documents per language are sampled by id and split into excerpts. Each language's
    sample holds at most ``sample_bytes`` of distinct excerpts from all parts of those documents, so duplicate
    rows and very long texts do not dominate. The combined sample size is capped at ``MAX_SAMPLE_BYTES``. The
    ``max_boilerplate`` most frequent shingles shared across languages in the sampled documents are boilerplate.
    """
    labelled = docs.where(col("lang").isNotNull()).select(
        "doc_id", col("lang").cast(TEXT), sanitize_text()
    )
    counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    fractions = [
        {"lang": lang, "share": max_documents / count} for lang, count in counts
    ]
    fractions = create_small_dataframe(
        docs.sparkSession, fractions, schema(lang=TEXT, share=DOUBLE)
    )
    sampled_docs = (
        labelled.join(broadcast(fractions), "lang")
        .where(draw() < col("share"))
        .select("lang", "text")
    )
    excerpt_bytes = max(
        min(sample_bytes, MAX_SAMPLE_BYTES // max(len(counts), 1)) // _NUM_EXCERPTS, 1
    )
    with Scratch(docs.sparkSession, "languages") as scratch:
        sampled_docs = scratch.store(sampled_docs)
        boilerplate = _find_boilerplate_shingles(sampled_docs, max_boilerplate)
        samples = _collect_language_samples(sampled_docs, excerpt_bytes, boilerplate)
    return LanguageModel(
        {lang: SuffixAutomaton.of(samples[lang]) for lang in sorted(samples)},
        boilerplate,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` (estimated cross-entropy) for each row.

    The prediction is the language whose phrases cost the fewest bits, with ties broken by code point order. The
    score, from 0 to 1, compares it with the other languages and a raw byte encoding baseline, so it is low for
    an unknown script. A text without letters, or any text under an empty model, gets ``und`` with score 0.
    """
    return docs.select("doc_id", _prediction_column(model).alias("language")).select(
        "doc_id", "language.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all in the model) with at least ``min_score``."""
    prediction = _prediction_column(model)
    is_allowed = prediction["lang_pred"].isin(
        *(model.automata if languages is None else languages)
    )
    return docs.where(
        is_allowed
        & (prediction["lang_pred"] != UNDETERMINED)
        & (prediction["score"] >= min_score)
    )


def count_phrases(
    data: np.ndarray, bounds: np.ndarray, automata: Sequence[SuffixAutomaton]
) -> np.ndarray:
    """Count the phrases each automaton needs to parse each text in a ragged byte array.

    Texts are split into chunks that are parsed in lockstep. Parses starting at different positions converge
    quickly, so each chunk's initial state is predicted from a few preceding warm-up bytes. If the previous chunk
    ends in a different state, the chunk is reparsed from that state, which keeps the counts exact.
    """
    chunk_counts = -(-np.diff(bounds) // _CHUNK_BYTES)
    text_indices = parent_indices(chunk_counts)
    offsets = concat_ranges(0, chunk_counts) * _CHUNK_BYTES
    starts = bounds[text_indices] + offsets
    lengths = np.minimum(bounds[text_indices + 1] - starts, _CHUNK_BYTES)
    by_step = sliding_window_view(
        np.pad(data, (_LEAD_BYTES, _CHUNK_BYTES)), _LEAD_BYTES + _CHUNK_BYTES
    )[starts].T
    step_bytes = by_step.tobytes()

    def count_for_automaton(automaton: SuffixAutomaton) -> np.ndarray:
        table, byte_to_symbol, limit = automaton.parsing_table()
        steps = np.frombuffer(step_bytes.translate(byte_to_symbol), np.uint8).reshape(
            by_step.shape
        )
        warmup = steps[:_LEAD_BYTES]
        body = steps[_LEAD_BYTES:]
        states, counts = np.zeros((2, len(starts)), np.int32)
        for symbols in warmup:
            states = table.take(states + symbols)
        states = predicted_states = np.where(offsets > 0, states, 0)
        for position, symbols in enumerate(body):
            states = table.take(states + symbols)
            counts += (states < limit) & (position < lengths)
        transitions = memoryview(table)
        for chunk in np.flatnonzero(offsets).tolist():
            if (state := int(states[chunk - 1])) != predicted_states[chunk]:
                count = 0
                for symbol in body[: lengths[chunk], chunk].tobytes():
                    state = transitions[state + symbol]
                    count += state < limit
                states[chunk], counts[chunk] = state, count
        return np.diff(counts_to_offsets(counts)[counts_to_offsets(chunk_counts)])

    return np.array([count_for_automaton(automaton) for automaton in automata])


def _prediction_column(model: LanguageModel) -> Column:
    return text_column(
        partial(_predict_batch, model=model), _PREDICTION_SCHEMA, _BATCH_BYTES
    )


def _predict_batch(texts: pa.Array, model: LanguageModel) -> Columns:
    if not model.automata:
        num_rows = len(texts)
        return {
            "lang_pred": [UNDETERMINED] * num_rows,
            "score": np.zeros(num_rows),
            "bits_per_byte": [None] * num_rows,
        }
    languages, automata = zip(*sorted(model.automata.items()))
    data, bounds = _strip_boilerplate(texts, model.boilerplate)
    phrase_costs = np.array([[automaton.bits_per_phrase] for automaton in automata])
    bits = count_phrases(data, bounds, automata) * phrase_costs
    lengths = np.diff(bounds)
    candidate_bits = np.vstack([bits, 8 * lengths])
    odds = np.exp2((candidate_bits.min(axis=0) - candidate_bits) / _BITS_PER_DOUBLING)
    has_no_letters = ~pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    )
    return {
        "lang_pred": np.where(
            has_no_letters,
            UNDETERMINED,
            np.array(languages, object)[bits.argmin(axis=0)],
        ),
        "score": np.where(
            has_no_letters, 0.0, odds[:-1].max(axis=0) / odds.sum(axis=0)
        ),
        "bits_per_byte": pa.array(
            bits.min(axis=0) / np.maximum(lengths, 1), mask=has_no_letters
        ),
    }


def _find_boilerplate_shingles(sampled_docs: DataFrame, limit: int) -> pd.Index:
    with_lang_hash = sampled_docs.withColumn("lang", xxhash64("lang"))
    shingles = map_texts(
        with_lang_hash, _shingles_by_language, schema(lang=LONG, shingle=LONG)
    ).groupBy("shingle")
    shared = shingles.agg(
        F.count("*").alias("uses"), (F.min("lang") < F.max("lang")).alias("shared")
    ).where("shared")
    return pd.Index(
        shared.orderBy(desc("uses"), "shingle")
        .limit(limit)
        .toArrow()["shingle"]
        .to_numpy(),
        np.int64,
    )


def _shingles_by_language(batch: pa.RecordBatch) -> Columns:
    words = Words.folded(batch["text"], digits=False)
    starts, row_indices = words.grams(_SHINGLE_WORDS)
    return {
        "lang": batch["lang"].take(row_indices),
        "shingle": words.hashes(_SHINGLE_WORDS)[starts].view(np.int64),
    }


def _collect_language_samples(
    sampled_docs: DataFrame, length: int, boilerplate: pd.Index
) -> dict[str, bytearray]:
    extract = partial(_extract_excerpts, length=length, boilerplate=boilerplate)
    excerpts = map_texts(
        sampled_docs, extract, schema(lang=TEXT, excerpt=BinaryType())
    ).distinct()
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("excerpt"), "excerpt")
    )
    samples = {}
    for row in sorted(
        excerpts.select(rank.alias("rank"), "*")
        .where(col("rank") <= _NUM_EXCERPTS)
        .collect()
    ):
        samples.setdefault(row.lang, bytearray()).extend(row.excerpt)
    return samples


def _extract_excerpts(
    batch: pa.RecordBatch, length: int, boilerplate: pd.Index
) -> Columns:
    data, bounds = _strip_boilerplate(batch["text"], boilerplate)
    excerpts = [
        (row, data[offset : min(offset + length, stop)].tobytes())
        for row, (start, stop) in enumerate(zip(bounds, bounds[1:]))
        for offset in range(start, stop, length)
    ]
    row_indices = np.array([row for row, _ in excerpts], np.int64)
    return {
        "lang": batch["lang"].take(row_indices),
        "excerpt": [excerpt for _, excerpt in excerpts],
    }


def _strip_boilerplate(
    texts: pa.Array, boilerplate: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Remove words covered by a boilerplate shingle and return the texts as a ragged byte array."""
    words = Words.folded(texts, digits=False)
    starts, _ = words.grams(_SHINGLE_WORDS)
    boilerplate_starts = starts[
        boilerplate.get_indexer(words.hashes(_SHINGLE_WORDS)[starts].view(np.int64))
        >= 0
    ]
    keep_mask = np.ones(len(words), bool)
    lengths = np.diff(words.starts)
    keep_mask[boilerplate_starts[:, None] + np.arange(_SHINGLE_WORDS)] = False
    keep_mask |= np.repeat(
        np.diff(counts_to_offsets(keep_mask)[words.bounds])
        < _MIN_NON_BOILERPLATE_RATIO * words.counts,
        words.counts,
    )
    return (
        words.data[np.repeat(keep_mask, lengths)],
        counts_to_offsets(lengths * keep_mask)[words.bounds],
    )
