"""Toxicity scoring by k-nearest-neighbour voting over labelled examples, using exact TF-IDF cosine similarity.

With a full vocabulary, the similarity of long texts is dominated by topic rather than by a few insults. The
vocabulary is therefore limited to words associated with the toxic label, plus one out-of-vocabulary (OOV) term.
Term weights are ``(1 + ln count) * (1 + ln((1 + documents) / (1 + document frequency)))``, over the whole corpus.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType

from cartcast.llm.block_max import NO_NEIGHBOUR, BlockMaxIndex, SparseVectors
from cartcast.llm.documents import (
    Columns,
    to_list_array,
    map_texts,
    select_document_texts,
    to_record_batch,
    text_column,
)
from cartcast.llm.ragged import parent_indices
from cartcast.llm.samples import sample_labels
from cartcast.llm.words import Words
from cartcast.schemas import DOUBLE, LONG, TEXT, schema
from cartcast.sources.scratch import Scratch, stored

# Critical value of the likelihood-ratio statistic at p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.1
# In large samples even common words are significant, so also require this toxic-to-clean frequency ratio.
_MIN_FREQUENCY_RATIO = 3
_MIN_TERMS = 16
# Added to every distance so that an exact match does not take all the weight.
_DISTANCE_OFFSET = 0.1

_TERM_COUNTS_SCHEMA = schema(
    terms=ArrayType(IntegerType()), counts=ArrayType(IntegerType())
)
_DOC_FREQUENCY_SCHEMA = schema(term=IntegerType(), rows=LONG)
_NEIGHBOUR_SCHEMA = schema(doc_id=LONG, label=IntegerType(), cosine=DOUBLE)
_SCORES_SCHEMA = schema(
    score=DOUBLE,
    vote=DOUBLE,
    neighbours=ArrayType(_NEIGHBOUR_SCHEMA),
    terms=ArrayType(TEXT),
)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model with labelled examples in index order. ``curve`` maps raw votes to calibrated probabilities."""

    vocabulary: Sequence[str]
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    voters: int
    curve: tuple[Sequence[float], Sequence[float]] = ((0.0, 1.0), (0.0, 1.0))

    def votes(self, positions: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the fraction of toxic neighbours, weighted by similarity over distance, or 0 with no neighbours."""
        weights = cosines / (1 - cosines + _DISTANCE_OFFSET)
        toxic = (weights * np.append(self.example_labels, 0)[positions]).sum(axis=1)
        total = weights.sum(axis=1)
        return np.divide(toxic, total, out=np.zeros(len(total)), where=total > 0)

    def votes_of_others(
        self, doc_ids: pa.Array, terms: pa.Array, counts: pa.Array
    ) -> pa.Array:
        """Return the leave-one-out vote for each example."""
        positions, cosines = self.index.nearest(
            tf_idf(terms, counts, self.idf), self.voters + 1
        )
        is_other = self.example_ids[positions] != doc_ids.to_numpy()[:, None]
        return pa.array(
            self.votes(
                positions,
                cosines * (is_other & (is_other.cumsum(axis=1) <= self.voters)),
            )
        )

    def scores(self, terms: pa.Array, counts: pa.Array, top_k: int) -> Columns:
        vectors = tf_idf(terms, counts, self.idf)
        positions, cosines = self.index.nearest(vectors, self.voters)
        votes = self.votes(positions, cosines)
        in_top_k = (positions != NO_NEIGHBOUR) & (np.arange(self.voters) < top_k)
        nearest = positions[in_top_k]
        neighbours = [
            self.example_ids[nearest],
            self.example_labels[nearest],
            cosines[in_top_k].clip(0, 1),
        ]
        in_vocab = vectors.terms < len(self.vocabulary)
        words = pa.array(self.vocabulary, pa.string()).take(vectors.terms[in_vocab])
        return {
            "score": np.interp(votes, *self.curve),
            "vote": votes,
            "neighbours": to_list_array(
                pa.StructArray.from_arrays(neighbours, _NEIGHBOUR_SCHEMA.names),
                in_top_k.sum(axis=1),
            ),
            "terms": to_list_array(
                words,
                np.bincount(
                    parent_indices(vectors.sizes)[in_vocab], minlength=len(vectors)
                ),
            ),
        }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 30_000,
    max_terms: int = 4_096,
    n_neighbours: int = 15,
) -> tuple[ToxicityModel, DataFrame]:
    """Fit a model on up to ``max_examples`` documents whose ``label_col`` is 0 or 1, with up to ``max_terms`` words.

    These limits bound the model size. Document frequencies are computed over all ``docs``, and scores are
    calibrated on leave-one-out votes. Duplicate rows count as one example. With no examples, every text
    scores 0. Also returns the materialised :func:`term_counts` of ``docs`` to avoid reading them again.
    """
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        sample = scratch.store(sample_labels(docs, labels, label_col, max_examples))
        # Deduplicate by text, or every word of a heavily duplicated toxic text would appear significant.
        texts = (
            select_document_texts(docs)
            .join(broadcast(sample), "doc_id")
            .groupBy("text")
            .agg(F.max("label").alias("label"))
        )
        vocabulary = _select_toxic_terms(scratch.store(texts), max_terms)
        corpus = stored(term_counts(docs, vocabulary), "term-counts")
        idf = _compute_idf(corpus, len(vocabulary) + 1)
        examples = scratch.store(
            corpus.join(broadcast(sample), "doc_id").dropDuplicates(["doc_id"])
        )
        table = (
            examples.withColumn("ticket", xxhash64("doc_id")).toArrow().combine_chunks()
        )
        vectors = tf_idf(table["terms"], table["counts"], idf)
        # Nearly every vector contains the OOV term, so sorting by its weight keeps the block-max bounds tight.
        oov_weights = np.bincount(
            parent_indices(vectors.sizes),
            vectors.weights * (vectors.terms == len(vocabulary)),
            len(vectors),
        )
        order = np.lexsort((table["ticket"].to_numpy(), oov_weights))
        index = BlockMaxIndex.of(vectors.take(order), len(idf))
        ids, is_toxic = (table[name].to_numpy()[order] for name in ("doc_id", "label"))
        return (
            _calibrate_model(
                ToxicityModel(vocabulary, idf, index, ids, is_toxic, n_neighbours),
                examples,
            ),
            corpus,
        )


def term_counts(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return ``doc_id``, ascending ``terms`` and their ``counts`` per row. The last term id covers all OOV words."""
    counts = text_column(
        partial(_count_terms, vocabulary=vocabulary), _TERM_COUNTS_SCHEMA
    )
    return docs.select(col("doc_id").cast(LONG), counts.alias("counted")).select(
        "doc_id", "counted.*"
    )


def score_toxicity(
    doc_term_counts: DataFrame, model: ToxicityModel, top_k: int = 3
) -> DataFrame:
    """Score each row of :func:`term_counts`. Return ``doc_id``, ``score`` (the probability of label 1), the raw
    ``vote`` and, as evidence, up to ``top_k`` nearest ``neighbours`` and the vocabulary ``terms`` in the text.

    Ties between neighbours are broken deterministically. A text that is null or has no words has no neighbours
    and gets the same score as one whose neighbours are all clean.
    """
    arrow_schema = to_arrow_schema(_SCORES_SCHEMA)

    def score_batch(terms: pa.Array, counts: pa.Array) -> pa.Array:
        return to_record_batch(
            model.scores(terms, counts, top_k), arrow_schema
        ).to_struct_array()

    scored = doc_term_counts.select(
        "doc_id",
        arrow_udf(score_batch, _SCORES_SCHEMA)("terms", "counts").alias("scored"),
    )
    return scored.select("doc_id", "scored.*")


def tf_idf(terms: pa.Array, counts: pa.Array, idf: np.ndarray) -> SparseVectors:
    flat_terms, flat_counts = (
        pc.list_flatten(lists).to_numpy() for lists in (terms, counts)
    )
    weights = (1 + np.log(flat_counts)) * idf[flat_terms]
    return SparseVectors(
        pc.list_value_length(terms).to_numpy(), flat_terms, weights
    ).normalised()


def fit_isotonic_curve(
    votes: Sequence[float], toxic_counts: Sequence[int], row_counts: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve to the toxic rates at ascending ``votes`` by pooling adjacent violators."""
    pools = []
    for vote, positives, size in zip(votes, toxic_counts, row_counts):
        pool = np.array([vote * size, positives, size])
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    total_votes, positives, sizes = np.transpose(pools)
    return total_votes / sizes, np.maximum.accumulate((positives + 0.5) / (sizes + 1))


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select words much more frequent in toxic than in clean examples, most significant first (Dunning, 1993)."""
    n_toxic, n_clean = examples.agg(
        *(count_if(col("label") == label) for label in (1, 0))
    ).first()
    counts = map_texts(
        examples,
        _count_document_frequencies,
        schema(word=TEXT, toxic=LONG, clean=LONG),
        4 << 20,
    )
    counts = counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    def log_likelihood(*cells: Column) -> Column:
        return sum(
            when(cell > 0, cell * log(cell / sum(cells))).otherwise(0.0)
            for cell in cells
        )

    toxic, clean = col("toxic"), col("clean")
    alt_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    statistic = 2 * (alt_log_likelihood - log_likelihood(lit(n_toxic), lit(n_clean)))
    candidates = counts.where(toxic * n_clean > _MIN_FREQUENCY_RATIO * clean * n_toxic)
    top_terms = (
        candidates.select("word", statistic.alias("statistic"))
        .orderBy(desc("statistic"), "word")
        .take(max_terms)
    )
    return [
        row.word.rstrip()
        for rank, row in enumerate(top_terms)
        if rank < _MIN_TERMS or row.statistic > _SIGNIFICANCE_THRESHOLD
    ]


def _count_terms(texts: pa.Array, vocabulary: Sequence[str]) -> Columns:
    words = Words.folded(texts)
    n_terms = len(vocabulary) + 1
    vocab_words = pa.array([f"{word} " for word in vocabulary], pa.large_string())
    terms = (
        pc.index_in(words.strings(), vocab_words).fill_null(len(vocabulary)).to_numpy()
    )
    keys, counts = np.unique(
        parent_indices(words.counts) * n_terms + terms, return_counts=True
    )
    sizes = np.bincount(keys // n_terms, minlength=len(texts))
    return {
        "terms": to_list_array(np.int32(keys % n_terms), sizes),
        "counts": to_list_array(np.int32(counts), sizes),
    }


def _count_document_frequencies(examples: pa.RecordBatch) -> Columns:
    """Count the toxic and clean texts containing each word in a batch."""
    words = Words.folded(examples["text"])
    encoded = words.strings().dictionary_encode()
    n_terms = len(encoded.dictionary)
    text_ids, word_ids = np.divmod(
        np.unique(parent_indices(words.counts) * n_terms + encoded.indices.to_numpy()),
        max(n_terms, 1),
    )
    clean, toxic = np.bincount(
        examples["label"].to_numpy()[text_ids] * n_terms + word_ids,
        minlength=2 * n_terms,
    ).reshape(2, n_terms)
    return {"word": encoded.dictionary, "toxic": toxic, "clean": clean}


def _compute_idf(corpus: DataFrame, n_terms: int) -> np.ndarray:
    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                batch["terms"].flatten().value_counts().flatten(),
                _DOC_FREQUENCY_SCHEMA.names,
            )

    frequencies = np.zeros(n_terms)
    for term, n_docs in (
        corpus.select("terms")
        .mapInArrow(count_frequencies, _DOC_FREQUENCY_SCHEMA)
        .groupBy("term")
        .sum("rows")
        .collect()
    ):
        frequencies[term] = n_docs
    return 1 + np.log((1 + corpus.count()) / (1 + frequencies))


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    def compute_votes(doc_ids: pa.Array, terms: pa.Array, counts: pa.Array) -> pa.Array:
        return model.votes_of_others(doc_ids, terms, counts)

    votes = examples.select(
        "label",
        arrow_udf(compute_votes, DOUBLE)("doc_id", "terms", "counts").alias("vote"),
    )
    counts_by_vote = sorted(
        votes.groupBy("vote").agg(F.sum("label"), count("*")).collect()
    )
    return (
        replace(model, curve=fit_isotonic_curve(*zip(*counts_by_vote)))
        if counts_by_vote
        else model
    )
