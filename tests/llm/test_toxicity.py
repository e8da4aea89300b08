"""Tests for block-max search against brute-force cosine similarity, and toxicity scoring with synthetic insults."""

import math
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from cartcast.llm import toxicity
from cartcast.llm.block_max import NO_NEIGHBOUR, BlockMaxIndex, SparseVectors
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support import create_dataframe

INSULTS = ["grobnik", "zarf", "snurgle"]


def unit_vectors(dense: np.ndarray) -> tuple[SparseVectors, np.ndarray]:
    vectors = SparseVectors(
        (dense > 0).sum(axis=1), np.nonzero(dense)[1], dense[dense > 0].astype(float)
    ).normalised()
    normalised = np.zeros(dense.shape)
    normalised[dense > 0] = vectors.weights
    return vectors, normalised


@pytest.mark.parametrize(
    ("examples", "block_size"), [(0, 4), (3, 4), (700, 1), (700, 16)]
)
def test_search_matches_brute_force_and_breaks_ties_by_position(examples, block_size):
    rng = np.random.default_rng(examples)
    (vectors, dense_vectors), (queries, dense_queries) = (
        unit_vectors(rng.poisson(0.2, (num_rows, 12))) for num_rows in (examples, 400)
    )
    positions, cosines = BlockMaxIndex.of(vectors, 12, block_size).nearest(queries, 9)
    scores = np.pad(dense_queries @ dense_vectors.T, ((0, 0), (0, 9)))
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :9]
    assert cosines.tolist() == np.take_along_axis(scores, top_indices, 1).tolist()
    assert (
        positions.tolist() == np.where(cosines > 0, top_indices, NO_NEIGHBOUR).tolist()
    )


def test_search_prunes_non_competitive_blocks():
    vectors, _ = unit_vectors(
        np.stack([np.arange(1, 1_601), np.full(1_600, 800)], axis=1)
    )
    with patch.object(
        BlockMaxIndex,
        "block_scores",
        autospec=True,
        side_effect=BlockMaxIndex.block_scores,
    ) as block_scores_spy:
        BlockMaxIndex.of(vectors, 2, 16).nearest(unit_vectors(np.array([[0, 1]]))[0], 5)
    assert sum(len(call.args[2]) for call in block_scores_spy.call_args_list) == 1


def test_isotonic_curve_pools_adjacent_violators():
    votes, probabilities = toxicity.fit_isotonic_curve(
        [0, 0.4, 0.6, 1], [0, 6, 3, 9], [9, 10, 10, 9]
    )
    assert votes.tolist() == [0, 0.5, 1] and probabilities == pytest.approx(
        [0.05, 9.5 / 21, 0.95]
    )


def test_detects_insults_in_unlabelled_texts_with_exact_terms_and_neighbours(spark):
    texts = [
        f"{generate_text(n, 30 + n % 40)} {INSULTS[n % 3] if n % 4 == 0 else ''}"
        for n in range(300)
    ]
    rows = with_edge_case_rows([*texts, f"{generate_text(0, 30_000)} Zarf, ZARF!"])
    labels = [
        *((doc_id, int(doc_id % 4 == 3)) for doc_id, _ in rows[:240]),
        (250, None),
        (None, 1),
        (999, 1),
        (0, 0),
    ]
    docs_df = documents(spark, rows)
    model, _ = toxicity.fit_toxicity(
        docs_df, create_dataframe(spark, labels, "doc_id long, toxic int"), max_terms=3
    )
    scored = toxicity.score_toxicity(
        toxicity.term_counts(docs_df, model.vocabulary), model
    ).collect()
    assert sorted(model.vocabulary) == sorted(INSULTS) and len(model.example_ids) == 240
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    assert [row.score >= 0.5 for row in scored[240:301]] == [
        n % 4 == 0 for n in range(240, 301)
    ]
    assert [row.score >= 0.5 for row in scored[301:]] == [False] * 8 + [True] * 2
    assert (
        scored[300].terms == ["zarf"]
        and scored[301].neighbours == scored[302].neighbours == []
    )

    def compute_tfidf_vector(text: str) -> np.ndarray:
        counts = Counter(word == "grobnik" for word in text.split())
        doc_frequencies = {True: 25 + 2, False: len(rows) - 3}
        idf = {
            term: 1 + math.log((1 + len(rows)) / (1 + count))
            for term, count in doc_frequencies.items()
        }
        weights = [(1 + math.log(counts[term])) * idf[term] for term in idf]
        return weights / np.linalg.norm(weights)

    expected_cosines = sorted(
        (
            compute_tfidf_vector(texts[240]) @ compute_tfidf_vector(text)
            for text in texts[:240:12]
        ),
        reverse=True,
    )[:3]
    assert [
        (neighbour.label, neighbour.cosine) for neighbour in scored[240].neighbours
    ] == [(1, pytest.approx(x)) for x in expected_cosines]


def test_vocabulary_excludes_common_words_even_if_significant(spark):
    rows = [
        (n, f"you zarf {n % 99}" if n < 99 else f"{n % 99} {n} {'you' * (n % 2)}")
        for n in range(400)
    ]
    labels_df = create_dataframe(
        spark, [(n, int(n < 99)) for n in range(400)], "doc_id long, toxic int"
    )
    assert toxicity.fit_toxicity(documents(spark, rows), labels_df)[0].vocabulary == [
        "zarf"
    ]


def test_duplicate_toxic_texts_do_not_dominate_vocabulary(spark):
    rows = [
        (
            n,
            (
                generate_text(0, 50)
                if n < 100
                else f"{generate_text(n, 20)} {'zarf' * (n < 110)}"
            ),
        )
        for n in range(300)
    ]
    labels_df = create_dataframe(
        spark, [(n, int(n < 110)) for n in range(300)], "doc_id long, toxic int"
    )
    assert toxicity.fit_toxicity(documents(spark, rows), labels_df, max_terms=1)[
        0
    ].vocabulary == ["zarf"]


def test_toxicity_score_is_zero_without_labelled_examples(spark):
    docs_df = documents(spark, [(1, "text")])
    model, term_counts_df = toxicity.fit_toxicity(
        docs_df, create_dataframe(spark, [], "doc_id long, toxic int")
    )
    assert tuple(toxicity.score_toxicity(term_counts_df, model).first()) == (
        1,
        0.0,
        0.0,
        [],
        [],
    )
