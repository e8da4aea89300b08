"""Test the additive quality model and its input features."""

import numpy as np
import pyarrow as pa
import pytest

from cartcast.llm import quality
from cartcast.llm.additive import CyclicBoosting, logistic
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support import create_dataframe


def test_pairwise_interactions_learn_xor_but_main_effects_cannot():
    features = np.random.default_rng(1).normal(size=(5, 6_000))
    labels = ((features[1] > 0) != (features[3] > 0)).astype(int)

    def fit_and_evaluate(num_pairs):
        model = CyclicBoosting(pairs=num_pairs).fit(features[:, :4_000], labels[:4_000])
        margins = model.intercept + model.contributions(features[:, 4_000:]).sum(axis=0)
        return list(model.tables)[-1], np.mean((margins > 0) == labels[4_000:])

    assert fit_and_evaluate(0)[1] < 0.6
    assert fit_and_evaluate(1) == ((1, 3), pytest.approx(1, abs=0.04))


def test_scores_approximate_true_probabilities():
    rng = np.random.default_rng(2)
    features = rng.uniform(-2, 2, (2, 20_000))
    probabilities = logistic(features[0] ** 2 - 1 + np.sign(features[1]))
    model = CyclicBoosting().fit(
        features, (rng.random(20_000) < probabilities).astype(int)
    )
    assert (
        np.abs(
            logistic(model.intercept + model.contributions(features).sum(axis=0))
            - probabilities
        ).mean()
        < 0.03
    )


def test_features_match_hand_computed_values():
    features = quality.measure(pa.array(["", "go go go go Now.\n\n42 €\n42 €", "€"]))
    expected = [
        9,
        22 / 9,
        4,
        3,
        10 / 22,
        1 / 22,
        4 / 22,
        1 / 22,
        6 / 22,
        8 / 9,
        4 / 9,
        5 / 9,
        1 / 9,
        3 / 9,
        3 / 9,
    ]
    assert list(features) == list(quality.FEATURES)
    assert [values[1] for values in features.values()] == pytest.approx(
        [*expected, 5 / 9, 1 / 7, 1 / 3]
    )
    assert [values[0] for values in features.values()] == [0] * len(features)
    assert features["stutter_share"][2] == 0


def test_scores_every_row_and_explains_low_quality(spark):
    # Uppercase every third text to simulate low-quality documents.
    texts = [
        (
            generate_text(n, 40 + n % 50).upper()
            if n % 3 == 0
            else generate_text(n, 40 + n % 50)
        )
        for n in range(200)
    ]
    rows = with_edge_case_rows([*texts, generate_text(0, 30_000)])
    labels = [
        *((doc_id, int(text.islower())) for doc_id, text in rows[:150]),
        (160, None),
        (None, 1),
        (999, 0),
        (0, 1),
    ]
    docs = documents(spark, rows)
    model = quality.fit_quality(
        docs, create_dataframe(spark, labels, "doc_id long, quality int"), max_rows=120
    )
    scored = quality.score_quality(docs, model).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    assert [row.score >= 0.5 for row in scored[150:200]] == [
        text.islower() for text in texts[150:]
    ]
    assert "case_share" in scored[150].weakest and all(
        0 <= row.score <= 1 for row in scored
    )
    assert (
        scored[0].score == scored[-1].score == scored[-2].score
        and scored[201].score == scored[202].score
    )


def test_score_defaults_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "text")])
    model = quality.fit_quality(
        docs, create_dataframe(spark, [], "doc_id long, quality int")
    )
    assert tuple(quality.score_quality(docs, model).first()) == (1, 0.5, None)
