"""Test cross-parsing against substring search, and language identification on synthetic alphabets."""

from random import Random

import numpy as np
import pytest

from cartcast.llm import language
from cartcast.llm.ragged import counts_to_offsets
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows

LETTERS = {"aa": "aabcd", "bb": "cdeef", "ru": "абвг"}


def count_greedy_phrases(text: bytes, sample: bytes) -> int:
    count = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in sample:
            stop += 1
        count, start = count + 1, stop
    return count


@pytest.mark.parametrize("rows", [1, 24, 25, 200])
def test_phrase_counts_match_greedy_parsing(rows):
    rng = Random(rows)
    samples = [b"a", b"abab", bytes(rng.choices(b"aabc", k=500))]
    lengths = [rng.choice([0, 1, 9, 80, rng.randrange(999)]) for _ in range(rows)]
    texts = [bytes(rng.choices(b"aaabbcx", k=length)) for length in lengths]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = counts_to_offsets([len(text) for text in texts])
    actual = language.count_phrases(
        data, offsets, [language.SuffixAutomaton.of(sample) for sample in samples]
    )
    assert actual.tolist() == [
        [count_greedy_phrases(text, sample) for text in texts] for sample in samples
    ]


def test_counts_are_exact_when_phrases_span_chunks_or_never_resynchronize():
    sample_text = generate_text(1, 400).encode()
    samples = [b"a" * 7, sample_text]
    texts = [
        b"a" * 5_000,
        b"",
        b"x" + sample_text * 2,
        sample_text[:512],
        sample_text[:513],
        b"a" * 1_024,
    ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = counts_to_offsets([len(text) for text in texts])
    actual = language.count_phrases(
        data, offsets, [language.SuffixAutomaton.of(sample) for sample in samples]
    )
    assert actual.tolist() == [
        [count_greedy_phrases(text, sample) for text in texts] for sample in samples
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 100, LETTERS[lang]), lang)
        for n, lang in enumerate([*["aa"] * 30, "bb", "bb", "ru"])
    ]
    rows += [
        rows[0],
        (None, generate_text(1, 50, "abcd"), "aa"),
        (50, "xyz", None),
        (51, None, "zz"),
        (52, "a", "tiny"),
    ]
    return language.fit_languages(
        documents(spark, rows, ", lang string"), sample_bytes=8_192
    )


def test_samples_are_size_limited_and_require_letters(model):
    assert list(model.automata) == ["aa", "bb", "ru", "tiny"]
    assert 7_000 < model.automata["aa"].sample_bytes <= 8_192


def test_identifies_languages_regardless_of_sample_size(spark, model):
    texts = {
        lang: generate_text(99, 30, alphabet).upper()
        for lang, alphabet in LETTERS.items()
    }
    mixed_text = f"{generate_text(1, 2_000, LETTERS['aa'])} {generate_text(2, 30_000, LETTERS['bb'])}"
    rows = [
        *enumerate([*texts.values(), mixed_text, None, "", "12 ?! ́", "你好" * 20]),
        (None, texts["ru"]),
    ]
    docs = documents(spark, [*rows, rows[0]])
    predictions = language.identify_languages(docs, model).collect()
    assert [row.lang_pred for row in predictions[:7]] == [
        "aa",
        "bb",
        "ru",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert [round(row.score) for row in predictions] == [1, 1, 1, 1, 0, 0, 0, 0, 1, 1]
    assert_same_rows(
        language.filter_by_language(docs, model),
        docs.where("doc_id < 4 OR doc_id IS NULL"),
    )
    assert_same_rows(
        language.filter_by_language(docs, model, ["bb"]), docs.where("doc_id IN (1, 3)")
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark, model):
    docs = documents(spark, [(1, generate_text(5, 200, LETTERS["aa"]))])
    tied_model = language.LanguageModel(dict.fromkeys(["y", "x"], model.automata["aa"]))
    prediction = language.identify_languages(docs, tied_model).first()
    assert (prediction.lang_pred, prediction.score) == ("x", pytest.approx(0.5))
    assert tuple(
        language.identify_languages(docs, language.LanguageModel({})).first()
    ) == (1, "und", 0.0, None)


def test_boilerplate_is_ignored_unless_little_other_text_remains(spark):
    boilerplate = generate_text(0.5, 60, LETTERS["bb"])
    rows = [
        (n, generate_text(n, 200, LETTERS[lang]), lang)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    training_rows = [
        (n, f"{text} {boilerplate}" if lang == "bb" or n == 0 else text, lang)
        for n, text, lang in rows
    ]
    training_df = documents(spark, training_rows, ", lang string")
    docs = documents(
        spark,
        [
            (1, f"{generate_text(100, 10, LETTERS['aa'])} {boilerplate}"),
            (2, boilerplate),
            (3, f"{boilerplate} aab"),
        ],
    )
    model = language.fit_languages(training_df, 8_192)
    assert [
        row.lang_pred for row in language.identify_languages(docs, model).collect()
    ] == ["aa", "bb", "bb"]
    assert (
        language.identify_languages(docs, language.LanguageModel(model.automata))
        .first()
        .lang_pred
        == "bb"
    )
    assert (
        len(model.boilerplate),
        len(language.fit_languages(training_df, max_boilerplate=9).boilerplate),
    ) == (56, 9)


@pytest.mark.parametrize("text", [None, "12 ?!", "aab"])
def test_handles_batch_without_shingles(spark, model, text):
    prediction = language.identify_languages(
        documents(spark, [(1, text)]), model
    ).first()
    assert prediction.lang_pred == ("aa" if text == "aab" else "und")
