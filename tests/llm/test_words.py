"""Tests for vectorised tokenisation against plain string operations, and for text batching and sampling."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from cartcast.llm.documents import text_column
from cartcast.llm.samples import held_out, sample_labels
from cartcast.llm.words import Words, count_words, split_words_with_whitespace
from cartcast.schemas import LONG, schema
from tests.llm.corpus import split_words
from tests.support import create_dataframe, collect_rows

TEXT_BATCHES = st.lists(
    st.text("ab \t\n\x0b\x0c\r\x00\x1c\xa0é你🛒", max_size=20), max_size=6
)


@settings(deadline=None)
@given(TEXT_BATCHES)
def test_splits_words_on_whitespace(texts):
    batch = pa.array(["cut off", *texts], pa.string())[1:]
    words = Words.split(batch)
    expected = [split_words(text) for text in texts]
    assert words.strings().to_pylist() == [
        f"{word} " for doc_words in expected for word in doc_words
    ]
    assert (
        words.counts.tolist()
        == count_words(batch).tolist()
        == [len(doc_words) for doc_words in expected]
    )
    assert [
        [split_words(word)[0] for word in split_words_with_whitespace(text)]
        for text in texts
    ] == expected


@settings(deadline=None)
@given(TEXT_BATCHES, st.integers(1, 5))
def test_ngram_hashes_and_ids_match_only_for_equal_ngrams(texts, ngram_size):
    words, shifted_words = (
        Words.split(pa.array([*prefix, *texts], pa.string()))
        for prefix in ([], ["one"])
    )
    starts, _ = words.grams(ngram_size)
    phrases = words.phrases(starts, ngram_size)
    hashes = words.hashes(ngram_size)[starts]
    ngram_ids = words.identities(ngram_size)[starts]
    assert (
        len(set(phrases))
        == len(set(hashes))
        == len(set(ngram_ids))
        == len(set(zip(phrases, hashes, ngram_ids)))
    )
    assert shifted_words.hashes(ngram_size)[starts + 1].tolist() == hashes.tolist()


def test_normalisation_preserves_unicode_letters_and_digits():
    texts = pa.array(["Ça—VA, 2x! 你好。Привет🛒"])
    assert "".join(Words.folded(texts).strings().to_pylist()) == "ça va 2x 你好 привет "
    assert (
        "".join(Words.folded(texts, digits=False).strings().to_pylist())
        == "ça va x 你好 привет "
    )


def test_splits_batches_by_byte_size_and_repairs_invalid_utf8(spark):
    def count_batch_rows(texts):
        return {"rows": [len(texts.to_pylist())] * len(texts)}

    # Synthetic text that ends with an invalid UTF-8 byte.
    docs_df = spark.range(0, 6, 1, 1).select(
        unhex(lit("6162ff")).cast("string").alias("text")
    )
    assert (
        collect_rows(
            docs_df.select(text_column(count_batch_rows, schema(rows=LONG), 10)["rows"])
        )
        == [(2,)] * 6
    )


def test_holdout_is_determined_by_doc_id_checksum(spark):
    ids_df = create_dataframe(spark, [(0,), (1,), (2,), (None,)], "doc_id long")
    assert collect_rows(ids_df.select(held_out(3, 1))) == [
        (False,),
        (False,),
        (True,),
        (False,),
    ]


def test_sample_is_bounded_deterministic_and_drawn_from_all_labelled_documents(spark):
    docs_df = spark.range(2_000).toDF("doc_id")
    labels_df = spark.range(4_000).selectExpr(
        "id AS doc_id", "CASE WHEN id % 4 < 3 THEN id % 4 END AS good"
    )
    sample = collect_rows(sample_labels(docs_df, labels_df, "good", 100))
    assert sample == collect_rows(
        sample_labels(docs_df.repartition(3), labels_df.union(labels_df), "good", 100)
    )
    assert 85 <= len(sample) <= 100 and all(
        label == doc_id % 4 for doc_id, label in sample
    )
    assert min(sample)[0] < 200 and 1_800 < max(sample)[0] < 2_000
