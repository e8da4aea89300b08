"""Test that each corpus pipeline stage drops exactly the bad records injected for it."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cartcast.llm.tables import CORPUS_SCHEMAS
from tests.llm.corpus import documents, generate_text, split_words
from tests.support import create_arrow_table, assert_same_rows, get_file_mtimes

ITEM = generate_text(100, 30)
LONG_TEXT = generate_text(101, 30_000)
INJECTED_TEXTS = {
    20: None,
    21: "",
    22: "1 2 3",
    23: generate_text(0, 300),
    24: f"{LONG_TEXT} cab",
    25: f"{generate_text(102, 200)} {ITEM}",
}
TEXTS = {
    **{n: generate_text(n, 300) for n in range(19)},
    19: LONG_TEXT,
    **INJECTED_TEXTS,
}
ROWS = [
    (doc_id, text, "xx" if doc_id % 9 else None, ["a", "b", None][doc_id % 3])
    for doc_id, text in TEXTS.items()
]
EXTRA_COLUMNS_DDL = ", lang string, source string"


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    for name, rows in {
        "documents": [(*row, None) for row in ROWS],
        "benchmark": [(1, ITEM)],
    }.items():
        pq.write_table(
            create_arrow_table(rows, CORPUS_SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture
def docs(spark):
    return documents(
        spark,
        [*ROWS, ROWS[1], (None, generate_text(103, 300), None, None)],
        EXTRA_COLUMNS_DDL,
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        (
            "language_id",
            lambda docs: docs.where("doc_id IS NULL OR doc_id NOT IN (20, 21, 22)"),
        ),
        ("exact_dedup", lambda docs: docs.where("doc_id NOT IN (21, 23)").distinct()),
        ("simhash_near_dedup", lambda docs: docs.where("doc_id NOT IN (21, 23, 24)")),
        ("decontamination", lambda docs: docs.where("doc_id != 25")),
    ],
)
def test_filter_stage_returns_remaining_rows_unchanged(spark, docs, tables, name, kept):
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, tables)
    assert result.dtypes == docs.dtypes
    assert_same_rows(result, kept(docs))


def test_mix_oversamples_words_of_documents_with_ids_by_50_percent(spark, docs, tables):
    word_count = sum(
        len(split_words(chunk.text))
        for chunk in corpus_pipeline.mix_sources(spark, docs, tables).collect()
    )
    assert word_count == pytest.approx(
        1.5 * sum(len(split_words(text)) for text in TEXTS.values()), abs=3
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, tables, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, [], EXTRA_COLUMNS_DDL), tables
        ).collect()
        == []
    )


def test_run_mixes_only_documents_passing_all_stages_and_is_idempotent(
    spark, tables, tmp_path
):
    stream = corpus_pipeline.run(spark, tables, str(tmp_path)).collect()
    assert {chunk.doc_id for chunk in stream} == TEXTS.keys() - INJECTED_TEXTS.keys()
    initial_mtimes = get_file_mtimes(tmp_path)
    assert_same_rows(corpus_pipeline.run(spark, tables, str(tmp_path)), stream)
    assert get_file_mtimes(tmp_path) == initial_mtimes
