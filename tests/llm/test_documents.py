"""Test deduplicating and excluding documents by ID."""

import pytest

from cartcast.llm.documents import deduplicate_by_doc_id, exclude_documents
from tests.llm.corpus import documents, with_edge_case_rows
from tests.support import assert_same_rows, get_executed_plan

ROWS = with_edge_case_rows(["one", "two"])


@pytest.mark.parametrize(
    "rows", [ROWS, ROWS[:-2], []], ids=["repeated", "distinct", "empty"]
)
def test_deduplicate_keeps_one_row_per_non_null_id(spark, rows):
    docs = documents(spark, rows)
    assert_same_rows(
        deduplicate_by_doc_id(docs), docs.where("doc_id IS NOT NULL").distinct()
    )


def test_exclude_handles_duplicate_unknown_and_null_ids(spark, either_plan):
    docs = documents(spark, ROWS)
    excluded_df = documents(spark, [(0, ""), (0, ""), (99, ""), (None, "")])
    assert_same_rows(exclude_documents(docs, excluded_df), docs.where("doc_id != 0"))


def test_avoids_shuffle_with_distinct_ids_and_few_exclusions(spark):
    docs = documents(spark, ROWS[:-2])
    filtered_df = exclude_documents(
        deduplicate_by_doc_id(docs), documents(spark, ROWS[:1])
    )
    assert "hashpartitioning" not in get_executed_plan(filtered_df)
