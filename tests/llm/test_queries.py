"""Test the predefined corpus queries on the standard test dataset and on empty tables."""

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, expr

from cartcast.llm import queries
from cartcast.llm.tables import CORPUS_SCHEMAS, read_corpus
from tests.support import create_arrow_table, assert_same_rows

WITH_SQL = [
    queries.repeated_passages,
    queries.archived_pages,
    queries.exact_duplicates,
    queries.benchmark_leaks,
]
QUERIES_WITHOUT_SQL = [
    queries.quality_scores,
    queries.near_duplicates,
    queries.languages,
    queries.toxicity_scores,
    queries.source_mix,
    queries.token_counts,
]


@pytest.mark.parametrize("query", WITH_SQL)
def test_query_matches_reference_sql(spark, shop_dir, query):
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.read_parquet(f"{shop_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(
            getattr(queries, f"{query.__name__.upper()}_SQL")
        ).to_arrow_table()
    actual = query(spark, shop_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("query", "table", "is_right", "floor"),
    [
        (queries.quality_scores, "labels", "predicted = quality", 0.97),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.95),
        (queries.languages, "documents", "lang_pred = lang", 0.97),
    ],
)
def test_held_out_accuracy_exceeds_threshold(
    spark, shop_dir, query, table, is_right, floor
):
    held_out_df = (
        query(spark, shop_dir)
        .where("held_out")
        .join(read_corpus(spark, shop_dir, table), "doc_id")
    )
    assert held_out_df.agg(avg(expr(is_right).cast("int"))).first()[0] > floor


def test_toxicity_neighbours_exclude_held_out_documents(spark, shop_dir):
    scored = queries.toxicity_scores(spark, shop_dir).collect()
    neighbour_ids = {neighbour.doc_id for row in scored for neighbour in row.neighbours}
    assert neighbour_ids and not neighbour_ids & {
        row.doc_id for row in scored if row.held_out
    }


def test_source_mix_reports_every_document_and_meets_targets(spark, shop_dir):
    report = queries.source_mix(spark, shop_dir).toPandas()
    sources = report.groupby("source").agg({"taken": "sum", "target": "max"})
    assert (
        len(report) == read_corpus(spark, shop_dir).count()
        and (report.taken <= 2 * report["size"]).all()
    )
    assert sources.target.sum() == pytest.approx(1.5 * report["size"].sum())
    assert (sources.target - sources.taken).between(0, 1).all()


@pytest.mark.parametrize("query", WITH_SQL + QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(create_arrow_table([], schema), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
