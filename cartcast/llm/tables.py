"""Schemas and reader for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType

from cartcast.schemas import LONG, TEXT, schema
from cartcast.sources.tables import read_parquet, table_path

CORPUS_SCHEMAS = {
    "documents": schema(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG),
    "labels": schema(doc_id=LONG, quality=IntegerType(), toxic=IntegerType()),
    "benchmark": schema(item_id=LONG, text=TEXT),
    "pages": schema(page_id=LONG, url=TEXT, html=TEXT),
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return read_parquet(
        spark, CORPUS_SCHEMAS[table_name], table_path(data_dir, table_name)
    )
