"""Build a training stream from raw documents: language filtering, deduplication, decontamination and source mixing.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return a subset of their input rows, unchanged. Empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartcast.llm import contamination, exact, language, mixing, simhash
from cartcast.llm.queries import fit_language_model, compute_mix_targets
from cartcast.llm.tables import read_corpus
from cartcast.runtime import build_session, new_scratch_path
from cartcast.sources.scratch import write_table
from cartcast.sources.stages import find_latest_finished_attempt, publish


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or do not confidently match a language learned from ``lang`` labels."""
    return language.filter_by_language(docs, fit_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest ID.

    Null text is treated as empty. Rows with a null ID are dropped, here and in later stages.
    """
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each cluster of SimHash near-duplicates. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and very short texts are kept."""
    return contamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training stream: document chunks with their text, to be read in ``slot`` and ``offset`` order.

    Texts without words produce no chunks, and duplicate rows count once.
    """
    sizes = mixing.document_sizes(docs)
    return mixing.attach_chunk_texts(
        docs, mixing.mix(sizes, compute_mix_targets(sizes))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet. Rerunning in the same folder resumes after the
    last finished stage."""
    work_folder = work_folder or new_scratch_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        folder = f"{work_folder}/{name}"
        if not (path := find_latest_finished_attempt(spark, folder)):
            path = publish(
                spark, folder, partial(write_table, stage(spark, docs, sf_dir))
            )
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("work", help="the folder in which each stage is stored")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables, arguments.work)
