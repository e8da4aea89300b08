"""Build and persist the dataset and its training and test sets from the event log."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartcast.operators.dataset import build_session_product_dataset
from cartcast.operators.encoding import fit_vocabulary, label_encode
from cartcast.operators.ordering import get_first_n_rows
from cartcast.operators.splitting import TRAIN, train_test_split
from cartcast.schemas import (
    DATASET,
    EVENTS,
    FEATURE_MATRIX,
    LABEL,
    PAIR_KEY,
    with_extras,
)
from cartcast.sources.dataset_csv import read_dataset_csv, write_dataset_csv
from cartcast.sources.event_csv import CsvOptions, ingest_event_csv
from cartcast.sources.saved_models import save_encoder
from cartcast.sources.stages import ensure_stage, load_or_build
from cartcast.sources.tables import read_parquet, read_splits, write_splits

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DatasetCsv:
    """A dataset exported as CSV, which allows training without the event log."""

    path: str


# The path to a Parquet event log, or an exported CSV dataset.
Source = str | DatasetCsv


def export_dataset(events: DataFrame, folder: str) -> DataFrame:
    """Build the labelled dataset from an event log, write it as CSV and read it back."""
    write_dataset_csv(build_session_product_dataset(events), folder)
    return read_dataset_csv(
        events.sparkSession, folder, with_extras(DATASET, events.schema)
    )


def csv_to_dataset(
    spark: SparkSession, source: str, output: str, options: CsvOptions = CsvOptions()
) -> DataFrame:
    """Ingest a folder of CSV exports and write typed ``lines``, ``quarantine`` and CSV ``dataset`` under ``output``."""
    return export_dataset(
        ingest_event_csv(spark, source, output, options), f"{output}/dataset"
    )


def store_feature_matrix(dataset: DataFrame, folder: str) -> DataFrame:
    """Encode a persisted dataset, hold out 25% for testing, and write the encoder and ``sets`` under ``folder``.

    The encoder is fitted on all rows, so the test set has no unseen categories.
    """
    split_df = train_test_split(dataset.drop("user_id"), PAIR_KEY)
    matrix = label_encode(split_df, save_encoder(fit_vocabulary(dataset), folder)).drop(
        "num_unseen"
    )
    write_splits(matrix, f"{folder}/sets")
    spark = dataset.sparkSession
    preview_df = get_first_n_rows(
        read_splits(spark, f"{folder}/sets", TRAIN, matrix.schema), PAIR_KEY
    )
    log.info("First training rows:\n%s", "\n".join(map(str, preview_df.collect())))
    return read_splits(spark, f"{folder}/sets", schema=matrix.schema)


def ensure_dataset_stage(
    spark: SparkSession, source: Source, work: str, layout: StructType = EVENTS
) -> DataFrame:
    """Load or build the dataset under ``work``. The source is read only if the stage is incomplete."""
    dataset_schema = with_extras(DATASET, layout)

    def build_dataset() -> DataFrame:
        if isinstance(source, DatasetCsv):
            return read_dataset_csv(spark, source.path, dataset_schema)
        return build_session_product_dataset(read_parquet(spark, layout, source))

    return load_or_build(spark, f"{work}/dataset", dataset_schema, build_dataset)


def ensure_feature_stage(
    spark: SparkSession, source: Source, work: str, layout: StructType = EVENTS
) -> str:
    """Build the encoder and splits from the source's labelled rows if needed; return their folder under ``work``."""
    labelled = ensure_dataset_stage(spark, source, work, layout).dropna(subset=LABEL)
    return ensure_stage(
        spark,
        f"{work}/features",
        lambda attempt_path: store_feature_matrix(labelled, attempt_path),
    )


def build_features(
    spark: SparkSession, source: Source, work: str, layout: StructType = EVENTS
) -> DataFrame:
    """Build the training and test sets for a source. Reruns resume after the last completed stage."""
    folder = ensure_feature_stage(spark, source, work, layout)
    return read_splits(
        spark, f"{folder}/sets", schema=with_extras(FEATURE_MATRIX, layout)
    )
