"""Model persistence. A model folder holds the ``model_nodes`` table and, if there is an encoder, ``model_codes``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartcast.models.ensemble import TreeEnsemble
from cartcast.schemas import FEATURES, MODEL_NODES
from cartcast.sources.stages import exists
from cartcast.sources.tables import read_table, store, table_path

# The model is sent to every task, so cap its size at about four times the largest the search can produce.
MOST_NODES = 1_000_000


def save_model(nodes: DataFrame, folder: str) -> None:
    nodes.select(*MODEL_NODES.names).write.parquet(table_path(folder, "model_nodes"))


def load_model(
    spark: SparkSession, folder: str, features: Sequence[str] = FEATURES
) -> TreeEnsemble:
    nodes = read_table(spark, folder, "model_nodes").take(MOST_NODES + 1)
    if len(nodes) > MOST_NODES:
        raise ValueError(f"The model in {folder} has more than {MOST_NODES:,} nodes.")
    return TreeEnsemble.from_rows(nodes, features)


def save_encoder(vocabulary: DataFrame, folder: str) -> DataFrame:
    """Write the encoder vocabulary and read it back."""
    return store(vocabulary, table_path(folder, "model_codes"))


def has_encoder(spark: SparkSession, folder: str) -> bool:
    return exists(spark, table_path(folder, "model_codes"))


def load_encoder(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_codes")
