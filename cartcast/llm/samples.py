"""Deterministic holdout splits and size-limited training samples of labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from cartcast.functions.draws import DEFAULT_SEED, uniform

# Oversample slightly in the approximate pre-filter, before the exact row limit is applied.
_OVERSAMPLING_FACTOR = 1.1


def held_out(num_folds: int, fold: int) -> Column:
    """Flag rows where the CRC-32 of ``doc_id`` as a string, mod ``num_folds``, is ``fold``. False for null ids."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def draw() -> Column:
    """Return a deterministic uniform value in [0, 1) that depends only on ``doc_id``."""
    return uniform(["doc_id"], DEFAULT_SEED, "training sample")


def sample_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for a uniform sample of at most ``max_rows`` labelled documents.

    Labels other than 0 and 1 are ignored. Conflicting labels for a document resolve to 1.
    """
    valid_labels = (
        labels.where(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    fraction = _OVERSAMPLING_FACTOR * max_rows / max(valid_labels.count(), 1)
    return (
        valid_labels.where(draw() < fraction).orderBy(draw(), "doc_id").limit(max_rows)
    )
