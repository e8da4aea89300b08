"""Document selection helpers and vectorized text processing in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartcast.llm.ragged import counts_to_offsets, runs
from cartcast.operators.skew import fits_broadcast

BATCH_BYTES = 1 << 20

# Maps each column name to a NumPy array, an Arrow array or a list.
Columns = Mapping[str, Any]


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(col(name), lit(""))).alias(name)


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, dropping rows with a null id."""
    return docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), sanitize_text()
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``. Ids are counted first to avoid shuffling texts if all are unique."""
    valid_docs = docs.where(col("doc_id").isNotNull())
    duplicate_ids = valid_docs.groupBy("doc_id").count().where(col("count") > 1)
    return (
        valid_docs if duplicate_ids.isEmpty() else valid_docs.dropDuplicates(["doc_id"])
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return rows whose ``doc_id`` is non-null and not in ``excluded_docs``, preserving column order.

    The excluded ids are size-checked first, so ``docs`` is shuffled only if there are too many to broadcast.
    """
    ids = excluded_docs.select("doc_id")
    excluded_ids = (broadcast(ids) if fits_broadcast(ids) else ids).alias("unwanted")
    valid_docs = docs.where(col("doc_id").isNotNull()).alias("named")
    return valid_docs.join(
        excluded_ids, col("named.doc_id") == col("unwanted.doc_id"), "left_anti"
    )


def text_column(
    func: Callable[[pa.Array], Columns],
    schema: StructType,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF that returns a struct. The other columns stay in the JVM."""
    arrow_schema = to_arrow_schema(schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            func(texts.slice(*span)) for span in _iter_batch_slices(texts, batch_bytes)
        ]
        return pa.concat_arrays(
            [
                to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    return arrow_udf(process_batch, schema)(sanitize_text())


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each record batch, producing any number of rows. ``text`` must be non-null."""
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in _iter_batch_slices(batch["text"], batch_bytes):
                yield to_record_batch(func(batch.slice(*span)), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: StructType
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must ensure that each group fits in memory."""
    arrow_schema = to_arrow_schema(schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(to_record_batch(func(group), arrow_schema)), schema
    )


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [columns[name] for name in schema.names], schema=schema
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build a list array in which row ``i`` holds the next ``counts[i]`` values."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def _iter_batch_slices(texts: pa.Array, batch_bytes: int) -> Iterator[tuple[int, int]]:
    """Iterate over ``(offset, length)`` slices. A slice can exceed ``batch_bytes``, but by less than its last text."""
    starts, lengths = runs(
        counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // batch_bytes
    )
    return zip(starts.tolist(), lengths.tolist())
