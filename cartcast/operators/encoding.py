"""Label encoding for categorical features.

The vocabulary is a table of ``(feature, text_value, code)``. It can be stored with a model and does
not need to fit in a single machine's memory.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit
from pyspark.sql.types import DataType

from cartcast.functions.text import coalesce_unknown
from cartcast.operators.ordering import with_row_index
from cartcast.operators.skew import fits_broadcast, lookup_join
from cartcast.schemas import CATEGORICAL, TEXT


def cast_features(df: DataFrame, column_types: Mapping[str, DataType]) -> DataFrame:
    return df.withColumns(
        {name: col(name).cast(data_type) for name, data_type in column_types.items()}
    )


def fill_unknown(df: DataFrame, columns: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Cast the columns to strings and replace nulls with ``unknown``. Empty strings are preserved."""
    string_df = cast_features(df, dict.fromkeys(columns, TEXT))
    return string_df.withColumns({name: coalesce_unknown(name) for name in columns})


def unpivot_text_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one ``(feature, text_value)`` row per input row and column."""
    return fill_unknown(df, columns).unpivot(
        list(keep), list(columns), "feature", "text_value"
    )


def fit_vocabulary(df: DataFrame, columns: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Assign zero-based codes to each column's distinct values in code point order, and count their rows."""
    value_counts = (
        unpivot_text_columns(df, columns)
        .groupBy("feature", "text_value")
        .agg(count("*").alias("num_rows"))
    )
    indexed_df = with_row_index(value_counts, ["feature"], ["text_value"], "code")
    return indexed_df.select("feature", "text_value", "code", "num_rows")


def label_encode(
    df: DataFrame, vocabulary: DataFrame, columns: Sequence[str] = CATEGORICAL
) -> DataFrame:
    """Replace categorical values with their codes from a stored vocabulary.

    An out-of-vocabulary value gets the feature's next unused code, and ``num_unseen``
    counts these values per row.
    """
    can_broadcast = fits_broadcast(vocabulary)
    vocab_sizes = vocabulary.agg(
        *(count_if(col("feature") == name) for name in columns)
    ).first()
    encoded_df = fill_unknown(df, columns).withColumn("num_unseen", lit(0))
    for name, vocab_size in zip(columns, vocab_sizes):
        lookup_df = (
            vocabulary.where(col("feature") == name)
            .select("text_value", "code")
            .toDF(name, "_code")
        )
        encoded_columns = {
            name: coalesce("_code", lit(vocab_size)),
            "num_unseen": col("num_unseen") + isnull("_code").cast("long"),
        }
        encoded_df = (
            lookup_join(encoded_df, lookup_df, [name], small=can_broadcast)
            .withColumns(encoded_columns)
            .drop("_code")
        )
    return encoded_df


def label_decode(df: DataFrame, vocabulary: DataFrame, column: str) -> DataFrame:
    """Add the decoded value as ``<column>_name``, or null if the code is not in the vocabulary."""
    lookup_df = vocabulary.where(col("feature") == column).select("code", "text_value")
    return lookup_join(df, lookup_df.toDF(column, f"{column}_name"), [column])
