"""CSV reader and writer that round-trip the dataset losslessly.

Null is written as an empty field and the empty string as ``""``. Whitespace, quotes, backslashes and
line breaks within strings are preserved.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartcast.schemas import DATASET, TEXT, schema

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_dataset_csv(df: DataFrame, folder: str) -> None:
    df.write.csv(folder, **CSV_DIALECT)


def read_dataset_csv(
    spark: SparkSession, folder: str, expected_schema: StructType = DATASET
) -> DataFrame:
    """Read the expected columns by name. All files must have the same header, and malformed rows raise an error."""
    header = spark.read.csv(folder, multiLine=True, **CSV_DIALECT).columns
    if missing_columns := [
        name for name in expected_schema.names if name not in header
    ]:
        raise ValueError(f"The dataset in {folder} lacks {', '.join(missing_columns)}.")
    file_schema = schema(
        **{
            name: (
                expected_schema[name].dataType
                if name in expected_schema.names
                else TEXT
            )
            for name in header
        }
    )
    # Spark replaces an empty field with nullValue, then parses that as null. Use a unique sentinel,
    # because the default nullValue (the empty string) would also turn a quoted "" into null.
    null_sentinel = uuid.uuid4().hex
    return spark.read.csv(
        folder,
        file_schema,
        nullValue=null_sentinel,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **CSV_DIALECT,
    ).select(*expected_schema.names)
