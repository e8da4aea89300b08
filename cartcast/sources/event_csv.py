"""Read and validate CSV exports of the event log.

Spark's CSV reader is lenient: it pads short lines, closes open quotes and accepts many timestamp and
number formats, so a truncated export would load silently. Files are therefore read as text, and each
line is validated and parsed against its own file's header using built-in expressions.

Fields are comma-separated and never trimmed. A field may be enclosed in double quotes, with embedded quotes
escaped by doubling; backslash is not an escape character. Empty fields are null. Multiline records are not supported.
"""

import csv
import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, DataType, IntegerType, StructType

from cartcast.functions.times import parse_event_time
from cartcast.operators.skew import lookup_join
from cartcast.runtime import materialize, create_small_dataframe
from cartcast.schemas import DOUBLE, EVENTS, LONG, TEXT, TIME, schema
from cartcast.sources.tables import read_parquet, store

log = logging.getLogger(__name__)

QUARANTINE = schema(file_name=TEXT, reason=TEXT, line_text=TEXT)
REQUIRED_COLUMNS = ("event_time", "event_type", "product_id", "user_id", "user_session")
MAX_DISTINCT_HEADERS = 1_000

_NON_NULL_COLUMNS = ("event_id", "event_time")
_METADATA_COLUMNS = (*QUARANTINE.names, "is_header", "outcome")
_HEADER_LAYOUT_SCHEMA = schema(
    _header=TEXT, _width=IntegerType(), _places=ArrayType(IntegerType())
)
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'
_NUMBER_PATTERNS = {LONG: r"\A-?\d+\z", DOUBLE: r"\A-?\d+(?:\.\d+)?\z"}


@dataclass(frozen=True)
class CsvOptions:
    """CSV parsing options. ``layout`` declares the column types, in any order. ``null_values`` lists additional
    strings to treat as null, and ``loose_times`` accepts additional timestamp formats.
    """

    layout: StructType = field(default_factory=lambda: EVENTS)
    null_values: Sequence[str] = ()
    loose_times: bool = False


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Recursively read the files under ``folder`` as lines, using ``spark.read`` or ``spark.readStream``.

    Each row has ``line_text``, ``file_name`` and ``first_split``, which flags lines in the file's first input split.
    """
    lines = reader.schema(schema(line_text=TEXT)).text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    text = col("line_text")
    return lines.select(
        col("_metadata.file_path").alias("file_name"),
        (col("_metadata.file_block_start") == 0).alias("first_split"),
        when(text.endswith("\r"), left(text, length(text) - 1))
        .otherwise(text)
        .alias("line_text"),
    )


def validate_files(lines: DataFrame, options: CsvOptions = CsvOptions()) -> DataFrame:
    """Like :func:`validate_lines`, but validate whole files from :func:`read_lines`, each against its own header.

    Declared columns missing from a file are null, and extra columns pass through as strings. A header that lacks
    one of ``REQUIRED_COLUMNS`` or has duplicate names is an error. ``is_header`` flags lines equal to the header.
    """
    numbered = lines.withColumn("number", monotonically_increasing_id()).where(
        "first_split"
    )
    # Collapse lines that cannot be a header into one group to minimize sorting.
    candidate = when(lower("line_text").contains("event_"), col("line_text")).otherwise(
        ""
    )
    first_seen = numbered.groupBy("file_name", candidate.alias("line")).agg(
        F.min("number").alias("number")
    )
    file_headers = materialize(
        first_seen.groupBy("file_name").agg(min_by("line", "number").alias("_header"))
    )
    distinct_headers = sorted(
        file_headers.groupBy("_header")
        .agg(F.min("file_name"))
        .take(MAX_DISTINCT_HEADERS + 1)
    )
    if len(distinct_headers) > MAX_DISTINCT_HEADERS:
        raise ValueError(
            f"The files have more than {MAX_DISTINCT_HEADERS} different headers."
        )
    headers = {
        header: _parse_header(header, file_name)
        for header, file_name in distinct_headers
    }

    extra_cols = {
        name: TEXT
        for indices in headers.values()
        for name in indices
        if name not in options.layout.names
    }
    layout = schema(*options.layout, **extra_cols)
    header_layouts = [
        {
            "_header": header,
            "_width": len(indices),
            "_places": [indices.get(name) for name in layout.names],
        }
        for header, indices in headers.items()
    ]
    annotated = _with_header_layouts(lines, file_headers, header_layouts).withColumn(
        "is_header", col("line_text") == col("_header")
    )
    validated = _parse_and_validate(
        annotated.drop("first_split"),
        replace(options, layout=layout),
        col("_places"),
        col("_width"),
    )
    return validated.drop(*_HEADER_LAYOUT_SCHEMA.names)


def validate_lines(lines: DataFrame, options: CsvOptions = CsvOptions()) -> DataFrame:
    """Parse each non-empty line, adding its typed columns in schema order and a rejection ``reason``.

    The reason is the first failed check: ``fields`` (wrong field count or an unclosed quote), ``missing``
    (no event ID or time), ``time`` or ``number``. It is null for a valid line.
    """
    num_fields = len(options.layout)
    return _parse_and_validate(
        lines, options, lit(list(range(num_fields))), lit(num_fields)
    )


def valid_events(validated: DataFrame) -> DataFrame:
    return validated.where(isnull("reason")).drop(*_METADATA_COLUMNS)


def invalid_lines(validated: DataFrame) -> DataFrame:
    """Return the invalid lines from :func:`validate_files`, excluding one header line per file."""
    invalid = validated.where(isnotnull("reason"))
    headers, data_lines = (
        invalid.where(col("is_header") == flag).select(*QUARANTINE.names)
        for flag in (True, False)
    )
    return data_lines.union(headers.exceptAll(headers.distinct()))


def rejected_event_lines(archive: DataFrame) -> DataFrame:
    """Return the invalid lines of a line-numbered archive, with their location and rejection reason."""
    validated = validate_lines(archive.where(col("line_no") != 1))
    return validated.where(isnotnull("reason")).select(
        "file_name", "line_no", "reason", "line_text"
    )


def read_events_csv(
    spark: SparkSession, folder: str, options: CsvOptions = CsvOptions()
) -> DataFrame:
    """Read the valid events from the CSV files under ``folder`` without writing a table."""
    return valid_events(validate_files(read_lines(spark.read, folder), options))


def ingest_event_csv(
    spark: SparkSession, folder: str, output: str, options: CsvOptions = CsvOptions()
) -> DataFrame:
    """Ingest CSV files into a new typed table, quarantine invalid lines and return the stored events.

    The files are parsed once and written to two partitions. ``<output>/lines/outcome=valid`` is the event table.
    The small invalid partition is copied to ``<output>/quarantine``, excluding the headers.
    """
    validated = validate_files(read_lines(spark.read, folder), options)
    is_valid = col("outcome") == "valid"
    routed = validated.withColumn(
        "outcome", when(isnull("reason"), "valid").otherwise("invalid")
    )
    routed = routed.withColumn("line_text", when(~is_valid, col("line_text")))
    routed.write.partitionBy("outcome").parquet(f"{output}/lines")
    stored = read_parquet(spark, routed.schema, f"{output}/lines")
    if num_invalid := store(
        invalid_lines(stored.where(~is_valid)), f"{output}/quarantine"
    ).count():
        log.warning("%d unreadable lines are in %s/quarantine", num_invalid, output)
    return stored.where(is_valid).drop(*_METADATA_COLUMNS)


def restore_csv_files(
    archive: DataFrame, folder: str, lines_per_file: int = 200_000
) -> None:
    """Write a line-numbered archive back to CSV files, each in a folder named after its export.

    Large exports are split into chunks, each with a header, so that no single task writes the whole export.
    """
    safe_name = regexp_replace("file_name", r"[^\w.-]", "_")
    chunks = archive.withColumn(
        "export", concat_ws(".", safe_name, floor(col("line_no") / lines_per_file))
    )
    body = chunks.where(col("line_no") != 1).select("export", "line_no", "line_text")
    headers = chunks.select("export", lit(1), lit(",".join(EVENTS.names))).distinct()
    ordered = (
        body.union(headers)
        .repartition("export")
        .sortWithinPartitions("export", "line_no")
    )
    ordered.drop("line_no").write.partitionBy("export").text(folder, lineSep="\r\n")


def _parse_header(header: str, file_name: str) -> dict[str, int]:
    """Map each column name to its index. Names are lowercased, with runs of non-word characters replaced by ``_``."""
    normalized_names = [
        re.sub(r"\W+", "_", name.lower()).strip("_")
        for name in next(csv.reader([header]))
    ]
    indices = {
        name or f"column_{index + 1}": index
        for index, name in enumerate(normalized_names)
    }
    if missing := [name for name in REQUIRED_COLUMNS if name not in indices]:
        raise ValueError(f"The header of {file_name} lacks {', '.join(missing)}.")
    if len(indices) < len(normalized_names) or indices.keys() & _METADATA_COLUMNS:
        raise ValueError(
            f"The header of {file_name} has a name twice, or one of {', '.join(_METADATA_COLUMNS)}."
        )
    return indices


def _with_header_layouts(
    lines: DataFrame, file_headers: DataFrame, layouts: Sequence[dict]
) -> DataFrame:
    """Attach each file's header layout to its lines, skipping the join if all files share one header."""
    if len(layouts) == 1:
        return lines.withColumns(
            {name: lit(value) for name, value in layouts[0].items()}
        )
    file_layouts = file_headers.join(
        broadcast(
            create_small_dataframe(lines.sparkSession, layouts, _HEADER_LAYOUT_SCHEMA)
        ),
        "_header",
    )
    return lookup_join(lines, file_layouts, ["file_name"])


def _parse_and_validate(
    lines: DataFrame, options: CsvOptions, field_indices: Column, num_fields: Column
) -> DataFrame:
    """Parse and validate lines of ``num_fields`` fields. ``field_indices`` holds each column's index, or null."""
    layout = options.layout
    indices = {
        name: get(field_indices, index) for index, name in enumerate(layout.names)
    }
    # A generator makes Spark split each line once, instead of once for every filter on its fields.
    fields = explode(array(_split_fields(col("line_text"))))
    tokenized = lines.where(col("line_text") != "").withColumn("_fields", fields)
    raw_cols = [
        _parse_field(get("_fields", index), options.null_values).alias(name)
        for name, index in indices.items()
    ]
    raw = col("_text")
    typed_cols = [
        _cast_field(raw[column.name], column.dataType, options.loose_times).alias(
            column.name
        )
        for column in layout
    ]
    parsed = tokenized.withColumn("_text", struct(*raw_cols)).select(
        "*", inline(array(struct(*typed_cols)))
    )

    def any_of(conditions) -> Column:
        return reduce(or_, conditions, lit(False))

    def has_cast_failure(*data_types: DataType) -> Column:
        names = [column.name for column in layout if column.dataType in data_types]
        return any_of(raw[name].isNotNull() & isnull(name) for name in names)

    has_missing = any_of(
        indices[name].isNotNull() & raw[name].isNull()
        for name in _NON_NULL_COLUMNS
        if name in indices
    )
    reason = (
        when(~array_size("_fields").eqNullSafe(num_fields), "fields")
        .when(has_missing, "missing")
        .when(has_cast_failure(TIME), "time")
        .when(has_cast_failure(LONG, DOUBLE), "number")
    )
    return parsed.select(*lines.columns, *layout.names, reason.alias("reason"))


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    is_well_formed = line.rlike(rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z")
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, quoted_fields
    )


def _parse_field(field: Column, null_values: Sequence[str]) -> Column:
    unquoted = F.replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    null_tokens = [
        token for text in ("", *null_values) for token in (text, f'"{text}"')
    ]
    return (
        when(field.isin(null_tokens), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_field(text: Column, data_type: DataType, loose_times: bool) -> Column:
    if data_type == TEXT:
        return text
    if data_type == TIME:
        return parse_event_time(text, loose_times)
    if data_type not in _NUMBER_PATTERNS:
        raise ValueError(f"A CSV column cannot be of type {data_type.simpleString()}.")
    return when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))
