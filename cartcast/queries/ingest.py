"""Queries that ingest CSV exports and late-arriving events into the event log."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.plans import updates
from cartcast.runtime import new_scratch_path
from cartcast.schemas import EVENTS
from cartcast.sources import event_csv
from cartcast.sources.tables import read_table, store

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"][^,]*|'

CHECKED_LINES_SQL = rf"""
WITH split AS (
    SELECT *, regexp_full_match(line_text || ',', '(?:(?:{_FIELD_PATTERN}),){{10}}') AS whole,
           [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)] AS f
    FROM event_lines WHERE line_no <> 1 AND line_text <> ''),
typed AS (
    SELECT *, try_cast(f[1] AS BIGINT) AS event_id,
           if(regexp_full_match(f[2], '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d( UTC|[+-]\d\d:\d\d)'),
              try_cast(f[2] AS TIMESTAMPTZ), NULL) AS event_time,
           f[3] AS event_type, try_cast(f[4] AS BIGINT) AS product_id, try_cast(f[5] AS BIGINT) AS category_id,
           f[6] AS category_code, f[7] AS brand, try_cast(f[8] AS DOUBLE) AS price,
           try_cast(f[9] AS BIGINT) AS user_id, f[10] AS user_session
    FROM split)
SELECT *, CASE
    WHEN NOT whole THEN 'fields'
    WHEN f[1] IS NULL OR f[2] IS NULL THEN 'missing'
    WHEN event_time IS NULL THEN 'time'
    WHEN NOT regexp_full_match(f[8], '-?\d+(\.\d+)?')
      OR len([x FOR x IN [f[1], f[4], f[5], f[9]]
              IF x IS NOT NULL AND (NOT regexp_full_match(x, '-?\d+') OR try_cast(x AS BIGINT) IS NULL)]) > 0
    THEN 'number' END AS reason
FROM typed"""


def restore_exports(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived ``event_lines`` as CSV files in a new directory and return its path."""
    export_dir = new_scratch_path(spark, "exports")
    event_csv.restore_csv_files(read_table(spark, data_dir, "event_lines"), export_dir)
    return export_dir


INGEST_EVENT_CSV_SQL = (
    f"SELECT {', '.join(EVENTS.names)} FROM ({CHECKED_LINES_SQL}) WHERE reason IS NULL"
)


def ingest_event_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports and return the stored, typed events. Invalid lines go to a quarantine directory."""
    return event_csv.ingest_event_csv(
        spark, restore_exports(spark, data_dir), new_scratch_path(spark, "ingest")
    )


READ_EVENTS_CSV_SQL = INGEST_EVENT_CSV_SQL


def read_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid events directly from the CSV exports."""
    return event_csv.read_events_csv(spark, restore_exports(spark, data_dir))


REJECTED_EVENT_LINES_SQL = f"""
SELECT file_name, line_no, reason, line_text FROM ({CHECKED_LINES_SQL}) WHERE reason IS NOT NULL"""


def rejected_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table of invalid lines with their file, line number and rejection reason."""
    rejected = event_csv.rejected_event_lines(
        read_table(spark, data_dir, "event_lines")
    )
    return store(rejected, new_scratch_path(spark, "quarantine"))


MERGE_LATE_EVENTS_SQL = """
SELECT *, 'stored' AS origin FROM shop_events
UNION ALL
SELECT DISTINCT *, 'late' FROM late_events ANTI JOIN shop_events USING (event_id)"""


def merge_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving events into a stored copy of the event log and return the result."""
    event_log = new_scratch_path(spark, "event-log")
    updates.store_event_log(read_table(spark, data_dir, "shop_events"), event_log)
    return updates.merge_late_events(
        read_table(spark, data_dir, "late_events"), event_log
    )
