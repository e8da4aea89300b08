"""Incrementally update a stored event log and its dataset with late-arriving events.

Both jobs are idempotent and can be restarted after a failure at any point.
"""

from functools import partial
from operator import call
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartcast.operators.dataset import build_session_product_dataset
from cartcast.operators.events import SESSION_KEY
from cartcast.operators.history import USER_KEY, USER_PRODUCT_SESSION_KEY
from cartcast.operators.increments import (
    FACT_KEY,
    FACTS_SCHEMA,
    INTENTS_SCHEMA,
    dataset_changes,
    earliest_intents,
    event_facts,
    first_intent_times,
    merge_facts,
    total_facts,
    get_new_events,
)
from cartcast.runtime import materialize, run_concurrently
from cartcast.schemas import DATASET, EVENTS, PAIR_KEY, TEXT, schema
from cartcast.sources.keyed_table import KeyedTable, SubtotalTable
from cartcast.sources.scratch import write_table
from cartcast.sources.stages import (
    find_latest_finished_attempt,
    numbered_folder,
    publish,
    read_text_file,
    write_text_file,
)
from cartcast.sources.tables import read_parquet

EVENT_LOG = schema(*EVENTS, origin=TEXT)


def store_event_log(events: DataFrame, event_log: str) -> DataFrame:
    return write_table(events.withColumn("origin", lit("stored")), event_log)


def merge_late_events(delivery: DataFrame, event_log: str) -> DataFrame:
    """Append events whose ID is not yet in the log, with origin ``late``, and return the full log."""
    spark = delivery.sparkSession
    new_events = get_new_events(read_parquet(spark, EVENT_LOG, event_log), delivery)
    new_events.withColumn("origin", lit("late")).write.mode("append").parquet(event_log)
    return read_parquet(spark, EVENT_LOG, event_log)


def dataset_table(path: str) -> KeyedTable:
    """Return the dataset as a table that supports upserts. ``row_state`` records each row's last change, if any."""
    return KeyedTable(
        path, PAIR_KEY, schema(*DATASET, row_state=TEXT), divided_by=SESSION_KEY
    )


def intent_table(path: str) -> SubtotalTable:
    """Return the table of first cart or purchase times per user, product and session.

    User histories are derived entirely from this table.
    """
    return SubtotalTable(
        path,
        USER_PRODUCT_SESSION_KEY,
        INTENTS_SCHEMA,
        divided_by=USER_KEY,
        total=earliest_intents,
    )


def fact_table(spark: SparkSession, folder: str, version: int) -> SubtotalTable:
    """Return the table of per-batch facts under ``folder``, raising if versions before ``version`` are missing."""
    facts = SubtotalTable(
        f"{folder}/subtotals",
        FACT_KEY,
        FACTS_SCHEMA,
        divided_by=SESSION_KEY,
        total=total_facts,
    )
    if facts.next_version(spark) < version:
        raise RuntimeError(
            f"{facts.path} lacks the facts of earlier events. Build the dataset again in a new folder."
        )
    return facts


def add_facts(
    spark: SparkSession, events: DataFrame, facts: SubtotalTable, version: int
) -> DataFrame:
    """Write the facts for new events as ``version`` and return the updated totals for the affected keys."""
    new_facts = read_parquet(
        spark, FACTS_SCHEMA, *facts.upsert(event_facts(events), version, slotted=True)
    )
    return materialize(
        merge_facts(facts.read(spark, version, around=new_facts), new_facts)
    )


def apply_facts(
    changed_facts: DataFrame, dataset: KeyedTable, intents: SubtotalTable, version: int
) -> None:
    """Upsert the rows derived from changed facts into both tables as ``version``, writing the dataset last."""
    spark = changed_facts.sparkSession
    prior_readers = partial(dataset.read_versions, spark, version), partial(
        intents.read, spark, version
    )
    tasks = partial(dataset_changes, changed_facts, *prior_readers), partial(
        intents.upsert, first_intent_times(changed_facts), version
    )
    changes, _ = run_concurrently(spark, call, tasks)
    dataset.upsert(changes, version)


def upsert_dataset(delivery: DataFrame, event_log: str, dataset: str) -> DataFrame:
    """Merge a batch of events into the log, upsert the new and changed rows, and return the dataset.

    If the dataset does not exist, it is first built from the log. The facts for all processed events and a manifest
    of their source files are stored alongside it. Later runs read only the log's event IDs and any files added
    since, including those from an interrupted run, so the log must be append-only.
    """
    spark = delivery.sparkSession
    table = dataset_table(dataset)
    if table.next_version(spark) == 0:
        _process_new_files(spark, event_log, table)
    merge_late_events(delivery, event_log)
    _process_new_files(spark, event_log, table)
    return table.read(spark)


def _process_new_files(spark: SparkSession, event_log: str, table: KeyedTable) -> None:
    """Write the next dataset version. Its facts, intents and manifest take effect only once it is committed."""
    version = table.next_version(spark)
    manifest_dir = partial(numbered_folder, f"{table.path}/sources", "version")
    facts = fact_table(spark, table.path, version)
    intents = intent_table(f"{table.path}/intents")
    log_files = set(read_parquet(spark, EVENTS, event_log).inputFiles())
    processed_files = set(
        read_text_file(
            spark,
            f"{find_latest_finished_attempt(spark, manifest_dir(version - 1))}/files",
        ).split()
        if version
        else ()
    )
    if not processed_files <= log_files:
        raise RuntimeError(
            f"Files of {event_log} are gone. Build the dataset again in a new folder."
        )
    publish(
        spark,
        manifest_dir(version),
        lambda attempt_dir: write_text_file(
            spark, f"{attempt_dir}/files", "\n".join(log_files)
        ),
    )

    events = read_parquet(spark, EVENTS, *map(unquote, log_files - processed_files))
    if version == 0:
        facts.upsert(event_facts(events), version, slotted=True)
        intents.upsert(first_intent_times(total_facts(facts.read(spark))), version)
        table.upsert(
            build_session_product_dataset(events).withColumn(
                "row_state", lit("unchanged")
            ),
            version,
        )
    else:
        apply_facts(add_facts(spark, events, facts, version), table, intents, version)
