"""Test that streaming results are correct after every micro-batch, including a crash between write and commit."""

from datetime import timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartcast.queries import ingest, streams
from cartcast.schemas import EVENTS, FEATURE_ROWS, TABLES
from cartcast.sources import keyed_table
from cartcast.sources.event_csv import read_lines
from cartcast.sources.saved_models import load_model
from cartcast.streaming.carts import CartLabels, LiveDataset
from cartcast.streaming.events import HourlyEventCounts, IngestEvents
from cartcast.streaming.scores import Calibration, ScoreRows
from cartcast.streaming.sessions import LongSessionMix, SessionTable
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    configured,
    get_executed_plan,
    run_sql,
    write_tables,
)


@pytest.fixture
def inbox(tmp_path_factory):
    return tmp_path_factory.mktemp("inbox")


def crash_after_write(job, stream) -> None:
    original_apply = job.apply

    def apply_and_crash(*args):
        original_apply(*args)
        raise RuntimeError("lost before the commit")

    with patch.object(job, "apply", apply_and_crash), pytest.raises(
        StreamingQueryException, match="lost before"
    ):
        job.catch_up(stream)


@pytest.mark.parametrize(
    ("kind", "table", "sql"),
    [
        pytest.param(
            SessionTable, "shop_events", streams.STREAM_SESSION_TABLE_SQL, id="sessions"
        ),
        pytest.param(
            CartLabels, "shop_events", streams.STREAM_CART_LABELS_SQL, id="cart labels"
        ),
        pytest.param(
            LiveDataset, "shop_events", streams.STREAM_DATASET_SQL, id="dataset"
        ),
        pytest.param(
            LongSessionMix,
            "shop_events",
            streams.STREAM_LONG_SESSION_MIX_SQL,
            id="long session mix",
        ),
        pytest.param(
            HourlyEventCounts,
            "shop_events",
            streams.STREAM_HOURLY_EVENT_COUNTS_SQL,
            id="hourly counts",
        ),
        pytest.param(
            Calibration, "score_log", streams.STREAM_CALIBRATION_SQL, id="calibration"
        ),
    ],
)
def test_streaming_result_matches_batch_query_after_each_batch(
    spark, odd, inbox, tmp_path, kind, table, sql
):
    rows = odd[table]
    stream = spark.readStream.schema(TABLES[table]).parquet(str(inbox))
    bounds = [0, len(rows) // 2, len(rows) - 25, len(rows)]
    for batch_id, (start, end) in enumerate(zip(bounds, bounds[1:])):
        pq.write_table(
            create_arrow_table(rows[start:end], TABLES[table]),
            inbox / f"{batch_id}.parquet",
        )
        job = kind(f"{tmp_path}/job")
        if batch_id == 1:
            crash_after_write(job, stream)
        job.catch_up(stream)
        assert_same_rows(
            job.result(spark), run_sql(write_tables(tmp_path, {table: rows[:end]}), sql)
        )


@pytest.mark.parametrize("kind", [LiveDataset, LongSessionMix])
def test_single_session_batch_reads_one_partition_per_table(
    spark, odd, inbox, tmp_path, kind
):
    event_time = odd["shop_events"][0][1]
    carts = [
        (n, event_time, "cart", n, 1, "a", "b", 1.0, n % 100, f"s{n % 100}")
        for n in range(101)
    ]
    job = kind(str(tmp_path))
    stream = spark.readStream.schema(EVENTS).parquet(str(inbox))
    for batch_id, batch in enumerate([carts[:100], carts[100:]]):
        pq.write_table(create_arrow_table(batch, EVENTS), inbox / f"{batch_id}.parquet")
        partition_dirs = list(tmp_path.glob("*/version-000000/*/part=*"))
        with patch.object(
            keyed_table, "read_parquet", wraps=keyed_table.read_parquet
        ) as read_spy:
            job.catch_up(stream)
    read_paths = {path for call in read_spy.call_args_list for path in call.args[2:]}
    assert 0 < len(read_paths) == len(partition_dirs) / 8


def test_views_before_cart_are_retained_without_state_store(
    spark, odd, inbox, tmp_path
):
    event_time = odd["shop_events"][0][1]
    events = [
        (
            n,
            event_time,
            "view" if n < 40 else "cart",
            n % 4,
            1,
            "a",
            "b",
            1.0,
            7,
            f"s{n % 5}",
        )
        for n in range(42)
    ]
    for batch_id, batch in enumerate([events[:20], events[20:40], events[40:]]):
        pq.write_table(create_arrow_table(batch, EVENTS), inbox / f"{batch_id}.parquet")
        job = LiveDataset(f"{tmp_path}/job")
        query = job.start(
            spark.readStream.schema(EVENTS).parquet(str(inbox)), availableNow=True
        )
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []
    expected = run_sql(
        write_tables(tmp_path, {"shop_events": events}), streams.STREAM_DATASET_SQL
    )
    assert_same_rows(job.result(spark), expected)


def test_batch_shuffles_facts_once_and_limits_dataset_shuffles(
    spark, odd, inbox, tmp_path
):
    job = LiveDataset(str(tmp_path))
    stream = spark.readStream.schema(EVENTS).parquet(str(inbox))
    for batch_id in range(3):
        pq.write_table(
            create_arrow_table(odd["shop_events"][batch_id::3], EVENTS),
            inbox / f"{batch_id}.parquet",
        )
        with patch.object(
            keyed_table, "_gathered", wraps=keyed_table._gathered
        ) as repartition_spy:
            job.catch_up(stream)
    dfs = [call.args[0] for call in repartition_spy.call_args_list]
    assert not any("grain" in df.columns for df in dfs)
    assert (
        max(
            len(list(partition.glob("*.parquet")))
            for partition in tmp_path.glob("subtotals/*/*/part=*")
        )
        == 2
    )
    assert get_executed_plan(dfs[-1]).count("Exchange hashpartitioning") <= 6


def test_late_events_preserve_update_or_clear_stored_history(
    spark, odd, inbox, tmp_path, either_plan
):
    start_time = odd["shop_events"][0][1]
    batches = [
        [
            (10, "cart", 1, 7, "a"),
            (20, "cart", 1, 7, "b"),
            (30, "cart", None, 7, "c"),
            (31, "cart", None, 8, "c"),
        ],
        [(21, "view", 1, 7, "b"), (32, "view", None, 7, "c")],
        [(19, "cart", 1, None, "b"), (29, "purchase", None, 9, "c")],
        [(5, "cart", None, 7, "c")],
    ]
    job = LiveDataset(f"{tmp_path}/job")
    stream = spark.readStream.schema(EVENTS).parquet(str(inbox))
    events = []
    for batch_id, batch in enumerate(batches):
        rows = [
            (
                minute,
                start_time + timedelta(minutes=minute),
                event_type,
                product_id,
                1,
                "a",
                "b",
                1.0,
                user_id,
                session,
            )
            for minute, event_type, product_id, user_id, session in batch
        ]
        events += rows
        pq.write_table(create_arrow_table(rows, EVENTS), inbox / f"{batch_id}.parquet")
        job.catch_up(stream)
        expected = run_sql(
            write_tables(tmp_path, {"shop_events": events}), streams.STREAM_DATASET_SQL
        )
        assert_same_rows(job.result(spark), expected)


def test_batch_writes_one_file_per_partition(spark, odd, inbox, tmp_path):
    pq.write_table(
        create_arrow_table(odd["shop_events"], EVENTS), inbox / "events.parquet"
    )
    SessionTable(str(tmp_path)).catch_up(
        spark.readStream.schema(EVENTS).parquet(str(inbox))
    )
    assert {
        len(list(partition.glob("*.parquet")))
        for partition in tmp_path.glob("table/*/*/part=*")
    } == {1}


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (LiveDataset, streams.STREAM_DATASET_SQL),
        (LongSessionMix, streams.STREAM_LONG_SESSION_MIX_SQL),
    ],
    ids=["dataset", "long session mix"],
)
def test_streaming_result_is_correct_after_compaction(
    spark, odd, odd_dir, inbox, tmp_path, kind, sql
):
    num_batches = keyed_table.KeyedTable.most_layers + 2
    for i in range(num_batches):
        pq.write_table(
            create_arrow_table(odd["shop_events"][i::num_batches], EVENTS),
            inbox / f"{i}.parquet",
        )
    job = kind(str(tmp_path))
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        job.catch_up(
            spark.readStream.schema(EVENTS)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(inbox))
        )
    assert list(tmp_path.glob("*/version-*/*/merged"))
    assert_same_rows(job.result(spark), run_sql(odd_dir, sql))


def test_ingest_writes_events_and_rejected_lines_exactly_once(
    spark, odd, odd_dir, inbox, tmp_path
):
    job = IngestEvents(str(tmp_path))
    stream = read_lines(spark.readStream, str(inbox))
    for batch_id, file_name in enumerate(
        sorted({file_name for file_name, *_ in odd["event_lines"]})
    ):
        lines = [
            text
            for source_file, _, text in odd["event_lines"]
            if source_file == file_name
        ]
        (inbox / f"{batch_id}.csv").write_text("\n".join(lines), encoding="utf-8")
        if batch_id == 1:
            crash_after_write(job, stream)
        job.catch_up(stream)
    assert_same_rows(
        job.result(spark), run_sql(odd_dir, streams.STREAM_INGEST_EVENTS_SQL)
    )
    rejected = run_sql(
        odd_dir, f"SELECT reason, line_text FROM ({ingest.REJECTED_EVENT_LINES_SQL})"
    )
    assert_same_rows(job.quarantine(spark).drop("file_name"), rejected)


def test_replayed_batch_does_not_duplicate_scores(spark, odd, odd_dir, inbox, tmp_path):
    for i in range(3):
        pq.write_table(
            create_arrow_table(odd["feature_rows"][i::3], FEATURE_ROWS),
            inbox / f"{i}.parquet",
        )
    job = ScoreRows(str(tmp_path), load_model(spark, odd_dir))
    stream = (
        spark.readStream.schema(FEATURE_ROWS)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(inbox))
    )
    job.catch_up(stream)
    # Delete the last batch's commit log entry to simulate a crash right after the write.
    for commit_file in ("2", ".2.crc"):
        (tmp_path / "checkpoint/commits" / commit_file).unlink()
    job.catch_up(stream)
    assert_same_rows(job.result(spark), run_sql(odd_dir, streams.STREAM_SCORE_ROWS_SQL))
