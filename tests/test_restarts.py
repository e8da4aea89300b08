"""Tests for batch job idempotency and crash recovery."""

from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from cartcast import runtime
from cartcast.plans import features, updates
from cartcast.queries.features import RESUME_FEATURE_BUILD_SQL
from cartcast.queries.ingest import MERGE_LATE_EVENTS_SQL
from cartcast.queries.labelling import UPSERT_DATASET_SQL
from cartcast.schemas import EVENTS, LONG, TEXT, schema
from cartcast.sources.keyed_table import KeyedTable
from cartcast.sources.scratch import Scratch
from cartcast.sources.tables import read_table, table_path
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    create_dataframe,
    run_sql,
    write_tables,
)


class SimulatedCrash(Exception):
    pass


def test_restart_rebuilds_partial_stage_and_reuses_completed_stage(
    spark, odd_dir, tmp_path
):
    def crash_mid_write(df, path):
        df.limit(3).write.partitionBy("split").parquet(path)
        raise SimulatedCrash

    with (
        patch.object(features, "write_splits", crash_mid_write),
        pytest.raises(SimulatedCrash),
    ):
        features.build_features(
            spark, table_path(odd_dir, "shop_events"), str(tmp_path)
        )
    mtimes_after_crash = get_file_mtimes(tmp_path)

    expected = run_sql(odd_dir, RESUME_FEATURE_BUILD_SQL)
    assert_same_rows(
        features.build_features(spark, "a log that is gone", str(tmp_path)), expected
    )
    mtimes_after_restart = get_file_mtimes(tmp_path)
    assert mtimes_after_crash.items() < mtimes_after_restart.items()

    assert_same_rows(
        features.build_features(spark, "a log that is gone", str(tmp_path)), expected
    )
    assert get_file_mtimes(tmp_path) == mtimes_after_restart


def test_partial_or_repeated_merge_adds_no_duplicates(spark, odd_dir, tmp_path):
    log_dir = f"{tmp_path}/log"
    late_df = read_table(spark, odd_dir, "late_events")
    updates.store_event_log(read_table(spark, odd_dir, "shop_events"), log_dir)
    updates.merge_late_events(late_df.where("event_id < 720"), log_dir)
    for _ in range(2):
        assert_same_rows(
            updates.merge_late_events(late_df, log_dir),
            run_sql(odd_dir, MERGE_LATE_EVENTS_SQL),
        )


def test_upsert_can_be_retried_after_post_merge_crash(spark, odd_dir, tmp_path):
    log_dir = f"{tmp_path}/log"
    dataset_dir = f"{tmp_path}/dataset"
    late_df = read_table(spark, odd_dir, "late_events")
    updates.store_event_log(read_table(spark, odd_dir, "shop_events"), log_dir)
    with (
        patch.object(updates, "dataset_changes", side_effect=SimulatedCrash),
        pytest.raises(SimulatedCrash),
    ):
        updates.upsert_dataset(late_df, log_dir, dataset_dir)

    expected = run_sql(odd_dir, UPSERT_DATASET_SQL)
    for _ in range(2):
        assert_same_rows(
            updates.upsert_dataset(late_df, log_dir, dataset_dir), expected
        )
    num_changed = sum(
        state != "unchanged" for state in expected["row_state"].to_pylist()
    )
    attempt_dirs = [
        f"{dataset_dir}/version-00000{version}/attempt-000001" for version in (1, 2)
    ]
    assert [
        spark.read.schema("row_state string").parquet(path).count()
        for path in attempt_dirs
    ] == [num_changed, 0]


def test_late_crawler_event_does_not_reprocess_session_history(spark, odd, tmp_path):
    ts = odd["shop_events"][0][1]
    *history, late = [
        (n, ts, "view" if n else "cart", n % 500, 1, "a", "b", 1.0, 7, "crawler")
        for n in range(3_001)
    ]
    data_dir = write_tables(tmp_path, {"shop_events": history, "late_events": [late]})
    log_dir = f"{tmp_path}/the log"
    dataset_dir = f"{tmp_path}/dataset"
    updates.store_event_log(create_dataframe(spark, history, EVENTS), log_dir)
    with (
        patch.object(updates, "event_facts", wraps=updates.event_facts) as facts_spy,
        patch.object(
            updates, "dataset_changes", wraps=updates.dataset_changes
        ) as changes_spy,
    ):
        result = updates.upsert_dataset(
            create_dataframe(spark, [late], EVENTS), log_dir, dataset_dir
        )
    assert_same_rows(result, run_sql(data_dir, UPSERT_DATASET_SQL))
    assert (
        facts_spy.call_args.args[0].count(),
        changes_spy.call_args.args[0].count(),
    ) == (1, 2)

    updates.store_event_log(
        create_dataframe(spark, history, EVENTS), f"{tmp_path}/rewritten"
    )
    with pytest.raises(RuntimeError, match="are gone"):
        updates.upsert_dataset(
            create_dataframe(spark, [], EVENTS), f"{tmp_path}/rewritten", dataset_dir
        )


def test_late_events_rebuild_only_keys_with_cart_events(
    spark, odd, tmp_path, either_plan
):
    ts = odd["shop_events"][0][1]
    views = [
        (n, ts, "view", n % 50, 1, "a", "b", 1.0, n % 50, f"s{n % 50}")
        for n in range(150)
    ]
    history = views[:100]
    late = [*views[100:], (150, ts, "cart", 7, 1, "a", "b", 1.0, 7, "s7")]
    data_dir = write_tables(tmp_path, {"shop_events": history, "late_events": late})
    updates.store_event_log(create_dataframe(spark, history, EVENTS), f"{tmp_path}/log")
    with patch.object(
        updates, "dataset_changes", wraps=updates.dataset_changes
    ) as changes_spy:
        result = updates.upsert_dataset(
            create_dataframe(spark, late, EVENTS),
            f"{tmp_path}/log",
            f"{tmp_path}/dataset",
        )
    assert_same_rows(result, run_sql(data_dir, UPSERT_DATASET_SQL))
    changed_df = changes_spy.call_args.args[0].select("user_session", "grain", "views")
    assert_same_rows(
        changed_df, [("s7", "session", 3), ("s7", "pair", 3), ("s7", "user", 0)]
    )


def test_no_op_late_event_leaves_null_user_row_unchanged(spark, odd, tmp_path):
    ts = odd["shop_events"][0][1]
    cart, late = [(n, ts, "cart", 1, 1, "a", "b", 1.0, None, "guest") for n in range(2)]
    updates.store_event_log(create_dataframe(spark, [cart], EVENTS), f"{tmp_path}/log")
    result = updates.upsert_dataset(
        create_dataframe(spark, [late], EVENTS),
        f"{tmp_path}/log",
        f"{tmp_path}/dataset",
    )
    assert_same_rows(
        result.select("num_prev_sessions", "row_state"), [(None, "unchanged")]
    )


def test_upsert_rejects_dataset_with_missing_facts(spark, tmp_path):
    updates.dataset_table(f"{tmp_path}/dataset").upsert(
        create_dataframe(spark, [], updates.dataset_table("").columns)
    )
    updates.store_event_log(create_dataframe(spark, [], EVENTS), f"{tmp_path}/log")
    with pytest.raises(RuntimeError, match="lacks the facts"):
        updates.upsert_dataset(
            create_dataframe(spark, [], EVENTS),
            f"{tmp_path}/log",
            f"{tmp_path}/dataset",
        )


def test_keyed_table_reads_and_compacts_only_matching_partitions(spark, tmp_path):
    table_schema = schema(key=LONG, value=LONG)
    table = KeyedTable(str(tmp_path), ["key"], table_schema, ["key"], most_layers=2)
    update_df = create_dataframe(spark, [(5, 1)], table_schema)
    for changes in (
        create_dataframe(spark, [(key, 0) for key in range(100)], table_schema),
        update_df,
        update_df,
    ):
        table.upsert(changes)
    assert_same_rows(table.read(spark), [(key, int(key == 5)) for key in range(100)])
    [input_file] = table.read(spark, around=update_df).inputFiles()
    assert (
        "merged" in input_file
        and sum("version-000000" in path for path in table.read(spark).inputFiles())
        == 7
    )


def test_scratch_tables_are_deleted_on_replace_or_context_exit(spark):
    with Scratch(spark, "test") as scratch:
        first_df = scratch.store(spark.range(3))
        second_df = scratch.store(first_df.union(first_df), replacing=first_df)
        old_path, new_path = (
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (first_df, second_df)
        )
        assert (second_df.count(), old_path.exists(), new_path.exists()) == (
            6,
            False,
            True,
        )
    assert not new_path.exists()


def test_keyed_table_upserts_match_dict_updates(spark, tmp_path):
    table_schema = schema(key=TEXT, value=LONG)
    table = KeyedTable(str(tmp_path), ["key"], table_schema, most_layers=3)
    expected = {}
    assert table.read(spark).collect() == []
    batches = [
        {"a": 1, None: 2},
        {"b": 3},
        {None: 4, "b": None},
        {"a": 5},
        {},
        {"": 6, "a": 7},
    ]
    for version, changes in enumerate(batches):
        table.upsert(
            create_dataframe(spark, [("from an earlier try", 0)], table_schema), version
        )
        table.upsert(create_dataframe(spark, changes.items(), table_schema), version)
        assert_same_rows(table.read(spark, before=version), expected.items())
        expected.update(changes)
    create_dataframe(spark, [("unfinished", 0)], table_schema).write.parquet(
        f"{tmp_path}/version-000006/attempt-000001"
    )

    assert_same_rows(table.read(spark), expected.items())
    assert table.next_version(spark) == 6
    assert not [
        path for path in table.read(spark).inputFiles() if "version-000002" in path
    ]


def test_scratch_path_is_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.new_scratch_path(spark, "test").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(mock_spark)


def test_concurrent_actions_inherit_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "search")
    try:
        job_groups = runtime.run_concurrently(
            spark, lambda _: sc.getLocalProperty("spark.jobGroup.id"), range(3)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["search"] * 3
