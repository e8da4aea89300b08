"""End-to-end tests for the CLI commands, following typical user workflows."""

import pyarrow.parquet as pq
import pytest

from cartcast.cli import parse_arguments
from cartcast.queries import evaluation, labelling, streams
from cartcast.schemas import EVENTS
from cartcast.sources.tables import table_path
from tests.support import create_arrow_table, assert_same_rows, run_sql

EXPORT_HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session,discount"


def run(spark, *argv):
    args = parse_arguments([str(arg) for arg in argv])
    return args.run(spark, args)


def write_export(path) -> None:
    """Write a synthetic CSV export without event IDs, where a cart is purchased if and only if it has a discount."""
    lines = [EXPORT_HEADER]
    for index in range(160):
        for event_type in ["view", "cart", "purchase"][: 2 + index % 2]:
            lines.append(
                f"2024-01-01 10:00:00 UTC,{event_type},{index % 5},1,a.b,NA,9.5,{index},s{index},{index % 2}"
            )
    path.write_text("\n".join(lines))


def test_end_to_end_pipeline_with_custom_export_schema(spark, tmp_path):
    write_export(tmp_path / "export.csv")
    events_dir = tmp_path / "loaded/lines/outcome=valid"
    work_dir = tmp_path / "work"
    model_dir = tmp_path / "model"
    column_args = ["--columns", EXPORT_HEADER]

    dataset_df = run(
        spark,
        "dataset",
        tmp_path / "export.csv",
        tmp_path / "loaded",
        "--null-value",
        "NA",
        *column_args,
    )
    assert dataset_df.where("purchased = discount AND brand IS NULL").count() == 160
    assert run(spark, "explore", events_dir).collect() == []
    assert (
        run(
            spark,
            "train",
            events_dir,
            work_dir,
            "--set",
            "num_iterations=1",
            *column_args,
        )
        .first()
        .f1
        == 1
    )
    assert (
        run(
            spark,
            "tune",
            events_dir,
            work_dir,
            model_dir,
            "--trials",
            1,
            "--set",
            "num_iterations=2",
            *column_args,
        )
        .first()
        .is_best
    )
    summary_df = run(
        spark,
        "validate",
        events_dir,
        work_dir,
        model_dir,
        tmp_path / "checks",
        "--explain",
        "product_id = 1",
        *column_args,
    )
    assert summary_df.select("num_rows", "top_feature").first() == (40, "discount")
    assert (
        run(
            spark,
            "sweep",
            events_dir,
            work_dir,
            model_dir,
            tmp_path / "sweep",
            *column_args,
        )
        .where("step = 0")
        .first()
        .recall
        == 1
    )
    assert (
        run(
            spark, "score", events_dir, model_dir, tmp_path / "scores", *column_args
        ).count()
        == 160
    )


def test_update(spark, odd, odd_dir, tmp_path):
    (tmp_path / "log").mkdir()
    pq.write_table(
        create_arrow_table(odd["shop_events"], EVENTS), tmp_path / "log/events.parquet"
    )
    dataset_df = run(
        spark,
        "update",
        table_path(odd_dir, "late_events"),
        tmp_path / "log",
        tmp_path / "dataset",
    )
    assert_same_rows(dataset_df, run_sql(odd_dir, labelling.UPSERT_DATASET_SQL))


def test_stream(spark, odd, odd_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        create_arrow_table(odd["shop_events"], EVENTS),
        tmp_path / "inbox/events.parquet",
    )
    sessions_df = run(spark, "stream", "sessions", tmp_path / "inbox", tmp_path / "job")
    assert_same_rows(sessions_df, run_sql(odd_dir, streams.STREAM_SESSION_TABLE_SQL))


def test_query(spark, odd_dir, tmp_path):
    auc_df = run(spark, "query", "evaluation.roc_auc", odd_dir, tmp_path / "areas")
    assert_same_rows(auc_df, run_sql(odd_dir, evaluation.ROC_AUC_SQL))


def test_rejects_unknown_hyperparameter(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["train", "log", "work", "--set", "depth=3"])
    assert "max_depth" in capsys.readouterr().err
