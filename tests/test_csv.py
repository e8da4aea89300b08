"""Tests for event CSV ingestion and dataset CSV I/O. All lines are synthetic, and many are deliberately malformed."""

import math
from datetime import UTC, datetime
from itertools import cycle, product

import pytest

from cartcast.schemas import DOUBLE, EVENT_LINES, EVENTS, TEXT, schema
from cartcast.sources import event_csv
from cartcast.sources.dataset_csv import read_dataset_csv, write_dataset_csv
from tests.support import assert_same_rows, configured, create_dataframe, collect_rows

HEADER = ",".join(EVENTS.names)
VALID_EVENT = dict(
    zip(EVENTS.names, "1,2024-04-02 09:30:00 UTC,view,2,3,a.b,acme,4.5,6,s".split(","))
)


def line(**overrides: str) -> str:
    return ",".join({**VALID_EVENT, **overrides}.values())


EXPECTED_REJECTION_REASONS = {
    line(): None,
    line(product_id="", price='""', user_session=""): None,
    line(event_id="-9223372036854775808", user_id="0" * 30 + "7", price="-3"): None,
    line(brand='"' + 'a"",' * 20_000 + '"'): None,
    " ": "fields",
    line() + ",": "fields",
    line(brand='"a"') + ",x": "fields",
    line().rpartition(",")[0]: "fields",
    line(user_session='"open'): "fields",
    line(user_session='"open""'): "fields",
    line(event_id="", price="free"): "missing",
    line(event_time='""'): "missing",
    HEADER: "time",
    line(event_time="2024-02-30 09:30:00 UTC", price="free"): "time",
    line(event_time="2024-04-02 24:00:00 UTC"): "time",
    line(event_time="2024-04-02 09:30:60 UTC"): "time",
    line(event_time="2024-04-02 09:30:00"): "time",
    line(event_time="2024-04-02 09:30:00+02:60"): "time",
    line(event_time="2024-04-02T09:30:00 UTC"): "time",
    line(event_id="9223372036854775808"): "number",
    line(product_id=" 2"): "number",
    line(user_id="+6"): "number",
    line(category_id="٣"): "number",
    line(price="1e3"): "number",
    line(price="4."): "number",
    line(price='"12,50"'): "number",
    line(price="NaN"): "number",
}


def validate_csv_lines(spark, lines, **options):
    lines_df = create_dataframe(spark, [(text,) for text in lines], "line_text string")
    return event_csv.validate_lines(lines_df, event_csv.CsvOptions(**options))


def test_reports_first_matching_rejection_reason(spark):
    assert (
        dict(
            collect_rows(
                validate_csv_lines(spark, ["", *EXPECTED_REJECTION_REASONS]).select(
                    "line_text", "reason"
                )
            )
        )
        == EXPECTED_REJECTION_REASONS
    )


def test_strings_are_unquoted_and_otherwise_unchanged(spark):
    expected_brands = {
        '"a ""b"", c"': 'a "b", c',
        " NA ": " NA ",
        "null": "null",
        '"x\\"': "x\\",
        '""': None,
        '""""': '"',
    }
    events_df = validate_csv_lines(
        spark, [line(brand=raw_brand) for raw_brand in expected_brands]
    )
    assert [row.brand for row in events_df.collect()] == list(expected_brands.values())


def test_parses_custom_null_values(spark):
    events_df = validate_csv_lines(
        spark, [line(brand="NA", price='"NA"')], null_values=["NA"]
    )
    assert collect_rows(events_df.select("brand", "price", "reason")) == [
        (None, None, None)
    ]


def test_timezone_offsets_resolve_to_same_instant(spark):
    timestamps = [
        "2024-04-02 09:30:00 UTC",
        "2024-04-02 15:00:00+05:30",
        "2024-04-01 23:30:00-10:00",
    ]
    events_df = validate_csv_lines(
        spark, [line(event_time=timestamp) for timestamp in timestamps]
    )
    assert set(collect_rows(events_df.select("event_time"))) == {
        (datetime(2024, 4, 2, 9, 30, tzinfo=UTC),)
    }


def test_ingest_skips_one_header_per_file_and_quarantines_invalid_lines(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/unix.csv").write_text(
        "\n".join([HEADER, line(), "", HEADER, "cut", "cut", line()])
    )
    (tmp_path / "in/windows.csv").write_text(
        f"\ufeff{HEADER}\r\n{line(event_id='2')}\r\n\r\n", encoding="utf-8"
    )
    events_df = event_csv.ingest_event_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_same_rows(
        events_df.select("event_id", "user_session"), [(1, "s"), (1, "s"), (2, "s")]
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert_same_rows(
        quarantine_df.drop("file_name"),
        [("time", HEADER), ("fields", "cut"), ("fields", "cut")],
    )


def test_ingest_quarantines_repeated_quoted_header(spark, tmp_path):
    quoted_header = ",".join(f'"{name}"' for name in EVENTS.names)
    (tmp_path / "log.csv").write_text("\n".join([HEADER, quoted_header, line()]))
    assert (
        event_csv.ingest_event_csv(
            spark, f"{tmp_path}/log.csv", f"{tmp_path}/out"
        ).count()
        == 1
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine").drop("file_name"),
        [("time", quoted_header)],
    )


def test_applies_per_file_header_to_all_input_splits(spark, tmp_path):
    partial_event = {
        "": "0",
        "Sales Channel": '"a,b"',
        **{name: VALID_EVENT[name] for name in event_csv.REQUIRED_COLUMNS},
    }
    for name, fields in {
        "usual": VALID_EVENT,
        "reversed": dict(reversed(VALID_EVENT.items())),
        "reduced": partial_event,
    }.items():
        (tmp_path / f"{name}.csv").write_text(
            "\n".join([",".join(fields), *[",".join(fields.values()), HEADER] * 30])
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        events_df = event_csv.read_events_csv(spark, str(tmp_path))
        actual = collect_rows(
            events_df.select(
                "event_id", "product_id", "user_id", "price", "sales_channel"
            )
        )
    assert events_df.columns == [*EVENTS.names, "column_1", "sales_channel"]
    assert_same_rows(
        actual, [(1, 2, 6, 4.5, None)] * 60 + [(None, 2, 6, None, "a,b")] * 30
    )


@pytest.mark.parametrize(
    ("header", "fault"),
    [
        (HEADER.replace("event_time", "when"), "lacks event_time."),
        (line(), "lacks"),
        (f"{HEADER},Brand", "twice"),
    ],
)
def test_invalid_header_raises_error_with_file_name(spark, tmp_path, header, fault):
    (tmp_path / "faulty.csv").write_text("\n".join([header, HEADER, line()]))
    with pytest.raises(ValueError, match=f"faulty.csv.*{fault}"):
        event_csv.read_events_csv(spark, str(tmp_path))


def test_lenient_timestamp_parsing_is_opt_in(spark):
    timestamps = [
        "2024-04-02 09:30:00.25",
        "2024-04-02T11:30:00.250+02:00",
        "2024-04-02T09:30:00.250000Z",
        "2024-04-02",
    ]
    lines = [line(event_time=timestamp) for timestamp in timestamps]
    expected_time = datetime(2024, 4, 2, 9, 30, 0, 250_000, UTC)
    assert collect_rows(
        validate_csv_lines(spark, lines, loose_times=True).select("event_time")
    ) == [(expected_time,)] * 3 + [(None,)]
    assert (
        collect_rows(validate_csv_lines(spark, lines).select("reason"))
        == [("time",)] * 4
    )


def test_splitting_exports_into_part_files_preserves_all_lines(spark, odd, tmp_path):
    lines_df = create_dataframe(spark, odd["event_lines"], EVENT_LINES)
    event_csv.restore_csv_files(lines_df, f"{tmp_path}/in", lines_per_file=20)
    files = [path.read_text().splitlines() for path in tmp_path.glob("in/*/part-*")]
    assert len(files) > 10 and all(
        lines[0] == HEADER and len(lines) <= 21 for lines in files
    )

    events_df = event_csv.ingest_event_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    rejected_df = event_csv.rejected_event_lines(lines_df).select("reason", "line_text")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine").drop("file_name"), rejected_df
    )
    skipped_df = lines_df.where("line_no = 1 OR line_text = ''")
    assert (
        events_df.count() + rejected_df.count() + skipped_df.count() == lines_df.count()
    )


def test_ingest_fails_if_output_exists(spark, tmp_path):
    (tmp_path / "log.csv").write_text(f"{HEADER}\n{line()}\n")
    event_csv.ingest_event_csv(spark, f"{tmp_path}/log.csv", f"{tmp_path}/out")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        event_csv.ingest_event_csv(spark, f"{tmp_path}/log.csv", f"{tmp_path}/out")


def test_dataset_csv_round_trip(spark, tmp_path):
    edge_case_chars = ' \t\r\n,"\\#a\0\ufeff🛒'
    texts = [
        None,
        "NA",
        "null",
        *(
            "".join(chars)
            for length in range(5)
            for chars in product(edge_case_chars, repeat=length)
        ),
    ]
    prices = cycle([None, math.nan, math.inf, -math.inf, -0.0, 5e-324, 2e23, 0.1 + 0.2])
    rows = [(text, price, text) for text, price in zip(texts, prices)]
    dataset_schema = schema(first=TEXT, price=DOUBLE, last=TEXT)
    write_dataset_csv(
        create_dataframe(spark, rows, dataset_schema), f"{tmp_path}/dataset"
    )
    assert_same_rows(
        read_dataset_csv(spark, f"{tmp_path}/dataset", dataset_schema),
        rows,
        tolerance=0,
    )
