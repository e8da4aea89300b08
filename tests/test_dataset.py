"""Tests for the dataset and session reports against hand-computed results on a small event log."""

import pytest
from pyspark.sql.functions import col

from cartcast.functions.times import session_duration
from cartcast.operators import sessions
from cartcast.operators.dataset import (
    features_at_cart_time,
    build_session_product_dataset,
)
from cartcast.operators.encoding import fit_vocabulary
from cartcast.sources.event_csv import read_events_csv
from tests.support import assert_same_rows, collect_rows

# Synthetic events. s1 has a repeated cart event and a view after purchase, s2 has only views, s3 lasts a day and 30
# seconds, s4 lasts exactly an hour and has a purchase but no cart event, and two users share s5 at the same timestamp.
LOG = """\
event_id,event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session
1,2024-01-01 10:00:00 UTC,view,10,1,electronics.audio.headphone,acme,50.0,1,s1
2,2024-01-01 10:01:00 UTC,view,20,2,,,5.0,1,s1
3,2024-01-01 10:02:00 UTC,cart,10,1,electronics.audio.headphone,acme,50.0,1,s1
4,2024-01-01 10:03:00 UTC,cart,10,1,electronics.audio.headphone,acme,49.0,1,s1
5,2024-01-01 10:05:00 UTC,purchase,10,1,electronics.audio.headphone,acme,48.0,1,s1
6,2024-01-01 10:06:00 UTC,view,10,1,electronics.audio.headphone,acme,50.0,1,s1
7,2024-01-02 09:00:00 UTC,view,10,1,electronics.audio.headphone,acme,50.0,1,s2
8,2024-01-03 08:00:00 UTC,cart,10,1,electronics.audio.headphone,acme,50.0,1,s3
9,2024-01-04 08:00:30 UTC,cart,20,2,,,5.0,1,s3
10,2024-01-07 22:00:00 UTC,view,30,3,toys,Zed,9.0,2,s4
11,2024-01-07 23:00:00 UTC,purchase,30,3,toys,Zed,9.0,2,s4
12,2024-01-07 23:30:00 UTC,purchase,30,3,toys,Zed,9.0,2,
13,2024-01-08 12:00:00 UTC,cart,30,3,toys,Zed,9.0,2,s5
14,2024-01-08 12:00:00 UTC,purchase,30,3,toys,Zed,8.0,3,s5
15,2024-01-09 07:15:00 UTC,cart,30,3,toys,Zed,9.0,3,s6
"""

EXPECTED_DATASET_ROWS = [
    ("s1", 10, 1, 1, "acme", 50.0, 3, 2, "electronics", "audio", 10, 2, 0, 360, 0, 0),
    ("s3", 10, 1, 0, "acme", 50.0, 0, 0, "electronics", "audio", 8, 0, 2, 30, 1, 1),
    ("s3", 20, 1, 0, None, 5.0, 0, 0, None, None, 8, 0, 3, 30, 1, 0),
    ("s4", 30, 2, 1, "Zed", 9.0, 1, 1, "toys", None, 23, 0, 6, 3600, 0, 0),
    ("s5", 30, 2, 1, "Zed", 9.0, 0, 0, "toys", None, 12, 0, 0, 0, 1, 1),
    ("s6", 30, 3, 0, "Zed", 9.0, 0, 0, "toys", None, 7, 15, 1, 0, 1, 1),
]


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    log_dir = tmp_path_factory.mktemp("log")
    (log_dir / "log.csv").write_text(LOG)
    return read_events_csv(spark, str(log_dir)).checkpoint()


def test_dataset_matches_expected_rows(log):
    assert_same_rows(build_session_product_dataset(log), EXPECTED_DATASET_ROWS)


def test_extra_columns_come_from_first_cart_or_purchase_event(log):
    dataset_df = build_session_product_dataset(
        log.withColumn("discount", col("event_id") * 10)
    )
    assert sorted(row.discount for row in dataset_df.collect()) == [
        30,
        80,
        90,
        110,
        130,
        150,
    ]


def test_builds_dataset_without_event_ids(log):
    assert_same_rows(
        build_session_product_dataset(log.drop("event_id")), EXPECTED_DATASET_ROWS
    )


def test_features_at_cart_time_exclude_future_events(log):
    assert_same_rows(
        features_at_cart_time(log).drop("cart_time"),
        [
            ("s1", 10, 2, 1, 120, 1),
            ("s3", 10, 0, 0, 0, 0),
            ("s3", 20, 0, 0, 86_430, 0),
            ("s5", 30, 0, 0, 0, 1),
            ("s6", 30, 0, 0, 0, 0),
        ],
    )


@pytest.mark.parametrize(
    ("comparison", "expected"), [("<", "s1 s5"), ("<=", "s1 s4 s5"), (">", "s3")]
)
def test_span_filter_at_one_hour_boundary(log, comparison, expected):
    filtered_df = sessions.filter_by_span(
        sessions.multi_event_sessions(sessions.session_table(log)), comparison
    )
    assert sorted(row.user_session for row in filtered_df.collect()) == expected.split()


def test_span_report_includes_whole_days(log):
    assert collect_rows(sessions.session_span_report(sessions.session_table(log))) == [
        (6, 4, 22_597.5, 2, 3, 1)
    ]


def test_duration_includes_whole_days_when_wrapping_is_disabled(log):
    bounds_df = sessions.session_bounds(log).where("user_session = 's3'")
    assert collect_rows(
        bounds_df.select(session_duration(), session_duration(wrap_days=False))
    ) == [(30, 86_430)]


def test_equal_spans_share_one_bin(log):
    single_session_df = sessions.session_table(log.where("user_session = 's1'"))
    assert collect_rows(sessions.session_span_histogram(single_session_df)) == [
        (0, 6.0, 6.0, 1)
    ]


def test_event_type_shares_are_sorted_descending(log):
    assert collect_rows(sessions.long_session_event_mix(log)) == [("cart", 2, 1.0)]
    assert [row.event_type for row in sessions.event_type_share(log).collect()] == [
        "cart",
        "view",
        "purchase",
    ]


def test_vocabulary_codes_follow_code_point_order(log):
    vocabulary_df = fit_vocabulary(log, ["brand"]).orderBy("code")
    assert [row.text_value for row in vocabulary_df.collect()] == [
        "Zed",
        "acme",
        "unknown",
    ]
