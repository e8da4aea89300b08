"""Test the label leakage report and weekly backtest against SQL on the same event log, using small tree ensembles."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, expr

from cartcast.plans import studies
from cartcast.queries.features import LABELLED_CARTS_SQL
from cartcast.queries.labelling import FEATURES_AT_CART_TIME_SQL
from cartcast.sources.tables import read_table
from tests.support import run_sql, collect_rows

FAST_TRAINING_PARAMS = {"num_iterations": 3}


def query_snapshot(data_dir: str, cutoff: date) -> dict[tuple, int]:
    events_sql = f"SELECT * FROM main.shop_events WHERE event_time < '{cutoff}'"
    sql = f"WITH shop_events AS ({events_sql}) SELECT user_session, product_id, purchased FROM ({LABELLED_CARTS_SQL})"
    return {row[:2]: row[2] for row in collect_rows(run_sql(data_dir, sql))}


def test_both_feature_sets_share_carts_labels_and_split(spark, shop_dir):
    leaky, at_cart = studies.label_leak_report(
        read_table(spark, shop_dir, "shop_events"), FAST_TRAINING_PARAMS
    ).collect()
    sql = f"""
    SELECT count(*), sum(c.purchased), count_if((c.num_views_session, c.num_views_product, elapsed_seconds)
                                                <> (d.num_views_session, d.num_views_product, duration))
    FROM ({FEATURES_AT_CART_TIME_SQL}) c JOIN ({LABELLED_CARTS_SQL}) d USING (user_session, product_id)"""
    assert [leaky[1:4]] == [at_cart[1:4]] == collect_rows(run_sql(shop_dir, sql))
    assert (leaky.test_rows, leaky.tp + leaky.fn) == (
        -(-at_cart.num_carts // 4),
        at_cart.tp + at_cart.fn,
    )
    assert (at_cart.feature_set, at_cart.f1_gain, at_cart.auc_gain) == ("at_cart", 0, 0)
    assert (
        leaky.auc_gain == pytest.approx(leaky.auc - at_cart.auc) != 0
        and min(leaky.auc, at_cart.auc) > 0.6
    )


def test_weekly_backtest_trains_on_prior_events_and_ignores_later_weeks(
    spark, shop_dir
):
    events_df = read_table(spark, shop_dir, "shop_events")
    cutoff = expr("TIMESTAMP '2024-03-11 00:00:00Z'")
    weeks = studies.weekly_backtest(
        events_df.where(col("event_time") < cutoff), FAST_TRAINING_PARAMS
    ).collect()
    assert [week.week_start for week in weeks] == [date(2024, 2, 26), date(2024, 3, 4)]
    for week in weeks:
        train_labels, week_end_labels = (
            query_snapshot(shop_dir, week.week_start + timedelta(days))
            for days in (0, 7)
        )
        test_labels = [
            label
            for cart_key, label in week_end_labels.items()
            if cart_key not in train_labels
        ]
        assert week[1:5] == (
            len(train_labels),
            sum(train_labels.values()),
            len(test_labels),
            sum(test_labels),
        )
        assert week.tp + week.fn == week.test_purchased
    truncated_df = events_df.where(col("event_time") < cutoff - expr("INTERVAL 7 DAYS"))
    assert (
        studies.weekly_backtest(truncated_df, FAST_TRAINING_PARAMS).collect()
        == weeks[:1]
    )


def test_studies_handle_empty_event_log(spark, empty_dir):
    events_df = read_table(spark, empty_dir, "shop_events")
    assert studies.weekly_backtest(events_df, FAST_TRAINING_PARAMS).collect() == []
    assert {
        row[1:]
        for row in studies.label_leak_report(events_df, FAST_TRAINING_PARAMS).collect()
    } == {(*[0] * 9, None, 0, None)}
