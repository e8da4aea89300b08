"""Data profiling reports on the event log and dataset, for review before model training."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    try_divide,
)

from cartcast.functions.text import coalesce_unknown, split_category
from cartcast.functions.times import (
    DAY_SECONDS,
    truncate_to_hour,
    elapsed_seconds,
    extract_time_parts,
    utc_date,
)
from cartcast.operators.encoding import unpivot_text_columns
from cartcast.operators.events import (
    CART,
    FUNNEL_TYPES,
    PURCHASE,
    VIEW,
    drop_null_sessions,
    is_event_type,
    event_time_if_type,
)
from cartcast.operators.sessions import event_type_share
from cartcast.operators.skew import all_not_null
from cartcast.schemas import CATEGORICAL, LABEL, PAIR_KEY

RATE_FEATURES = (*CATEGORICAL, "hour", "weekday", "num_views_product")


def event_log_checks(events: DataFrame) -> DataFrame:
    """Count null keys, duplicates, anomalous sessions and session-product pairs with label leakage."""
    row_checks = events.agg(
        count("*").alias("rows"),
        count_if(isnull("user_session")).alias("null_session"),
        count_if(isnull("user_id")).alias("null_user"),
        count_if(isnull("product_id")).alias("null_product"),
        count_if(isnull("event_type")).alias("null_type"),
        count_if(~is_event_type(*FUNNEL_TYPES)).alias("other_type"),
    )
    # Run the distinct count separately so it shuffles only IDs, rather than IDs with six counters each.
    duplicate_check = events.agg(
        (count("*") - count_distinct("event_id")).alias("repeats")
    )
    session_checks = (
        drop_null_sessions(events)
        .groupBy("user_session")
        .agg(
            (F.min("user_id") < F.max("user_id")).alias("shared"),
            (
                elapsed_seconds(F.min("event_time"), F.max("event_time")) >= DAY_SECONDS
            ).alias("day_long"),
        )
        .agg(
            count_if("shared").alias("shared_sessions"),
            count_if("day_long").alias("day_long_sessions"),
        )
    )
    leakage_checks = (
        _funnel_events(events)
        .groupBy(*PAIR_KEY)
        .agg(
            (_has_event_type(PURCHASE) & ~_has_event_type(CART)).alias("no_cart"),
            (
                F.max(event_time_if_type(VIEW)) > F.min(event_time_if_type(PURCHASE))
            ).alias("late_view"),
        )
        .agg(
            count_if("no_cart").alias("purchase_without_cart"),
            count_if("late_view").alias("view_after_purchase"),
        )
    )
    check_results = [
        check_df.unpivot([], None, "check_name", "num_found")
        for check_df in (row_checks, duplicate_check, session_checks, leakage_checks)
    ]
    return reduce(DataFrame.unionByName, check_results)


def event_share_by_day_hour(events: DataFrame) -> DataFrame:
    """Count events per UTC date, hour and type, with each type's share of the hourly total."""
    hourly_shares = event_type_share(
        events.withColumn("hour", truncate_to_hour("event_time")), ["hour"]
    )
    time_parts = extract_time_parts("hour")
    return hourly_shares.select(
        utc_date("hour").alias("event_date"),
        time_parts["hour"].alias("event_hour"),
        "event_type",
        time_parts["weekday"].alias("weekday"),
        "num_events",
        "share",
    )


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Count events, views, carts and purchases per UTC hour and top-level category. Supports streaming input."""
    return events.groupBy(
        truncate_to_hour("event_time").alias("window_start"),
        coalesce_unknown(split_category()["category"]).alias("category"),
    ).agg(
        count("*").alias("num_events"),
        *(
            count_if(is_event_type(event_type)).alias(f"num_{event_type}s")
            for event_type in FUNNEL_TYPES
        ),
    )


def conversion_by_category(events: DataFrame) -> DataFrame:
    """Count the distinct session-product pairs viewed, carted and purchased per sub-category."""
    category_levels = [
        coalesce_unknown(level).alias(name) for name, level in split_category().items()
    ]
    return (
        _funnel_events(events)
        .groupBy(*category_levels, *PAIR_KEY)
        .agg(
            *(
                _has_event_type(event_type).alias(event_type)
                for event_type in FUNNEL_TYPES
            )
        )
        .groupBy("category", "sub_category")
        .agg(
            count_if(VIEW).alias("viewed"),
            count_if(CART).alias("carted"),
            count_if(PURCHASE).alias("bought"),
            count_if(col(CART) & col(PURCHASE)).alias("carted_and_bought"),
        )
        .withColumn("cart_conversion", try_divide("carted_and_bought", "carted"))
    )


def purchase_rate_by_feature(
    dataset: DataFrame, features: Sequence[str] = RATE_FEATURES
) -> DataFrame:
    """Compute the purchase rate for each value of the given features in a single pass."""
    return (
        unpivot_text_columns(dataset, features, keep=[LABEL])
        .groupBy("feature", col("text_value").alias("feature_value"))
        .agg(
            count("*").alias("num_rows"),
            count_if(col(LABEL) == 1).alias("num_purchased"),
        )
        .withColumn("purchase_rate", col("num_purchased") / col("num_rows"))
    )


def _funnel_events(events: DataFrame) -> DataFrame:
    return events.where(all_not_null(PAIR_KEY) & is_event_type(*FUNNEL_TYPES))


def _has_event_type(event_type: str) -> Column:
    return bool_or(is_event_type(event_type))
