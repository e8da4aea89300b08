"""Incremental updates to the stored event log and dataset.

Events are aggregated into facts at three grains: session, session-product pair, and user within a pair. Merging
the facts of two batches gives the facts of their union, so earlier events are never reprocessed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from cartcast.functions.metrics import flag
from cartcast.functions.times import session_duration
from cartcast.operators.dataset import with_pair_features
from cartcast.operators.events import (
    INTENT_TYPES,
    PURCHASE,
    SESSION_KEY,
    VIEW,
    drop_null_sessions,
    is_event_type,
)
from cartcast.operators.history import USER_KEY, USER_PRODUCT_SESSION_KEY, with_history
from cartcast.operators.skew import (
    resolve_hot_keys,
    repartition_with_slots,
    repartition_for_sort,
    bloom_prefilter,
    semi_join,
    salted_join,
)
from cartcast.runtime import materialize
from cartcast.schemas import DATASET, EVENTS, LONG, PAIR_KEY, TEXT, TIME, schema

_EVENT_DETAILS_SCHEMA = schema(
    *(
        EVENTS[name]
        for name in (
            "event_time",
            "event_id",
            "user_id",
            "category_code",
            "brand",
            "price",
        )
    )
)

FACT_KEY = ("user_session", "grain", "product_id", "user_id")
FACTS_SCHEMA = schema(
    user_session=TEXT,
    grain=TEXT,
    product_id=LONG,
    user_id=LONG,
    views=LONG,
    purchased=LONG,
    start_time=TIME,
    end_time=TIME,
    first=_EVENT_DETAILS_SCHEMA,
)
INTENTS_SCHEMA = schema(
    *(EVENTS[name] for name in (*USER_PRODUCT_SESSION_KEY, "event_time"))
)

_SESSION_FEATURES = ("num_views_session", "duration")
_HISTORY_FEATURES = ("num_prev_sessions", "num_prev_product_views")
_VALUE_COLUMNS = [name for name in DATASET.names if name not in PAIR_KEY]
_PAIR_COLUMNS = [
    name for name in _VALUE_COLUMNS if name not in _SESSION_FEATURES + _HISTORY_FEATURES
]

# A Bloom filter of this size handles about a million sessions or users and is cheap to broadcast.
_FILTER_SIZE_RATIO = 1 / 8

# Fetches the stored rows for the given sessions or users. May return a superset.
FetchFn = Callable[[DataFrame], DataFrame]


def get_new_events(event_log: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the batch's events that are not yet in the log, deduplicated by ``event_id``.

    The log is first filtered to the batch's IDs, so a small batch never shuffles the full log.
    """
    existing_ids = semi_join(
        event_log.select("event_id"), batch_df, "event_id"
    ).distinct()
    return batch_df.dropDuplicates(["event_id"]).join(
        existing_ids, "event_id", "left_anti"
    )


def event_facts(events: DataFrame) -> DataFrame:
    """Aggregate events into ``FACTS_SCHEMA`` rows, partitioned into slots by session.

    A group may have several partial aggregates. ``purchased`` is null for rows without a cart or purchase.
    The earliest intent event supplies ``first`` at pair grain and ``start_time`` at user grain. Only that
    aggregation needs a sort, so views, which are far more numerous, are counted separately.
    """
    events = drop_null_sessions(events)
    hot_keys = resolve_hot_keys(events, SESSION_KEY)
    is_intent = is_event_type(*INTENT_TYPES)
    grain = col("group.grain")
    event_time = col("event_time")
    purchased = F.max(when(is_intent, flag(is_event_type(PURCHASE)))).alias("purchased")

    def group_by_grains(df: DataFrame, *grain_keys: Column) -> GroupedData:
        exploded_df = (
            repartition_with_slots(df, hot_keys)
            .withColumn("group", explode_outer(array(*grain_keys)))
            .where(isnotnull("group"))
        )
        return exploded_df.groupBy(
            *SESSION_KEY, "group.grain", "group.product_id", "group.user_id", "slot"
        )

    projected_df = events.select(*PAIR_KEY, "event_type", "event_time")
    pair_grain_key = _group("pair", "product_id")
    count_facts = group_by_grains(
        projected_df, _group("session"), when(is_event_type(VIEW), pair_grain_key)
    ).agg(
        count_if(is_event_type(VIEW)).alias("views"),
        purchased,
        F.min(when(grain == "session", event_time)).alias("start_time"),
        F.max(when(grain == "session", event_time)).alias("end_time"),
    )
    intents = events.where(is_intent).select(
        *PAIR_KEY, "event_type", *_EVENT_DETAILS_SCHEMA.names
    )
    intent_facts = group_by_grains(
        intents, pair_grain_key, _group("user", "product_id", "user_id")
    ).agg(
        lit(0).cast(LONG).alias("views"),
        purchased,
        F.min(when(grain == "user", event_time)).alias("start_time"),
        F.min(when(grain == "pair", struct(*_EVENT_DETAILS_SCHEMA.names))).alias(
            "first"
        ),
    )
    return count_facts.unionByName(intent_facts, allowMissingColumns=True).select(
        *FACTS_SCHEMA.names
    )


def total_facts(facts: DataFrame) -> DataFrame:
    """Merge partial aggregates from multiple batches into one row per fact key."""
    return facts.groupBy(*FACT_KEY).agg(*_fact_merge_aggs())


def merge_facts(stored_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Return merged totals for groups that appear in ``new_facts`` and have ever had a cart or purchase.

    Only these groups can change the dataset. Prefiltering on the more selective condition keeps most other rows
    out of the shuffle. A group's few partial aggregates come from different files, so they are sorted and merged
    only after the shuffle. User-grain totals cover only new events, because earlier ones are already in the
    stored intents (``INTENTS_SCHEMA``).
    """
    stored_facts = stored_facts.where(col("grain") != "user")
    combined_df = stored_facts.withColumn("is_added", lit(False)).unionByName(
        new_facts.withColumn("is_added", lit(True))
    )
    is_added = col("is_added")
    has_intent = isnotnull("purchased")
    num_added, num_intents = combined_df.agg(
        count_if(is_added), count_if(has_intent)
    ).first()
    candidates = bloom_prefilter(
        combined_df,
        combined_df.where(is_added if num_added < num_intents else has_intent),
        PAIR_KEY,
    )
    repartitioned_df = repartition_for_sort(
        candidates, FACT_KEY, min(num_added, num_intents)
    )
    totals = repartitioned_df.groupBy(*FACT_KEY).agg(
        *_fact_merge_aggs(), F.max(is_added).alias("is_added")
    )
    return totals.where(is_added & has_intent).select(*FACTS_SCHEMA.names)


def first_intent_times(facts: DataFrame) -> DataFrame:
    """Extract one ``INTENTS_SCHEMA`` row per user, product and session from merged facts."""
    user_facts = facts.where((col("grain") == "user") & isnotnull("user_id"))
    return user_facts.select(
        *USER_PRODUCT_SESSION_KEY, col("start_time").alias("event_time")
    )


def earliest_intents(intents: DataFrame) -> DataFrame:
    """Deduplicate ``INTENTS_SCHEMA`` rows across batches, keeping the earliest per user, product and session."""
    return intents.groupBy(*USER_PRODUCT_SESSION_KEY).agg(
        F.min("event_time").alias("event_time")
    )


def dataset_changes(
    changed: DataFrame, stored_rows: FetchFn, stored_intents: FetchFn
) -> DataFrame:
    """Return the rows to upsert into the stored dataset, with ``row_state`` set to ``inserted`` or ``updated``.

    ``changed`` is the result of :func:`merge_facts`. A new cart or purchase may also change the history features of
    that user's other sessions; other users' histories are unaffected. ``stored_rows`` returns every ``_version`` of
    a row. Most rows of unaffected sessions and users are filtered out before any shuffle, and the rest are dropped
    as unchanged.
    """
    session_features = struct(
        col("views").alias("num_views_session"), session_duration().alias("duration")
    )
    sessions = changed.where(col("grain") == "session").select(
        *SESSION_KEY, session_features.alias("session")
    )
    pairs = changed.where((col("grain") == "pair") & isnotnull("first"))
    pairs = with_pair_features(
        pairs.select(
            *PAIR_KEY, col("views").alias("num_views_product"), "purchased", "first.*"
        )
    )

    new_intents = first_intent_times(changed)
    existing_intents = bloom_prefilter(
        stored_intents(new_intents), new_intents, USER_KEY, _FILTER_SIZE_RATIO
    )
    intents = materialize(earliest_intents(existing_intents.unionByName(new_intents)))
    affected_sessions = sessions.select(*SESSION_KEY).union(
        intents.select(*SESSION_KEY)
    )
    stored_df = stored_rows(affected_sessions)
    latest_df = _resolve_latest_rows(
        bloom_prefilter(stored_df, affected_sessions, SESSION_KEY, _FILTER_SIZE_RATIO),
        pairs,
        with_history(intents),
    )

    hot_keys = resolve_hot_keys(
        stored_df.select(*SESSION_KEY).union(pairs.select(*SESSION_KEY)), SESSION_KEY
    )
    return (
        salted_join(latest_df, sessions, SESSION_KEY, hot=hot_keys)
        .withColumn("session", coalesce("session", "old_session"))
        .where(col("differs") | ~col("session").eqNullSafe(col("old_session")))
        .select(*PAIR_KEY, "pair.*", "session.*", "history.*", "is_new")
        .select(
            *DATASET.names,
            when(col("is_new"), "inserted").otherwise("updated").alias("row_state"),
        )
    )


def _resolve_latest_rows(
    stored_df: DataFrame, pairs: DataFrame, histories: DataFrame
) -> DataFrame:
    """Resolve each row's ``pair`` and ``history``, preferring new values over stored ones.

    ``differs`` flags a change in either struct, and ``old_session`` holds the stored session features.
    A pair has few versions, so map-side aggregation is skipped. The aggregation and join share one shuffle and sort
    because both are keyed on the pair's hash. An equality condition on ``owner`` would trigger another shuffle,
    so the join uses ``>=`` and ``<=`` instead.
    """
    pair_hash = xxhash64(*PAIR_KEY).alias("hash")
    old_df = stored_df.select(
        pair_hash, *PAIR_KEY, "_version", struct(*_VALUE_COLUMNS).alias("old")
    )
    new_df = pairs.select(pair_hash, *PAIR_KEY, struct(*_PAIR_COLUMNS).alias("new"))
    latest_df = (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .repartition("hash")
        .groupBy("hash", *PAIR_KEY)
        .agg(max_by("old", "_version").alias("old"), F.max("new").alias("new"))
        .withColumn("pair", coalesce("new", _old_values_struct(_PAIR_COLUMNS)))
    )
    history_lookup = histories.select(
        pair_hash.alias("owner_hash"),
        struct(*USER_KEY, *PAIR_KEY).alias("owner"),
        struct(*_HISTORY_FEATURES).alias("history"),
    )
    user_pair_key = struct("pair.user_id", *PAIR_KEY)
    join_condition = (
        (col("owner_hash") == col("hash"))
        & (col("owner") >= user_pair_key)
        & (col("owner") <= user_pair_key)
    )
    history_counts = coalesce(
        "history",
        when(
            col("pair.user_id") == col("old.user_id"),
            _old_values_struct(_HISTORY_FEATURES),
        ),
    )
    history = struct(*(history_counts[name].alias(name) for name in _HISTORY_FEATURES))
    is_unchanged = col("pair").eqNullSafe(
        _old_values_struct(_PAIR_COLUMNS)
    ) & history.eqNullSafe(_old_values_struct(_HISTORY_FEATURES))
    return latest_df.join(history_lookup, join_condition, "left").select(
        *PAIR_KEY,
        "pair",
        history.alias("history"),
        _old_values_struct(_SESSION_FEATURES).alias("old_session"),
        isnull("old").alias("is_new"),
        (~is_unchanged).alias("differs"),
    )


def _old_values_struct(columns: Sequence[str]) -> Column:
    return struct(*(f"old.{name}" for name in columns))


def _fact_merge_aggs() -> list[Column]:
    agg_fns = {
        "views": F.sum,
        "purchased": F.max,
        "start_time": F.min,
        "end_time": F.max,
        "first": F.min,
    }
    return [agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]


def _group(grain: str, *keys: str) -> Column:
    """Build the grouping key struct for a grain, with null for IDs that are not part of it."""
    id_columns = [
        col(name) if name in keys else lit(None).cast(LONG).alias(name)
        for name in ("product_id", "user_id")
    ]
    return struct(lit(grain).alias("grain"), *id_columns)
