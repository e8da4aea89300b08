"""Label leakage analysis and backtesting, to estimate production performance from point-in-time data."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_sub, lit, struct, weekday
from pyspark.sql.types import DateType

from cartcast.functions.times import utc_date
from cartcast.models.learners import (
    DEFAULT_HYPERPARAMETERS,
    BoostedTrees,
    Learner,
    Hyperparameters,
    predict_proba,
    select_features,
    prepare_training_data,
    with_feature_vector,
)
from cartcast.operators.dataset import (
    features_at_cart_time,
    build_session_product_dataset,
)
from cartcast.operators.encoding import fit_vocabulary, label_encode
from cartcast.operators.evaluation import quality_report
from cartcast.operators.events import filter_intent_events
from cartcast.operators.splitting import TEST, TRAIN
from cartcast.plans.features import store_feature_matrix
from cartcast.runtime import run_concurrently, create_small_dataframe
from cartcast.schemas import DOUBLE, LABEL, LONG, PAIR_KEY, TEXT, TIME, schema
from cartcast.sources.scratch import Scratch

# Maps each whole-session feature to its point-in-time equivalent in features_at_cart_time.
_CART_TIME_FEATURE_MAP = {
    "num_views_session": "num_views_session",
    "num_views_product": "num_views_product",
    "duration": "elapsed_seconds",
}

_METRICS_SCHEMA = schema(tp=LONG, fp=LONG, fn=LONG, f1=DOUBLE, auc=DOUBLE)
_CART_COUNTS = (
    "num_carts",
    "purchased_carts",
    "changed_carts",
    "train_rows",
    "test_rows",
)
_WEEK_COUNTS = ("train_rows", "train_purchased", "test_rows", "test_purchased")
_LEAK_REPORT_SCHEMA = schema(
    *schema(feature_set=TEXT, **dict.fromkeys(_CART_COUNTS, LONG)), *_METRICS_SCHEMA
)
_BACKTEST_SCHEMA = schema(
    *schema(week_start=DateType(), **dict.fromkeys(_WEEK_COUNTS, LONG)),
    *_METRICS_SCHEMA,
)


def label_leak_report(
    events: DataFrame,
    params: Hyperparameters = DEFAULT_HYPERPARAMETERS,
    learner: Learner = BoostedTrees(),
) -> DataFrame:
    """Compare models trained on ``whole_session`` and ``at_cart`` features, using the same carts, labels and split.

    ``f1_gain`` and ``auc_gain`` are relative to ``at_cart`` and measure the leakage from post-cart events.
    """
    spark = events.sparkSession
    session_features = struct(*_CART_TIME_FEATURE_MAP)
    cart_features = struct(
        *(col(source).alias(name) for name, source in _CART_TIME_FEATURE_MAP.items())
    ).alias("known")
    with Scratch(spark, "leaks") as scratch:
        dataset = build_session_product_dataset(events).drop(LABEL)
        carts = (
            features_at_cart_time(events)
            .select(*PAIR_KEY, LABEL, cart_features)
            .join(dataset, list(PAIR_KEY))
        )
        matrix = store_feature_matrix(scratch.store(carts), scratch.new_path())
        feature_sets = {
            "whole_session": matrix,
            "at_cart": matrix.withColumns(
                {name: matrix.known[name] for name in _CART_TIME_FEATURE_MAP}
            ),
        }

        def evaluate_feature_set(name: str) -> dict:
            train, test = (
                feature_sets[name].where(col("split") == split)
                for split in (TRAIN, TEST)
            )
            metrics = _fit_and_test(
                train, test, select_features(dataset), params, learner, scratch
            )
            return {**metrics, "feature_set": name}

        conditions = [
            lit(True),
            matrix[LABEL] == 1,
            matrix.known != session_features,
            matrix.split == TRAIN,
            matrix.split == TEST,
        ]
        counts = dict(zip(_CART_COUNTS, matrix.agg(*map(count_if, conditions)).first()))
        results = run_concurrently(spark, evaluate_feature_set, feature_sets)
    gains = {
        f"{name}_gain": col(name) - lit(results[-1][name]).cast(DOUBLE)
        for name in ("f1", "auc")
    }
    return create_small_dataframe(
        spark, [result | counts for result in results], _LEAK_REPORT_SCHEMA
    ).withColumns(gains)


def weekly_backtest(
    events: DataFrame,
    params: Hyperparameters = DEFAULT_HYPERPARAMETERS,
    learner: Learner = BoostedTrees(),
) -> DataFrame:
    """Backtest each week starting Monday (UTC): fit the encoder and model on the start-of-week snapshot and evaluate
    on the session-product pairs added that week. Weeks with an empty training or test set are skipped.
    """
    spark = events.sparkSession
    event_date = utc_date("event_time")
    week_starts = (
        filter_intent_events(events)
        .select(date_sub(event_date, weekday(event_date)))
        .dropna()
        .distinct()
    )
    weeks = [
        (start, start + timedelta(weeks=1))
        for (start,) in sorted(week_starts.collect())[1:]
    ]
    with Scratch(spark, "backtest") as scratch:

        def build_snapshot(cutoff: date) -> DataFrame:
            prior_events = events.where(
                col("event_time") < lit(f"{cutoff} 00:00:00Z").cast(TIME)
            )
            return scratch.store(
                build_session_product_dataset(prior_events).dropna(subset=LABEL)
            )

        def evaluate_week(week: tuple[date, date]) -> dict | None:
            train = snapshots[week[0]]
            test = scratch.store(
                snapshots[week[1]].join(train, list(PAIR_KEY), "left_anti")
            )
            counts = [
                count
                for df in (train, test)
                for count in df.agg(F.count("*"), F.sum(LABEL)).first()
            ]
            if None in counts:
                return None
            vocabulary = scratch.store(fit_vocabulary(train))
            encoded = (label_encode(df, vocabulary) for df in (train, test))
            metrics = _fit_and_test(
                *encoded, select_features(train), params, learner, scratch
            )
            return {**metrics, "week_start": week[0], **dict(zip(_WEEK_COUNTS, counts))}

        cutoffs = sorted({cutoff for week in weeks for cutoff in week})
        snapshots = dict(zip(cutoffs, run_concurrently(spark, build_snapshot, cutoffs)))
        return create_small_dataframe(
            spark,
            filter(None, run_concurrently(spark, evaluate_week, weeks)),
            _BACKTEST_SCHEMA,
        )


def _fit_and_test(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    params: Hyperparameters,
    learner: Learner,
    scratch: Scratch,
) -> dict:
    model = learner.fit(
        prepare_training_data(train, PAIR_KEY, features=features), params
    )
    scored = predict_proba(model, with_feature_vector(test, features)).select(
        col(LABEL).alias("label"), "score"
    )
    return quality_report(scratch.store(scored)).first().asDict()
