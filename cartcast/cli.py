"""Command-line interface for the end-to-end jobs: ``python -m cartcast <command> ...``."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from cartcast.models.learners import EARLY_STOPPING, HASHED_DRAWS, BoostedTrees
from cartcast.models.search import SEARCH_SPACE, Choice, Search
from cartcast.operators.sessions import long_session_event_mix
from cartcast.operators.splitting import TEST, TRAIN
from cartcast.plans import (
    diagnostics,
    features,
    scoring,
    studies,
    training,
    tuning,
    updates,
)
from cartcast.runtime import build_session
from cartcast.schemas import (
    DOUBLE,
    EVENTS,
    FEATURE_ROWS,
    PAIR_KEY,
    SCORE_LOG,
    SEARCH_TRIALS,
    schema,
)
from cartcast.sources.event_csv import CsvOptions, ingest_event_csv, read_lines
from cartcast.sources.saved_models import load_encoder, load_model, save_encoder
from cartcast.sources.tables import read_parquet, store
from cartcast.streaming.carts import CartLabels, LiveDataset
from cartcast.streaming.events import HourlyEventCounts, IngestEvents
from cartcast.streaming.scores import Calibration, ScoreRows
from cartcast.streaming.sessions import LongSessionMix, SessionTable

Args = argparse.Namespace

_PARQUET_STREAMING_QUERIES = {
    "sessions": (SessionTable, EVENTS),
    "long-session-mix": (LongSessionMix, EVENTS),
    "hourly-counts": (HourlyEventCounts, EVENTS),
    "cart-labels": (CartLabels, EVENTS),
    "dataset": (LiveDataset, EVENTS),
    "calibration": (Calibration, SCORE_LOG),
}


def ingest(spark: SparkSession, args: Args) -> DataFrame:
    """Load CSV exports into the event table OUTPUT/lines/outcome=valid, and bad lines into OUTPUT/quarantine."""
    return ingest_event_csv(spark, args.exports, args.output, _build_csv_options(args))


def dataset(spark: SparkSession, args: Args) -> DataFrame:
    """Ingest CSV exports and write the labelled dataset as CSV to OUTPUT/dataset."""
    return features.csv_to_dataset(
        spark, args.exports, args.output, _build_csv_options(args)
    )


def explore(spark: SparkSession, args: Args) -> DataFrame:
    """Report the event type distribution for sessions longer than an hour."""
    return long_session_event_mix(read_parquet(spark, EVENTS, args.log))


def prepare(spark: SparkSession, args: Args) -> DataFrame:
    """Build the dataset and the training and test sets under WORK, reusing completed stages."""
    return features.build_features(spark, _source(args), args.work, args.columns)


def train(spark: SparkSession, args: Args) -> DataFrame:
    """Build the features, cross-validate the classifier and report its holdout metrics."""
    return training.model_report(
        spark, _source(args), args.work, dict(args.set), layout=args.columns
    )


def tune(spark: SparkSession, args: Args) -> DataFrame:
    """Build the features, tune hyperparameters and save the refitted model with its encoder."""
    learner = EARLY_STOPPING if args.early_stopping else HASHED_DRAWS
    search_space = {
        **SEARCH_SPACE,
        **{name: Choice((value,)) for name, value in args.set},
    }
    search = Search(search_space, args.trials, args.opening_trials, learner=learner)
    feature_stage = features.ensure_feature_stage(
        spark, _source(args), args.work, args.columns
    )
    save_encoder(load_encoder(spark, feature_stage), args.model)
    return tuning.tune_refit_save(prepare(spark, args), PAIR_KEY, args.model, search)


def resume(spark: SparkSession, args: Args) -> DataFrame:
    """Resume interrupted searches: run the fits in TRIED that are missing or failed in FOLDS, and log them there."""
    train_df = prepare(spark, args).where(col("split") == TRAIN)
    return tuning.resume_searches(
        read_parquet(spark, SEARCH_TRIALS, args.tried), args.folds, train_df, PAIR_KEY
    )


def leakage(spark: SparkSession, args: Args) -> DataFrame:
    """Measure label leakage: how much of the classifier's performance comes from events after the cart event."""
    return studies.label_leak_report(
        read_parquet(spark, args.columns, args.log), dict(args.set)
    )


def backtest(spark: SparkSession, args: Args) -> DataFrame:
    """Backtest weekly retraining, evaluating each model on the following week's new carts."""
    return studies.weekly_backtest(
        read_parquet(spark, args.columns, args.log), dict(args.set)
    )


def validate(spark: SparkSession, args: Args) -> DataFrame:
    """Write the diagnostic and explanation tables for a saved model on the test set."""
    test_df = prepare(spark, args).where(col("split") == TEST)
    explain_filter = expr(args.explain) if args.explain else None
    return diagnostics.validate_saved_model(
        test_df, PAIR_KEY, args.model, args.output, explain_filter
    )


def sweep(spark: SparkSession, args: Args) -> DataFrame:
    """Write a saved model's precision and recall on the test set at 500 thresholds."""
    test_df = prepare(spark, args).where(col("split") == TEST)
    return store(diagnostics.saved_model_pr_sweep(test_df, args.model), args.output)


def score(spark: SparkSession, args: Args) -> DataFrame:
    """Write the purchase probability for every cart in an event log."""
    return scoring.score_event_log(
        read_parquet(spark, args.columns, args.log), args.model, args.output
    )


def update(spark: SparkSession, args: Args) -> DataFrame:
    """Merge late-arriving events into the log and upsert the dataset table in FOLDER."""
    return updates.upsert_dataset(
        read_parquet(spark, EVENTS, args.delivery), args.log, args.folder
    )


def stream(spark: SparkSession, args: Args) -> DataFrame:
    """Start or resume a streaming job on the files that arrive in INBOX."""
    if args.job == "ingest":
        job = IngestEvents(args.folder)
        source_df = read_lines(spark.readStream, args.inbox)
    elif args.job == "score":
        if not args.saved_model:
            raise SystemExit("The score job needs --saved-model.")
        job = ScoreRows(args.folder, load_model(spark, args.saved_model))
        source_df = spark.readStream.schema(FEATURE_ROWS).parquet(args.inbox)
    else:
        job_class, source_schema = _PARQUET_STREAMING_QUERIES[args.job]
        job = job_class(args.folder)
        source_df = spark.readStream.schema(source_schema).parquet(args.inbox)
    if args.every:
        job.start(source_df, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(source_df)
    return job.result(spark)


def query(spark: SparkSession, args: Args) -> DataFrame:
    """Run a predefined query on a directory of tables and write its result."""
    module_name, _, query_name = args.name.rpartition(".")
    return store(
        getattr(importlib.import_module(f"cartcast.queries.{module_name}"), query_name)(
            spark, args.data
        ),
        args.output,
    )


def _build_csv_options(args: Args) -> CsvOptions:
    return CsvOptions(args.columns, args.null_value, args.loose_times)


def _source(args: Args) -> features.Source:
    return features.DatasetCsv(args.log) if args.dataset_csv else args.log


def _layout(text: str) -> StructType:
    return schema(
        *EVENTS,
        **{
            name: DOUBLE for name in text.lower().split(",") if name not in EVENTS.names
        },
    )


def _setting(text: str) -> tuple[str, float]:
    name, _, value = text.partition("=")
    if name not in BoostedTrees.supported:
        raise argparse.ArgumentTypeError(
            f"{name} is not one of {', '.join(sorted(BoostedTrees.supported))}"
        )
    return name, float(value)


_ARGUMENTS = {
    "exports": {"help": "folder of CSV exports"},
    "log": {"help": "Parquet event log"},
    "delivery": {"help": "Parquet table of late events"},
    "inbox": {"help": "folder in which files arrive"},
    "data": {"help": "folder of <table>.parquet"},
    "work": {"help": "folder for the stored stages"},
    "folder": {"help": "folder that the job keeps up to date"},
    "model": {"help": "folder of the saved model"},
    "tried": {"help": "Parquet table of the trials' settings"},
    "folds": {"help": "folder of the Parquet fold log"},
    "output": {"help": "folder to create"},
    "job": {"choices": ["ingest", "score", *_PARQUET_STREAMING_QUERIES]},
    "name": {"help": "module and query, like evaluation.roc_auc"},
    "--columns": {
        "type": _layout,
        "default": EVENTS,
        "help": "further numeric columns that become features",
    },
    "--dataset-csv": {
        "action": "store_true",
        "help": "LOG is a stored dataset CSV instead of an event log",
    },
    "--loose-times": {
        "action": "store_true",
        "help": "also take ISO times, fractions of a second and no zone (UTC)",
    },
    "--null-value": {
        "action": "append",
        "default": [],
        "help": "a further spelling of null, like NA",
    },
    "--set": {
        "action": "append",
        "default": [],
        "type": _setting,
        "metavar": "NAME=VALUE",
        "help": "fix a setting",
    },
    "--trials": {"type": int, "default": Search.trials, "help": "settings to try"},
    "--opening-trials": {
        "type": int,
        "default": Search.opening_trials,
        "help": "how many of them are random",
    },
    "--early-stopping": {
        "action": "store_true",
        "help": "stop a fit when another tree no longer helps",
    },
    "--explain": {
        "metavar": "CONDITION",
        "help": "SQL condition for the rows to explain",
    },
    "--saved-model": {"metavar": "FOLDER", "help": "the model of the score job"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch per interval, like '1 minute'",
    },
}

_COMMANDS: dict[Callable[[SparkSession, Args], DataFrame], str] = {
    ingest: "exports output --columns --null-value --loose-times",
    dataset: "exports output --columns --null-value --loose-times",
    explore: "log",
    prepare: "log work --columns --dataset-csv",
    train: "log work --columns --dataset-csv --set",
    tune: "log work model --columns --dataset-csv --set --trials --opening-trials --early-stopping",
    resume: "log work tried folds --columns --dataset-csv",
    leakage: "log --columns --set",
    backtest: "log --columns --set",
    validate: "log work model output --columns --dataset-csv --explain",
    sweep: "log work model output --columns --dataset-csv",
    score: "log model output --columns",
    update: "delivery log folder",
    stream: "job inbox folder --saved-model --every",
    query: "name data output",
}


def parse_arguments(argv: Sequence[str] | None = None) -> Args:
    parser = argparse.ArgumentParser(
        prog="cartcast", description="Clickstream analytics and purchase prediction."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in arg_names.split():
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cartcast").setLevel(logging.INFO)
    args.run(build_session(f"cartcast {args.run.__name__}"), args).show(truncate=40)
