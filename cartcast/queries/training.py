"""Queries that train and cross-validate the purchase classifier."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.models import validation
from cartcast.models.learners import BoostedTrees, to_node_table, prepare_training_data
from cartcast.operators.splitting import TRAIN
from cartcast.plans import studies, training
from cartcast.plans.features import DatasetCsv
from cartcast.plans.scoring import score_event_log
from cartcast.queries.features import read_stored_split
from cartcast.runtime import new_scratch_path
from cartcast.schemas import ROW_KEY
from cartcast.sources.dataset_csv import write_dataset_csv
from cartcast.sources.tables import read_table, table_path


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on the training set and return them in the ``model_nodes`` schema."""
    return to_node_table(
        spark,
        BoostedTrees().fit(
            prepare_training_data(read_stored_split(spark, data_dir, TRAIN), ROW_KEY)
        ),
    )


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metrics for twelve cross-validation fits and the holdout fit on the stored splits."""
    return training.report_training(
        read_table(spark, data_dir, "feature_rows"), ROW_KEY
    )


def events_to_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end training pipeline on the event log and return a single row of metrics."""
    report_df = training.model_report(
        spark, table_path(data_dir, "shop_events"), new_scratch_path(spark, "work")
    )
    return report_df.drop(*training.CODE_COUNTS)


def train_from_dataset_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier using only the historical dataset's CSV files and return a single row of metrics."""
    dataset_csv = DatasetCsv(new_scratch_path(spark, "dataset"))
    write_dataset_csv(read_table(spark, data_dir, "cart_rows"), dataset_csv.path)
    return training.model_report(spark, dataset_csv, new_scratch_path(spark, "work"))


def label_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label leakage by comparing classifier metrics for whole-session and cart-time features."""
    return studies.label_leak_report(read_table(spark, data_dir, "shop_events"))


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metrics on each week's new carts for a classifier trained only on earlier data."""
    return studies.weekly_backtest(read_table(spark, data_dir, "shop_events"))


def fit_and_score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a model, then return the score and predicted class for each test row."""
    features_df = read_table(spark, data_dir, "feature_rows")
    return training.fit_and_score_holdout(
        features_df, ROW_KEY, new_scratch_path(spark, "model")
    )


def train_past_score_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an encoder and model on the historical dataset, then score carts in the current event log."""
    model_dir = new_scratch_path(spark, "model")
    training.train_with_encoder(read_table(spark, data_dir, "cart_rows"), model_dir)
    events_df = read_table(spark, data_dir, "shop_events")
    return score_event_log(
        events_df, model_dir, new_scratch_path(spark, "scores")
    ).drop("user_id")


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each training row with a model fitted on the other folds."""
    return validation.out_of_fold_scores(
        read_stored_split(spark, data_dir, TRAIN), ROW_KEY
    )
