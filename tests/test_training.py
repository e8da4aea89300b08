"""Test training, cross-validation and hyperparameter search using synthetic data and small tree ensembles."""

import logging
import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor
from dataclasses import dataclass, field
from statistics import mean

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import expr

from cartcast.functions.metrics import recall
from cartcast.models.ensemble import ROOT, TreeEnsemble, get_leaves
from cartcast.models.learners import (
    DEFAULT_HYPERPARAMETERS,
    EARLY_STOPPING,
    BoostedTrees,
    to_node_table,
    prepare_training_data,
)
from cartcast.models.scoring import score_rows
from cartcast.operators.evaluation import quality_report
from cartcast.plans import features, scoring
from cartcast.queries import training as training_queries
from cartcast.queries.features import LABELLED_CARTS_SQL, read_stored_split
from cartcast.runtime import build_session
from cartcast.schemas import FEATURE_ROWS, FEATURES, ROW_KEY
from cartcast.sources.saved_models import load_model
from cartcast.sources.tables import read_table
from tests.support import assert_same_rows, run_sql, collect_rows

FAST_TRAINING_PARAMS = {"num_iterations": 3, "max_depth": 3}
ROWS, TRAIN_ROWS = 2_002, 1_501


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic rows labelled purchased for 4+ views and a null, NaN or -inf price, with 1 in 23 flipped."""
    expressions = {
        **dict.fromkeys(FEATURES, "0"),
        "row_id": "id",
        "split": f"if(id < {TRAIN_ROWS}, 'train', 'test')",
        "num_views_session": "id % 10",
        "price": "get(array(double('inf'), double('nan'), NULL, double('-inf'), NULL, 2.5D), int(id DIV 10 % 6))",
        "product_id": "3000000000 + id % 199",
        "num_prev_sessions": "nullif(id % 7, 0)",
        "purchased": "(id % 10 >= 4 AND id DIV 10 % 6 BETWEEN 1 AND 4) != (id % 23 = 0)",
    }
    columns = (
        expr(expressions[column.name]).cast(column.dataType).alias(column.name)
        for column in FEATURE_ROWS
    )
    return spark.range(ROWS).select(*columns).checkpoint()


def flip_labels(df, condition: str):
    return df.withColumn(
        "purchased", expr(f"if({condition}, 1 - purchased, purchased)")
    )


def quality(scored_df):
    return quality_report(scored_df.withColumnRenamed("purchased", "label")).first()


@dataclass
class RecordingTree:
    """Decision tree learner that records the row IDs and hyperparameters of each fit call."""

    fits: list[tuple[frozenset, dict]] = field(default_factory=list)
    supported = frozenset({"max_depth"})

    def fit(self, df, params):
        self.fits.append(
            (
                frozenset(row.row_id for row in df.select("row_id").collect()),
                dict(params),
            )
        )
        return DecisionTreeClassifier(maxDepth=int(params["max_depth"])).fit(df)

    def adjustments(self, params):
        return []


def test_estimator_respects_default_hyperparameters(spark):
    estimator = BoostedTrees().estimator(DEFAULT_HYPERPARAMETERS)
    assert (
        estimator.getMaxIter(),
        estimator.getStepSize(),
        estimator.getMinInstancesPerNode(),
    ) == (100, 0.1, 10)
    assert 2 ** estimator.getMaxDepth() <= 60 < 2 ** (estimator.getMaxDepth() + 1)


def test_integer_hyperparameters_accept_whole_number_floats(spark):
    estimator = BoostedTrees().estimator(
        {"num_iterations": 120.0, "num_leaves": 130.0, "min_child_samples": 0.0}
    )
    assert (
        estimator.getMaxIter(),
        estimator.getMaxDepth(),
        estimator.getMinInstancesPerNode(),
    ) == (120, 7, 1)
    with pytest.raises(ValueError, match="whole number"):
        BoostedTrees().estimator({"max_depth": 2.5})


def test_early_stopping_reduces_tree_count_and_fits_on_all_rows(spark, planted):
    model = EARLY_STOPPING.fit(
        prepare_training_data(planted, ROW_KEY),
        {"num_iterations": 200, "learning_rate": 0.9},
    )
    assert model.getNumTrees < 30
    assert collect_rows(
        to_node_table(spark, model).where("node = 0").select("cover").distinct()
    ) == [(ROWS,)]


def test_refreshed_model_scores_event_log_with_existing_encoder(
    spark, odd_dir, tmp_path
):
    scoring.refresh_model(
        read_stored_split(spark, odd_dir, "train"), odd_dir, f"{tmp_path}/model"
    )
    scores = scoring.score_event_log(
        read_table(spark, odd_dir, "shop_events"),
        f"{tmp_path}/model",
        f"{tmp_path}/out",
    )
    assert (
        scores.where("score BETWEEN 0 AND 1").count()
        == run_sql(odd_dir, LABELLED_CARTS_SQL).num_rows
    )
    assert_same_rows(
        *(
            read_table(spark, model_dir, "model_codes")
            for model_dir in (f"{tmp_path}/model", odd_dir)
        )
    )


def test_full_size_classifier_meets_holdout_metric_thresholds(spark, shop_dir):
    report = quality(training_queries.fit_and_score_holdout(spark, shop_dir))
    assert report.auc > 0.7 and min(report.precision, report.f1) > 0.5


def test_classifier_meets_higher_metric_thresholds_with_10x_data(spark):
    report = quality(
        training_queries.fit_and_score_holdout(
            spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
        )
    )
    assert min(report.precision, report.f1) > 0.62


def test_default_model_respects_tree_limits_and_has_consistent_node_cover(
    spark, shop_dir
):
    model = TreeEnsemble.from_rows(
        training_queries.fit_classifier(spark, shop_dir).collect(), FEATURES
    )
    assert len(model.trees) == 100
    assert {tree[ROOT].cover for tree in model.trees.values()} == {
        read_stored_split(spark, shop_dir, "train").count()
    }
    for tree in model.trees.values():
        assert (
            len(get_leaves(tree)) <= 60
            and min(node.cover for node in tree.values()) >= 10
        )
        for node_id, node in tree.items():
            assert node.cover == sum(
                tree[leaf_id].cover for leaf_id in get_leaves(tree, node_id)
            )


def fit_subsampled_trees(spark) -> list[tuple]:
    train_df = read_table(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "feature_rows"
    )
    assert train_df.count() > 20_000
    model = BoostedTrees().fit(
        prepare_training_data(train_df, ROW_KEY),
        {**FAST_TRAINING_PARAMS, "subsample": 0.7, "colsample_bytree": 0.8},
    )
    return collect_rows(to_node_table(spark, model))


def sampled_trees_on_one_core() -> list[tuple]:
    return fit_subsampled_trees(
        build_session(
            "one core", {"spark.master": "local[1]", "spark.log.level": "ERROR"}
        )
    )


def test_training_is_deterministic_across_core_counts(spark):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        single_core_future = pool.submit(sampled_trees_on_one_core)
        assert_same_rows(
            fit_subsampled_trees(spark), single_core_future.result(), tolerance=0
        )
