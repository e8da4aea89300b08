"""Tests for joint fits, which train several models in shared passes over the data instead of separate MLlib fits."""

from pathlib import Path

import pytest
from pyspark.errors import IllegalArgumentException
from pyspark.sql.functions import col, lit, nullif
from cartcast.models.ensemble import ROOT
from cartcast.models.learners import (
    EARLY_STOPPING,
    HASHED_DRAWS,
    JOINT_FIT_ROWS_KEY,
    BoostedTrees,
    prepare_training_data,
)
from cartcast.models.scoring import score_rows
from cartcast.operators.evaluation import precision_recall_f1
from cartcast.plans.features import DatasetCsv
from cartcast.schemas import ROW_KEY
from cartcast.sources import tables
from cartcast.sources.saved_models import load_model
from tests.support import configured

FEATURES = ("price", "views", "offset", "constant")
FAST_TRAINING_PARAMS = {"num_iterations": 3, "max_depth": 3}
SUBSAMPLING_PARAMS = {
    "num_iterations": 12,
    "max_depth": 2,
    "learning_rate": 0.5,
    "subsample": 0.6,
    "colsample_bytree": 0.5,
}


@pytest.fixture(autouse=True)
def any_size(spark):
    with configured(spark, {JOINT_FIT_ROWS_KEY: "0"}):
        yield


@pytest.fixture(scope="module")
def sets(spark):
    """Return train and test rows with noisy labels, duplicate and null keys, and null, NaN or infinite prices."""
    return spark.range(16_000).selectExpr(
        "nullif(id DIV 2, 7) AS row_id",
        "if(id % 4 = 0, 'test', 'train') AS split",
        "if(id % 40 < 3, get(array(NULL, double('nan'), double('inf')), int(id % 40)), hash(id, 1) / 1e6) AS price",
        "pmod(hash(id, 2), 9) AS views",
        "hash(id, 3) % 400 AS offset",
        "0 AS constant",
        "bigint(pmod(hash(id), 20) < views + if(price IS NULL OR price > 500, 6, 0) + offset / 100) AS purchased",
    )


@pytest.fixture(scope="module")
def rows(sets):
    return prepare_training_data(sets, ROW_KEY, ["split"], FEATURES)


@pytest.fixture
def parts(spark):
    return [col("split") == "train", col("split") == "test"]


def test_joint_fit_is_skipped_for_subsampling_early_stopping_or_empty_subset(
    rows, parts
):
    assert (
        BoostedTrees().fit_jointly(
            rows, parts, {**FAST_TRAINING_PARAMS, "subsample": 0.7}
        )
        is None
    )
    assert (
        BoostedTrees().fit_jointly(
            rows, parts, {**FAST_TRAINING_PARAMS, "colsample_bytree": 0.7}
        )
        is None
    )
    assert (
        BoostedTrees().fit_jointly(rows, [*parts, lit(False)], FAST_TRAINING_PARAMS)
        is None
    )
    assert EARLY_STOPPING.fit_jointly(rows, parts, FAST_TRAINING_PARAMS) is None


def test_rejects_invalid_params_and_labels(rows, parts):
    with pytest.raises(IllegalArgumentException, match="stepSize"):
        BoostedTrees().fit_jointly(rows, parts, {"learning_rate": 2.0})
    with pytest.raises(Exception, match="Labels must be 0 or 1"):
        BoostedTrees().fit_jointly(
            rows.withColumn("label", nullif("label", lit(1))),
            parts,
            FAST_TRAINING_PARAMS,
        )


def test_long_fit_builds_all_trees_despite_empty_subsamples(rows):
    params = {**SUBSAMPLING_PARAMS, "num_iterations": 100}
    with configured(rows.sparkSession, {JOINT_FIT_ROWS_KEY: "50000"}):
        [model] = HASHED_DRAWS.fit_jointly(
            rows.limit(1).checkpoint(), [lit(True)], params
        )
    assert len(model.trees) == 100 and {
        tree[ROOT].cover for tree in model.trees.values()
    } == {0, 1}
    assert all(
        abs(tree[ROOT].value) <= 4 * tree[ROOT].cover for tree in model.trees.values()
    )
