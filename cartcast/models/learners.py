"""Train the purchase classifier with MLlib's distributed gradient-boosted trees."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType
from typing import ClassVar, Protocol

from pyspark.errors import IllegalArgumentException
from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    greatest,
    least,
    lit,
    nanvl,
    when,
)

from cartcast.functions.draws import DEFAULT_SEED, uniform
from cartcast.models.ensemble import NO_CHILD, TreeEnsemble
from cartcast.models.joint import boost_jointly
from cartcast.runtime import materialize, new_scratch_path, create_small_dataframe
from cartcast.schemas import FEATURES, LABEL, MODEL_NODES
from cartcast.sources.tables import read_parquet

log = logging.getLogger(__name__)

Hyperparameters = Mapping[str, float]

# max_bins is the number of bins each feature is discretized into. Trees split only at bin boundaries.
DEFAULT_HYPERPARAMETERS: Hyperparameters = MappingProxyType(
    {
        "learning_rate": 0.1,
        "num_iterations": 100,
        "max_depth": 12,
        "num_leaves": 60,
        "min_child_samples": 10,
        "max_bins": 255,
    }
)

# Config key for the training row count above which models with the same hyperparameters are fitted jointly.
JOINT_FIT_ROWS_KEY = "spark.cartcast.jointFitRows"

# With hash-based sampling and at least this many trees, joint fitting is faster regardless of row count.
_LARGE_ENSEMBLE_TREES = 100

# MLlib accepts only finite values. Nulls are encoded as -_INFINITY, so they go left at every split.
_INFINITY = 1e300

# Training runs one job per level of every tree, so the overhead of small tasks outweighs the added parallelism.
_ROWS_PER_TASK, _FEWEST_TASKS = 250_000, 2

# Extra trees to add: MLlib stops at the first increase in validation loss, which noise often triggers too early.
_EARLY_STOPPING_ROUNDS = 10


class Learner(Protocol):
    """Interface for fitting a probabilistic MLlib model to the output of :func:`prepare_training_data`."""

    supported: frozenset[str]

    def fit(self, train_df: DataFrame, params: Hyperparameters) -> Transformer: ...

    def adjustments(self, params: Hyperparameters) -> list[str]: ...


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted tree learner.

    A ``watch_share`` above 0 enables early stopping, with ``num_iterations`` as the upper limit. An initial
    fit holds out that fraction of the training data and stops when validation loss no longer improves. The
    model is then refitted on all rows, with a few more trees than the initial fit.

    ``hashed_draws`` enables hash-based sampling, so models that subsample rows or features can also be fitted
    jointly. Sampling rates match :meth:`fit`, but the samples differ, as they would with a different seed.
    """

    watch_share: float = 0.0
    seed: int = DEFAULT_SEED
    hashed_draws: bool = False

    supported: ClassVar[frozenset[str]] = frozenset(
        {*DEFAULT_HYPERPARAMETERS, "colsample_bytree", "subsample"}
    )

    def fit(
        self, train_df: DataFrame, params: Hyperparameters = DEFAULT_HYPERPARAMETERS
    ) -> Transformer:
        """Fit the model and log its tree count and any hyperparameter adjustments."""
        estimator = self.estimator(params)
        if self.watch_share > 0:
            estimator.setMaxIter(self._useful_trees(estimator, train_df))
        try:
            model = estimator.fit(train_df)
        except IllegalArgumentException:
            if not train_df.isEmpty():
                raise
            model = UniformPriorModel()
        self._log_fit(model.getNumTrees, params)
        return model

    def fit_jointly(
        self,
        train_df: DataFrame,
        subset_filters: Sequence[Column],
        params: Hyperparameters,
    ) -> list[TreeEnsemble] | None:
        """Fit one ensemble per condition in ``subset_filters``, as :meth:`fit` would, sharing passes over the data.

        Return None if the fits use early stopping, need MLlib's sampling, or are too small to benefit.
        Callers should then fall back to :meth:`fit`.
        """
        # Copying transfers the params to MLlib, which rejects out-of-range values.
        estimator = self.estimator(params).copy()
        uses_sampling = (
            estimator.getSubsamplingRate() < 1
            or float(estimator.getFeatureSubsetStrategy()) < 1
        )
        if (uses_sampling and not self.hashed_draws) or self.watch_share > 0:
            return None
        row_counts = train_df.agg(*map(count_if, subset_filters)).first()
        skip_row_threshold = (
            uses_sampling and estimator.getMaxIter() >= _LARGE_ENSEMBLE_TREES
        )
        if min(row_counts) <= (
            0
            if skip_row_threshold
            else int(train_df.sparkSession.conf.get(JOINT_FIT_ROWS_KEY, "50000"))
        ):
            return None
        models = boost_jointly(train_df, subset_filters, row_counts, estimator)
        for model in models:
            self._log_fit(len(model.trees), params)
        return models

    def estimator(self, params: Hyperparameters) -> GBTClassifier:
        params = {**DEFAULT_HYPERPARAMETERS, **params}
        return GBTClassifier(
            maxIter=_get_int_setting(params, "num_iterations"),
            stepSize=params["learning_rate"],
            maxDepth=_resolve_max_depth(params),
            minInstancesPerNode=max(_get_int_setting(params, "min_child_samples"), 1),
            featureSubsetStrategy=repr(float(params.get("colsample_bytree", 1))),
            subsamplingRate=params.get("subsample", 1.0),
            maxBins=_get_int_setting(params, "max_bins"),
            seed=self.seed,
        )

    def adjustments(self, params: Hyperparameters) -> list[str]:
        """Return a message for each hyperparameter that this learner ignores or adjusts."""
        params = {**DEFAULT_HYPERPARAMETERS, **params}
        messages = [
            f"{name} is not supported and has no effect"
            for name in params
            if name not in self.supported
        ]
        if _resolve_max_depth(params) < params["max_depth"]:
            messages.append(
                f"num_leaves {params['num_leaves']:g} limits the depth to {_resolve_max_depth(params)}"
            )
        if self.watch_share > 0:
            messages.append(
                "num_iterations is only an upper limit, because fits stop early"
            )
        if params["min_child_samples"] < 1:
            messages.append("min_child_samples is raised to 1")
        if params.get("colsample_bytree", 1) < 1:
            messages.append(
                "colsample_bytree draws features for each node, not for each tree"
            )
        return messages

    def _log_fit(self, num_trees: int, params: Hyperparameters) -> None:
        messages = self.adjustments(params)
        log.log(
            logging.WARNING if messages else logging.INFO,
            "; ".join([f"Grew {num_trees} trees", *messages]),
        )

    def _useful_trees(self, estimator: GBTClassifier, train_df: DataFrame) -> int:
        train_df = train_df.withColumn("watched", col("draw") < self.watch_share)
        validation_count, total_count = train_df.agg(
            count_if("watched"), count("*")
        ).first()
        if validation_count in (0, total_count):
            return estimator.getMaxIter()
        early_stopping_params = {
            estimator.validationIndicatorCol: "watched",
            estimator.validationTol: 0.0,
        }
        return min(
            estimator.fit(train_df, early_stopping_params).getNumTrees
            + _EARLY_STOPPING_ROUNDS,
            estimator.getMaxIter(),
        )


EARLY_STOPPING = BoostedTrees(watch_share=0.2)
HASHED_DRAWS = BoostedTrees(hashed_draws=True)


class UniformPriorModel(Transformer):
    """Fallback model for empty training data. It has no trees and predicts a probability of 0.5 for every row."""

    getNumTrees = 0

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("probability", array_to_vector(lit([0.5, 0.5])))


def select_features(
    df: DataFrame, exclude: Sequence[str] = ("row_id", "user_id", "user_session")
) -> list[str]:
    """Return the feature column names: all columns except the excluded IDs, label and split."""
    return [name for name in df.columns if name not in {*exclude, LABEL, "split"}]


def with_feature_vector(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add the ``features`` vector. Categorical codes and IDs are treated as numeric features."""
    lower_bound = lit(-_INFINITY)
    upper_bound = lit(_INFINITY)
    finite_cols = [
        least(
            greatest(nanvl(col(name).cast("double"), lower_bound), lower_bound),
            upper_bound,
        )
        for name in features
    ]
    return df.withColumn("features", array_to_vector(array(*finite_cols)))


def prepare_training_data(
    df: DataFrame,
    keys: Sequence[str],
    keep_cols: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Checkpoint the keys, ``label``, ``features`` and a uniform random ``draw`` for reuse across fits.

    MLlib samples within partitions, so partitioning and sort order depend only on the keys and row count.
    This makes the model independent of input order and cluster size.
    """
    num_partitions = max(math.ceil(df.count() / _ROWS_PER_TASK), _FEWEST_TASKS)
    partitioned_df = df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    draw = uniform(keys, DEFAULT_SEED, "watch").alias("draw")
    return materialize(
        with_feature_vector(partitioned_df, features).select(
            *keys, *keep_cols, col(LABEL).alias("label"), "features", draw
        )
    )


def predict_proba(model: Transformer, df: DataFrame) -> DataFrame:
    """Add ``score``, the purchase probability. The input must contain the ``features`` vector."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )


def to_node_table(
    spark: SparkSession,
    model: Transformer | TreeEnsemble,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Convert a fitted model to one row per node, with values in log-odds, for saving, scoring and explanation.

    MLlib exposes nodes only through its saved model format, and its margins are half the log-odds.
    """
    if isinstance(model, UniformPriorModel):
        return read_parquet(spark, MODEL_NODES)
    if isinstance(model, TreeEnsemble):
        return create_small_dataframe(
            spark,
            (dict(zip(MODEL_NODES.names, row)) for row in model.to_rows(features)),
            MODEL_NODES,
        )
    if not isinstance(model, GBTClassificationModel):
        raise TypeError(f"A {type(model).__name__} has no table of boosted trees.")
    model_path = new_scratch_path(spark, "fitted-trees")
    model.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    is_leaf = col("leftChild") == NO_CHILD
    log_odds = 2 * lit(model.treeWeights)[col("treeID")] * col("prediction")
    return nodes_df.select(
        col("treeID").alias("tree"),
        col("id").alias("node"),
        when(is_leaf, "")
        .otherwise(get(lit(list(features)), "split.featureIndex"))
        .alias("feature"),
        when(is_leaf, 0.0)
        .otherwise(get("split.leftCategoriesOrThreshold", 0))
        .alias("threshold"),
        (~is_leaf).alias("null_left"),
        col("leftChild").alias("left_node"),
        col("rightChild").alias("right_node"),
        when(is_leaf, log_odds).otherwise(0.0).alias("leaf_value"),
        col("rawCount").alias("cover"),
    ).to(MODEL_NODES)


def _get_int_setting(params: Hyperparameters, name: str) -> int:
    if params[name] != int(params[name]):
        raise ValueError(f"{name} must be a whole number, not {params[name]}.")
    return int(params[name])


def _resolve_max_depth(params: Hyperparameters) -> int:
    """Cap ``max_depth`` at the depth allowed by ``num_leaves``, since MLlib grows trees level-wise."""
    return min(
        _get_int_setting(params, "max_depth"),
        _get_int_setting(params, "num_leaves").bit_length() - 1,
    )
