"""Model explanations based on exact SHAP values in log-odds.

:func:`with_shap_values` is the only expensive step. It stores each row's values in an array, so row-level
reports need no shuffle; :func:`shap_values` explodes the array for feature-level reports.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    concat,
    concat_ws,
    count,
    covar_pop,
    greatest,
    inline,
    isnan,
    least,
    lit,
    posexplode,
    raise_error,
    rint,
    row_number,
    sort_array,
    struct,
    when,
)

from cartcast.functions.metrics import sigmoid
from cartcast.functions.text import format_decimal
from cartcast.models.ensemble import TreeEnsemble
from cartcast.models.scoring import margin_column, model_column
from cartcast.operators.ordering import exact_quantiles
from cartcast.schemas import FEATURES, LABEL

DEPENDENCE_FEATURES = ("product_id", "hour", "num_views_session")

_ADDITIVITY_TOLERANCE = 1e-9
_QUANTILES = {
    "min_shap": 0,
    "q1_shap": 0.25,
    "median_shap": 0.5,
    "q3_shap": 0.75,
    "max_shap": 1,
}


def with_shap_values(model: TreeEnsemble, df: DataFrame) -> DataFrame:
    """Add ``margin`` and ``contributions``, an array with one SHAP value per model feature."""
    # Computing SHAP values costs far more than a shuffle, so rebalance the partitions first.
    return df.hint("rebalance").withColumns(
        {
            "margin": margin_column(model),
            "contributions": model_column(model, model.contributions, "array<double>"),
        }
    )


def shap_values(
    shap_df: DataFrame,
    keep_cols: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Explode to long format: one row of ``feature``, ``feature_value`` and ``shap`` per input row and feature."""
    entries = (
        _feature_shap_struct(features, name, col(name).cast("double"))
        for name in features
    )
    return shap_df.select(*keep_cols, inline(array(*entries)))


def shap_base_value(model: TreeEnsemble, train_df: DataFrame) -> DataFrame:
    """Return a single row comparing the SHAP base value with the mean margin of the current training data."""
    base_value = lit(model.base_value())
    return train_df.select(margin_column(model).alias("margin")).agg(
        lit(len(model.trees)).cast("long").alias("num_trees"),
        lit(model.num_leaves()).cast("long").alias("num_leaves"),
        base_value.alias("base_value"),
        sigmoid(base_value).alias("base_probability"),
        avg("margin").alias("mean_train_margin"),
    )


def shap_probability(
    shap_df: DataFrame, base_value: float, keys: Sequence[str]
) -> DataFrame:
    """Reconstruct each row's probability from the base value and its positive and negative SHAP values.

    The job fails if the result does not match the model's predicted probability.
    """

    def sum_clamped(clamp) -> Column:
        return aggregate(
            "contributions", lit(0.0), lambda acc, shap: acc + clamp(shap, lit(0.0))
        )

    totals_df = shap_df.withColumns(
        {
            "base_value": lit(base_value),
            "push_up": sum_clamped(greatest),
            "push_down": sum_clamped(least),
        }
    )
    reconstructed = sigmoid(col("base_value") + col("push_up") + col("push_down"))
    is_additive = F.abs(reconstructed - sigmoid(col("margin"))) <= _ADDITIVITY_TOLERANCE
    error_message = concat_ws(
        " ", lit("Shapley values do not add up to the score of row"), *keys
    )
    probability = when(is_additive, reconstructed).otherwise(raise_error(error_message))
    return totals_df.select(
        *keys, "base_value", "push_up", "push_down", probability.alias("probability")
    )


def explain_rows(
    shap_df: DataFrame, keys: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Rank each row's features by descending SHAP value and add captions such as ``hour (10.0)``."""
    entries = (
        _feature_shap_struct(features, name, col(name).cast("double"))
        for name in features
    )
    sorted_entries = sort_array(
        array(
            *(
                struct(-_shap_ranking_key(entry["shap"]), entry.alias("entry"))
                for entry in entries
            )
        )
    )
    ranked_df = shap_df.select(*keys, posexplode(sorted_entries)).select(
        *keys, "pos", "col.entry.*"
    )
    return ranked_df.select(
        *keys,
        "feature",
        (col("pos") + 1).cast("long").alias("place"),
        concat(
            "feature", lit(" ("), format_decimal(col("feature_value")), lit(")")
        ).alias("caption"),
        "shap",
    )


def shap_importance(shap_long_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` features by mean absolute SHAP value, with their row counts."""
    means_df = shap_long_df.groupBy("feature").agg(
        avg(F.abs("shap")).alias("mean_abs_shap"), count("*").alias("num_rows")
    )
    order_cols = [_shap_ranking_key(col("mean_abs_shap")).desc(), col("feature")]
    top_features_df = means_df.orderBy(*order_cols).limit(top_n)
    return top_features_df.withColumn(
        "place", row_number().over(Window.orderBy(*order_cols)).cast("long")
    )


def shap_summary(shap_long_df: DataFrame) -> DataFrame:
    """Return the exact five-number summary of each feature's SHAP values and their covariance with the feature.

    ``shap_long_df`` is scanned more than once, so it should be derived from materialized SHAP values.
    """
    value = col("feature_value")
    covariance_df = shap_long_df.groupBy("feature").agg(
        covar_pop(when(~isnan(value), value), "shap").alias("value_covariance")
    )
    quantiles_df = exact_quantiles(shap_long_df, ["feature"], "shap", _QUANTILES)
    return quantiles_df.join(covariance_df, "feature").select(
        "feature", *_QUANTILES, "value_covariance"
    )


def shap_dependence(
    shap_df: DataFrame,
    selected_features: Sequence[str] = DEPENDENCE_FEATURES,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Aggregate SHAP values by feature value for each selected feature, without casting integer values to double."""
    return (
        shap_df.select(
            inline(
                array(
                    *(
                        _feature_shap_struct(features, name, col(name))
                        for name in selected_features
                    )
                )
            )
        )
        .groupBy("feature", "feature_value")
        .agg(
            count("*").alias("num_rows"),
            avg("shap").alias("mean_shap"),
            F.min("shap").alias("min_shap"),
            F.max("shap").alias("max_shap"),
        )
    )


def shap_by_outcome(
    shap_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return mean SHAP values per feature and confusion matrix outcome (``tp``, ``fp``, ``fn``, ``tn``)."""
    is_positive = col(LABEL) == 1
    predicted_positive = col("margin") > 0
    outcome = (
        when(predicted_positive & is_positive, "tp")
        .when(predicted_positive, "fp")
        .when(is_positive, "fn")
        .otherwise("tn")
    )
    return (
        shap_values(shap_df.withColumn("outcome", outcome), ["outcome"], features)
        .groupBy("outcome", "feature")
        .agg(
            count("*").alias("num_rows"),
            avg("shap").alias("mean_shap"),
            avg(F.abs("shap")).alias("mean_abs_shap"),
        )
    )


def _shap_ranking_key(shap: Column) -> Column:
    """Return a sort key that ignores floating-point noise beyond nine decimal places."""
    return rint(shap * 1e9)


def _feature_shap_struct(features: Sequence[str], name: str, value: Column) -> Column:
    shap = col("contributions")[features.index(name)]
    return struct(
        lit(name).alias("feature"), value.alias("feature_value"), shap.alias("shap")
    )
