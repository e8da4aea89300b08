"""Feature drift between current carts and a model's training data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    lit,
    nanvl,
    struct,
    try_divide,
    when,
)

from cartcast.operators.ordering import with_running_totals
from cartcast.runtime import materialize, create_small_dataframe
from cartcast.schemas import CATEGORICAL, DOUBLE, FEATURES, TEXT, schema

NOMINAL_FEATURES = ("product_id", *CATEGORICAL)

_SIDES = ("past", "current")


def feature_drift(
    past_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str] = FEATURES,
    nominal_features: Sequence[str] = NOMINAL_FEATURES,
) -> DataFrame:
    """Report each feature's row and null counts per dataset, unseen current rows and drift ``distance``.

    Nominal features use total variation distance, and unseen rows have a value absent from ``past_df``.
    Other features use Kolmogorov-Smirnov distance, and unseen rows fall outside the range of ``past_df``. Null and
    NaN are counted as nulls and excluded from the distance, which is null if either dataset has no other values.
    """

    def feature_struct(name: str) -> Column:
        is_nominal = name in nominal_features
        value = col(name)
        text_value = (value if is_nominal else lit(None)).cast(TEXT)
        numeric_value = nanvl(
            (lit(None) if is_nominal else value).cast(DOUBLE), lit(None)
        )
        return struct(
            lit(name).alias("feature"),
            text_value.alias("text"),
            numeric_value.alias("number"),
        )

    unpivoted_features = inline(array(*map(feature_struct, features)))
    combined_df = past_df.select(unpivoted_features, lit("past").alias("side")).union(
        current_df.select(unpivoted_features, lit("current"))
    )
    count_aggs = [count_if(col("side") == side).alias(side) for side in _SIDES]
    value_counts = materialize(
        combined_df.groupBy("feature", "text", "number").agg(*count_aggs)
    )

    is_null = isnull("text") & isnull("number")
    row_counts = value_counts.groupBy("feature").agg(
        *(F.sum(side).alias(f"{side}_rows") for side in _SIDES),
        *(F.sum(when(is_null, col(side))).alias(f"{side}_nulls") for side in _SIDES),
    )

    def abs_proportion_diff(suffix: str) -> Column:
        return F.abs(
            try_divide(f"past{suffix}", "past_total")
            - try_divide(f"current{suffix}", "current_total")
        )

    is_nominal = col("feature").isin(*nominal_features)
    is_out_of_range = (col("past_running") == 0) | (
        col("past_running") == col("past_total")
    )
    drift_metrics = (
        with_running_totals(
            value_counts.where(~is_null), ["feature"], ["number", "text"], _SIDES
        )
        .groupBy("feature")
        .agg(
            F.sum(
                when(
                    (col("past") == 0) & (is_nominal | is_out_of_range), col("current")
                )
            ).alias("unseen_rows"),
            when(is_nominal, F.sum(abs_proportion_diff("")) / 2)
            .otherwise(F.max(abs_proportion_diff("_running")))
            .alias("distance"),
        )
    )
    features_df = create_small_dataframe(
        past_df.sparkSession,
        [{"feature": name} for name in features],
        schema(feature=TEXT),
    )
    report = features_df.join(row_counts, "feature", "left").join(
        drift_metrics, "feature", "left"
    )
    return report.fillna(0, [*row_counts.columns[1:], "unseen_rows"])
