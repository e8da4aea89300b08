"""Score DataFrames with a saved model."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, posexplode, when

from cartcast.functions.metrics import f1, confusion_matrix_aggs, sigmoid, softplus
from cartcast.models.ensemble import TreeEnsemble
from cartcast.operators.evaluation import predict_label
from cartcast.schemas import LABEL


def model_column(
    model: TreeEnsemble, batch_fn: Callable[[np.ndarray], np.ndarray], return_type: str
) -> Column:
    """Apply ``batch_fn`` to the model's feature columns in an Arrow UDF. Other columns stay in the JVM.

    ``batch_fn`` returns either one value per row or a (width, n_rows) array, which becomes an array column.
    """

    def on_batch(*features: pa.Array) -> pa.Array:
        result = batch_fn(
            np.stack([feature.to_numpy(zero_copy_only=False) for feature in features])
        )
        if result.ndim == 1:
            return pa.array(result)
        width, num_rows = result.shape
        return pa.ListArray.from_arrays(
            np.arange(num_rows + 1, dtype=np.int32) * width, result.T.ravel()
        )

    return arrow_udf(on_batch, return_type)(
        *(col(name).cast("double") for name in model.features)
    )


def margin_column(model: TreeEnsemble) -> Column:
    return model_column(model, model.margins, "double")


def score_rows(model: TreeEnsemble, df: DataFrame) -> DataFrame:
    """Add ``margin`` (log-odds), ``score`` (purchase probability) and ``predicted``. Supports streaming input."""
    return predict_label(
        df.withColumn("margin", margin_column(model)).withColumn(
            "score", sigmoid(col("margin"))
        )
    )


def metrics_by_tree_count(model: TreeEnsemble, df: DataFrame) -> DataFrame:
    """Compute evaluation metrics per ``split`` after each boosting iteration, in a single pass over the data."""
    staged_margins = model_column(
        model, lambda batch: model.staged_margins(batch)[1:], "array<double>"
    )
    is_positive = col(LABEL) == 1
    margin = col("margin")
    return (
        df.select(
            "split", LABEL, posexplode(staged_margins).alias("position", "margin")
        )
        .groupBy("split", (col("position") + 1).cast("long").alias("num_trees"))
        .agg(
            *confusion_matrix_aggs(is_positive, margin > 0),
            avg(softplus(when(is_positive, -margin).otherwise(margin))).alias(
                "log_loss"
            ),
        )
        .select("split", "num_trees", "tp", "fp", "fn", f1().alias("f1"), "log_loss")
    )
