"""Classification metrics. Precision, recall and F1 are computed from the ``tp``, ``fp`` and ``fn`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

DEFAULT_THRESHOLD = 0.5


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0).cast("long")


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def softplus(margin: Column) -> Column:
    """Compute ``ln(1 + exp(margin))`` without overflow. This is the log loss of a row with label 0."""
    return greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def confusion_matrix_aggs(actual: Column, predicted: Column) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates for boolean label and prediction columns."""
    return [
        count_if(predicted & actual).alias("tp"),
        count_if(predicted & ~actual).alias("fp"),
        count_if(~predicted & actual).alias("fn"),
        count_if(~predicted & ~actual).alias("tn"),
    ]


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def precision() -> Column:
    return divide_or_zero(col("tp"), col("tp") + col("fp"))


def recall() -> Column:
    return divide_or_zero(col("tp"), col("tp") + col("fn"))


def f1() -> Column:
    return divide_or_zero(2 * col("tp"), 2 * col("tp") + col("fp") + col("fn"))


def classification_metrics() -> dict[str, Column]:
    """Return ``precision``, ``recall`` and ``f1`` for the purchase class, each 0 when undefined."""
    return {"precision": precision(), "recall": recall(), "f1": f1()}
