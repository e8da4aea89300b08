"""Calibration curves and logistic recalibration (Platt scaling) of model scores."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    hypot,
    least,
    lit,
    log,
    when,
)

from cartcast.functions.bins import Grid
from cartcast.functions.metrics import sigmoid, softplus
from cartcast.operators.skew import fits_broadcast, null_safe_key, lookup_join
from cartcast.runtime import materialize

_SCORE_CLIP = 1e-6
_STEP_TOLERANCE = 1e-7
_OBJECTIVE_TOLERANCE = 1e-10
_MAX_ITERATIONS = 100
_BINS_PER_LOG_ODDS = 1_024
_FIT_STATE_COLUMNS = ("slope", "intercept", "slope_step", "intercept_step", "lowest")


def calibration_curve(
    scored_df: DataFrame, group_cols: Sequence[str] = (), bins: int = 20
) -> DataFrame:
    """Return the mean score and observed purchase rate per non-empty equal-width bin. Supports streaming input.

    Bins are right-closed, so a score on a boundary falls in the lower bin.
    """
    return scored_df.groupBy(
        *group_cols, Grid.unit(bins).right_closed_bin(col("score")).alias("bin")
    ).agg(
        count("*").alias("num_rows"),
        avg("score").alias("mean_score"),
        avg("label").alias("positive_rate"),
    )


def recalibrate_scores(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Fit ``sigmoid(slope * logit(score) + intercept)`` to the labels of each group.

    The fit minimises the total log loss plus ``(slope^2 + intercept^2) / 2``; this L2 penalty keeps the
    minimum unique for a single class or a constant score. An approximate fit on a bounded number of narrow
    score bins per group provides a warm start. One or two passes over all rows then give the exact solution.
    """
    clipped = greatest(least("score", lit(1 - _SCORE_CLIP)), lit(_SCORE_CLIP))
    points_df = scored_df.select(
        null_safe_key(group_cols).alias("group"),
        log(clipped / (1 - clipped)).alias("x"),
        lit(1).alias("n"),
        col("label").alias("bought"),
    )
    binned_df = materialize(
        points_df.groupBy(
            "group", floor(col("x") * _BINS_PER_LOG_ODDS).alias("bin")
        ).agg(
            avg("x").alias("x"), F.sum("n").alias("n"), F.sum("bought").alias("bought")
        )
    )
    initial_params_df = binned_df.select(
        "group", lit(0.0).alias("slope"), lit(0.0).alias("intercept")
    ).distinct()
    can_broadcast = fits_broadcast(initial_params_df)
    return _minimise_log_loss(
        points_df,
        _minimise_log_loss(binned_df, initial_params_df, can_broadcast),
        can_broadcast,
    ).select(
        *(col("group")[name].alias(name) for name in group_cols),
        "num_rows",
        "slope",
        "intercept",
        (col("plain_loss") / col("num_rows")).alias("log_loss_before"),
        (col("loss") / col("num_rows")).alias("log_loss_after"),
    )


def _minimise_log_loss(
    points_df: DataFrame, initial_params_df: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Run damped Newton iterations until every group converges. Each iteration updates all groups in one pass."""
    state_df = initial_params_df.withColumns(
        {"slope_step": lit(0.0), "intercept_step": lit(0.0), "lowest": lit(math.inf)}
    )
    loss_aggs = _log_loss_aggs()
    updates = _newton_step()
    not_converged = hypot("slope_step", "intercept_step") > _STEP_TOLERANCE
    for _ in range(_MAX_ITERATIONS):
        joined_df = lookup_join(
            points_df,
            state_df.select("group", *_FIT_STATE_COLUMNS),
            ["group"],
            small=can_broadcast,
        )
        state_df = materialize(
            joined_df.groupBy("group", *_FIT_STATE_COLUMNS)
            .agg(*loss_aggs)
            .withColumns(updates)
        )
        if state_df.where(not_converged).isEmpty():
            return state_df
    raise ArithmeticError(
        f"The recalibration did not converge in {_MAX_ITERATIONS} passes."
    )


def _log_loss_aggs() -> list[Column]:
    """Return aggregations for the log loss, gradient and Hessian at the current slope and intercept."""
    x = col("x")
    num_rows = col("n")
    num_positives = col("bought")
    margin = col("slope") * x + col("intercept")
    gradient = (num_rows - num_positives) * sigmoid(margin) - num_positives * sigmoid(
        -margin
    )
    hessian = num_rows * sigmoid(margin) * sigmoid(-margin)

    def sum_log_loss(log_odds: Column) -> Column:
        return F.sum(
            num_positives * softplus(-log_odds)
            + (num_rows - num_positives) * softplus(log_odds)
        )

    return [
        F.sum(num_rows).alias("num_rows"),
        sum_log_loss(x).alias("plain_loss"),
        sum_log_loss(margin).alias("loss"),
        F.sum(gradient * x).alias("g_x"),
        F.sum(gradient).alias("g_1"),
        F.sum(hessian * x * x).alias("h_xx"),
        F.sum(hessian * x).alias("h_x1"),
        F.sum(hessian).alias("h_11"),
    ]


def _newton_step() -> dict[str, Column]:
    """Return column updates that take a Newton step if the objective improved, or else backtrack by half a step."""
    slope = col("slope")
    intercept = col("intercept")
    objective = col("loss") + (slope * slope + intercept * intercept) / 2
    g_x = col("g_x") + slope
    g_1 = col("g_1") + intercept
    h_xx = col("h_xx") + 1
    h_x1 = col("h_x1")
    h_11 = col("h_11") + 1
    determinant = h_xx * h_11 - h_x1 * h_x1
    newton_steps = {
        "slope": (h_x1 * g_1 - h_11 * g_x) / determinant,
        "intercept": (h_x1 * g_x - h_xx * g_1) / determinant,
    }

    improved = objective <= col("lowest") * (1 + _OBJECTIVE_TOLERANCE)
    updates = {"lowest": least("lowest", objective)}
    for name, step in newton_steps.items():
        half_step = col(f"{name}_step") / 2
        updates[name] = col(name) + when(improved, step).otherwise(-half_step)
        updates[f"{name}_step"] = when(improved, step).otherwise(half_step)
    return updates
