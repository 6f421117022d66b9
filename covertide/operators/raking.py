"""Fit multiplicative factors so that fitted totals match actual totals along every dimension.

This is iterative proportional fitting, known in insurance rating as the method of marginal totals
(Bailey, 1963), with Anderson acceleration (Anderson, 1965). The input cells are not rewritten
between iterations. Each iteration writes a small factor table and collects only a few aggregates.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covertide.operators.joins import lookup_join
from covertide.storage.scratch import Workspace

_HISTORY_SIZE = 10
_MAX_EXTRAPOLATION = 5.0
_MIN_STEP_FRACTION = 1e-3


def rake(
    cells: DataFrame,
    primary_dim: str,
    secondary_dims: Sequence[str],
    tolerance: float = 1e-7,
    max_iterations: int = 1000,
) -> DataFrame:
    """Add a `fitted` column: each cell's `exposure` times one positive factor per dimension.

    Cells must be unique on the dimensions and have positive `exposure` and `actual`. Dimensions can
    have any cardinality. The factors for `primary_dim` are derived from the others, so it should be
    the highest-cardinality dimension. Fitting stops when all marginal totals match within the
    relative `tolerance`.
    """
    with Workspace(cells.sparkSession) as workspace:
        cells = workspace.table(cells)
        factors, best_loss, step_fraction = None, np.inf, 0.0
        for _ in range(max_iterations):
            fitted = _apply_factors(cells, primary_dim, secondary_dims, factors)
            history = workspace.table(
                _with_step_history(fitted, secondary_dims, factors)
            )
            max_step, loss, gram_matrix = _compute_convergence_stats(history)
            if max_step < tolerance:
                return workspace.result(fitted)
            # An unaccelerated step never increases the loss, so backtrack towards it if loss rises.
            if loss > best_loss + 1e-12 and step_fraction > _MIN_STEP_FRACTION:
                step_fraction /= 4
            else:
                accepted, best_loss, correction = (
                    history,
                    loss,
                    _anderson_extrapolation(gram_matrix),
                )
                step_fraction = 1 / max(
                    1.0,
                    accepted.agg(F.max(F.abs(correction))).first()[0]
                    / _MAX_EXTRAPOLATION,
                )
            factors = accepted.withColumn(
                "log_factor", F.get("landings", 0) - step_fraction * correction
            )
    raise ArithmeticError(f"The factors did not settle in {max_iterations} passes.")


def _dimension_level(secondary_dims: Sequence[str], dimension: str) -> Column:
    """Return a cell's level in `dimension` as a struct type shared by all secondary dimensions."""
    values = [
        F.when(F.lit(name == dimension), F.col(name)).alias(name)
        for name in secondary_dims
    ]
    return F.struct(F.lit(dimension).alias("_dimension"), *values)


def _apply_factors(
    cells: DataFrame,
    primary_dim: str,
    secondary_dims: Sequence[str],
    factors: DataFrame | None,
) -> DataFrame:
    fitted = cells.withColumn("fitted", F.col("exposure").cast("double"))
    for dimension in secondary_dims if factors is not None else ():
        dim_factors = factors.filter(F.col("level._dimension") == dimension)
        dim_factors = dim_factors.select(
            F.col("level")[dimension].alias(dimension), "log_factor"
        )
        fitted = lookup_join(fitted, dim_factors, [dimension], nulls_equal=True)
        fitted = fitted.withColumn("fitted", F.col("fitted") * F.exp("log_factor"))
        fitted = fitted.drop("log_factor")
    primary_window = Window.partitionBy(primary_dim)
    scale = F.sum("actual").over(primary_window) / F.sum("fitted").over(primary_window)
    return fitted.withColumn("fitted", F.col("fitted") * scale)


def _with_step_history(
    fitted: DataFrame, secondary_dims: Sequence[str], factors: DataFrame | None
) -> DataFrame:
    """Compute each level's step towards its actual total and prepend it to the history.

    `steps` holds the updates and `landings` the resulting log factors, both newest first.
    """
    levels = F.explode(
        F.array(
            *[
                _dimension_level(secondary_dims, dimension)
                for dimension in secondary_dims
            ]
        )
    )
    totals = (
        fitted.select(levels.alias("level"), "actual", "fitted")
        .groupBy("level")
        .agg(
            F.sum("actual").alias("actual"),
            F.sum(F.col("actual") * F.log(F.col("actual") / F.col("fitted"))).alias(
                "deviance"
            ),
            # All dimensions update simultaneously, so divide the step evenly among them.
            (F.log(F.sum("actual") / F.sum("fitted")) / len(secondary_dims)).alias(
                "step"
            ),
        )
    )
    if factors is None:
        return totals.withColumns(
            {"steps": F.array("step"), "landings": F.array("step")}
        )
    new_entries = {
        "steps": F.col("step"),
        "landings": F.col("log_factor") + F.col("step"),
    }
    max_entries = _HISTORY_SIZE + 1
    return totals.join(
        factors.select("level", "log_factor", *new_entries), "level"
    ).withColumns(
        {
            name: F.slice(F.array_prepend(name, value), 1, max_entries)
            for name, value in new_entries.items()
        }
    )


def _successive_differences(history_col: str) -> Column:
    return F.array_compact(
        F.transform(history_col, lambda value, i: value - F.get(history_col, i + 1))
    )


def _compute_convergence_stats(history: DataFrame) -> tuple[float, float, np.ndarray]:
    """Return the max absolute step, the loss, and the Gram matrix of the step and step deltas."""
    stats = (
        history.withColumn(
            "terms", F.array_prepend(_successive_differences("steps"), F.col("step"))
        )
        .select("*", F.posexplode("terms").alias("row", "a"))
        .select("*", F.posexplode("terms").alias("column", "b"))
        .groupBy("row", "column")
        .agg(
            F.max(F.abs("step")),
            F.sum("deviance") / F.sum("actual"),
            F.sum(F.col("actual") * F.col("a") * F.col("b")),
        )
        .collect()
    )
    max_index, _, max_step, loss, _ = max(stats, default=(-1, -1, 0.0, 0.0, 0.0))
    return (
        max_step,
        loss,
        np.reshape([row[-1] for row in sorted(stats)], (max_index + 1, max_index + 1)),
    )


def _anderson_extrapolation(gram_matrix: np.ndarray) -> Column:
    """Return the Anderson correction: past log factor changes weighted to minimize the residual."""
    norms = np.sqrt(np.diag(gram_matrix)[1:]) + 1e-150
    normalized_gram = gram_matrix[1:, 1:] / np.outer(norms, norms)
    weights = (
        np.linalg.lstsq(normalized_gram, gram_matrix[1:, 0] / norms, rcond=1e-13)[0]
        / norms
    )
    factor_deltas = _successive_differences("landings")
    return sum(
        (float(weight) * F.get(factor_deltas, i) for i, weight in enumerate(weights)),
        F.lit(0.0),
    )
