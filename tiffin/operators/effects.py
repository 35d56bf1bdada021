"""Ridge regression on two crossed factors, such as worker and customer.

The second factor is eliminated from the normal equations, and the reduced system is solved with the
single-pass preconditioned conjugate gradient method of Chronopoulos and Gear (1989). All vectors stay in
DataFrames; only three scalars are collected to the driver per iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import lookup
from tiffin.workspace import Scratch, cut_lineage

_MAX_STEPS = 500


def fit_ridge_effects(
    cells: DataFrame, factor: str, control: str, penalty: float, tolerance: float = 1e-6
) -> DataFrame:
    """Estimate the `effect` of each `factor` level, controlling for `control`, to within `tolerance` of the optimum.

    Minimises the sum of squared errors plus `penalty` times the sum of squared effects. `cells` has one row
    per pair of levels, with the observation count in `n` and the sum of the centred values in `excess`.
    """
    with Scratch(cells.sparkSession) as scratch:
        control_totals = cells.groupBy(control).agg(
            (F.sum("n") + penalty).alias("control_n"),
            F.sum("excess").alias("control_excess"),
        )
        cells = scratch.keep(
            lookup(cells, control_totals, [control]).withColumn(
                "share", F.expr("n / control_n")
            )
        )
        state = scratch.keep(
            cells.groupBy(factor).agg(
                (F.sum("n") + penalty).alias("weight"),
                (F.sum(F.expr("n * (1 - share)")) + penalty).alias("diagonal"),
                (penalty * (1 + F.sum("share"))).alias("dominance"),
                F.sum(F.expr("excess - share * control_excess")).alias("residual"),
                *(
                    F.lit(0.0).alias(name)
                    for name in ("effect", "direction", "direction_image")
                ),
            )
        )
        alpha = previous_norm = None
        for _ in range(_MAX_STEPS):
            state = scratch.keep(
                _with_preconditioned_residual(state, cells, factor, control)
            )
            norm, curvature, error_bound = state.selectExpr(
                "sum(residual * correction)",
                "sum(correction_image * correction)",
                "max(abs(residual) / dominance)",
            ).first()
            # Each row is diagonally dominant by a margin of `dominance`, so no error exceeds `error_bound`.
            if not error_bound or error_bound <= tolerance:
                return cut_lineage(state.select(factor, "effect"))
            beta = norm / previous_norm if alpha else 0.0
            alpha, previous_norm = (
                norm / (curvature - (beta * norm / alpha if alpha else 0.0)),
                norm,
            )
            state = _conjugate_gradient_step(state, beta, alpha)
    raise ArithmeticError(f"The effects did not converge in {_MAX_STEPS} steps.")


def _with_preconditioned_residual(
    state: DataFrame, cells: DataFrame, factor: str, control: str
) -> DataFrame:
    """Add the preconditioned residual and its product with the reduced normal matrix.

    Uses shuffle hash joins because broadcasting would send each vector through the driver on every iteration.
    """
    state = state.withColumn("correction", F.expr("residual / diagonal"))
    with_corrections = lookup(
        cells, state.select(factor, "correction").hint("shuffle_hash"), [factor]
    )
    control_sums = with_corrections.groupBy(control).agg(
        F.sum(F.expr("share * correction")).alias("absorbed")
    )
    with_control_sums = lookup(cells, control_sums.hint("shuffle_hash"), [control])
    cross_terms = (
        with_control_sums.groupBy(factor)
        .agg(F.sum(F.expr("n * absorbed")).alias("echo"))
        .hint("shuffle_hash")
    )
    return (
        state.join(cross_terms, factor)
        .withColumn("correction_image", F.expr("weight * correction - echo"))
        .drop("echo")
    )


def _conjugate_gradient_step(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    direction = F.col("correction") + beta * F.col("direction")
    direction_image = F.col("correction_image") + beta * F.col("direction_image")
    return state.withColumns(
        {
            "direction": direction,
            "direction_image": direction_image,
            "effect": F.col("effect") + alpha * direction,
            "residual": F.col("residual") - alpha * direction_image,
        }
    )
