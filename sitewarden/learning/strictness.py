"""Technician strictness estimation, controlling for the condition of the inspected items.

The model is `deficiencies = mean + technician effect + item effect`, fitted by least squares
with a ridge penalty on all effects. Eliminating the item effects leaves one linear equation per
technician, `S a = b`, in which two technicians are coupled through the items both inspected.
The system is solved by conjugate gradients. `S` is never materialised, as that would require
every pair of technicians per item. It is applied by aggregating per item and then per technician.

`S` is diagonally dominant with non-positive off-diagonal entries, so the error in each effect is
bounded by max(|residual| / row sum). That bound is the convergence criterion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden.model import Model
from sitewarden.operators.groups import join_groups
from sitewarden.operators.salting import SaltedJoin
from sitewarden.sources.workspace import materialize

_MAX_ITERATIONS = 1000


def estimate_technician_strictness(
    model: Model, penalty: float = 5.0, tolerance: float = 5e-4
) -> DataFrame:
    """Estimate technician effects to within `tolerance`; positive means more deficiencies found."""
    pair_stats = _technician_item_stats(model)
    total_deficiencies, total_inspections = pair_stats.agg(
        F.sum("found"), F.sum("n")
    ).first()
    mean = total_deficiencies / total_inspections if total_inspections else 0.0

    n = F.col("n")
    pair_stats = pair_stats.withColumn("item_share", n / (F.col("item_n") + penalty))
    share = F.col("item_share")
    residual = (
        F.col("found")
        - mean * n
        - share * (F.col("item_found") - mean * F.col("item_n"))
    )
    equations = pair_stats.groupBy("technician_id").agg(
        F.sum(n).alias("inspections_completed"),
        (F.sum("found") / F.sum(n)).alias("avg_deficiencies"),
        F.sum(residual).alias("residual"),
        (penalty + F.sum(n * (1 - share))).alias("diagonal"),
        (penalty * (1 + F.sum(share))).alias("row_sum"),
    )
    solution = _solve_conjugate_gradient(
        equations, pair_stats.where(n < F.col("item_n")), tolerance
    )
    return solution.select(
        "technician_id", "inspections_completed", "avg_deficiencies", "strictness"
    )


def _technician_item_stats(model: Model) -> DataFrame:
    """Aggregate inspections and deficiencies per technician and item, and join the item totals."""
    pair_keys = ["equipment_id", "technician_id"]
    pair_stats = model.inspections.groupBy(*pair_keys).agg(
        F.count("*").alias("n"), F.sum("deficiencies_found").alias("found")
    )
    technician_join = SaltedJoin(model.inspections.select(pair_keys), ["technician_id"])
    pair_stats = technician_join(
        pair_stats, model.technicians.select("technician_id"), "left_semi"
    )
    item_totals = pair_stats.groupBy("equipment_id").agg(
        F.sum("n").alias("item_n"), F.sum("found").alias("item_found")
    )
    return materialize(
        join_groups(
            pair_stats.select(*pair_keys, "n", "found"), item_totals, ["equipment_id"]
        )
    )


def _solve_conjugate_gradient(
    equations: DataFrame, shared_items: DataFrame, tolerance: float
) -> DataFrame:
    """Solve for the technician effects using Jacobi-preconditioned conjugate gradients.

    Follows Chronopoulos and Gear (1989), with one matrix-vector product and reduction per step.
    """
    zeros = dict.fromkeys(("strictness", "direction", "s_direction"), F.lit(0.0))
    state = materialize(equations.withColumns(zeros))
    residual = F.col("residual")
    preconditioned = F.col("guess")
    s_preconditioned = F.col("s_guess")
    technician_join = SaltedJoin(shared_items, ["technician_id"])
    previous_norm, alpha = None, 1.0
    for _ in range(_MAX_ITERATIONS):
        error_bound = state.agg(F.max(F.abs(residual) / F.col("row_sum"))).first()[0]
        if error_bound is None or error_bound <= tolerance:
            return state
        preconditioned_df = state.withColumn("guess", residual / F.col("diagonal"))
        state = materialize(
            _with_matrix_vector_product(
                preconditioned_df, shared_items, technician_join
            )
        )
        norm, curvature = state.agg(
            F.sum(residual * preconditioned), F.sum(s_preconditioned * preconditioned)
        ).first()
        beta = norm / previous_norm if previous_norm else 0.0
        previous_norm = norm
        alpha = norm / (curvature - beta * norm / alpha)
        direction = preconditioned + beta * F.col("direction")
        s_direction = s_preconditioned + beta * F.col("s_direction")
        state = state.withColumns(
            {
                "direction": direction,
                "s_direction": s_direction,
                "strictness": F.col("strictness") + alpha * direction,
                "residual": residual - alpha * s_direction,
            }
        )
    raise ArithmeticError(f"technician effects are still off by up to {error_bound}")


def _with_matrix_vector_product(
    state: DataFrame, shared_items: DataFrame, technician_join: SaltedJoin
) -> DataFrame:
    """Add `s_guess`, the product of `S` and the preconditioned residual `guess`.

    `shared_items` holds the technician-item rows for items inspected by multiple technicians.
    """
    weighted = technician_join(
        shared_items, state.select("technician_id", "guess")
    ).select(
        "technician_id",
        "equipment_id",
        "item_share",
        (F.col("n") * F.col("guess")).alias("own"),
    )
    item_totals = weighted.groupBy("equipment_id").agg(F.sum("own").alias("everyone"))
    coupling = (
        join_groups(weighted, item_totals, ["equipment_id"])
        .groupBy("technician_id")
        .agg(
            F.sum(F.col("item_share") * (F.col("everyone") - F.col("own"))).alias(
                "coupling"
            )
        )
    )
    product = F.col("diagonal") * F.col("guess") - F.coalesce("coupling", F.lit(0.0))
    joined = state.join(coupling, "technician_id", "left")
    return joined.withColumn("s_guess", product).drop("coupling")
