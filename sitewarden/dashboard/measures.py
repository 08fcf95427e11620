"""Dashboard measures, evaluated on demand for any grouping and filter.

Unlike the reporting views, measures are unrounded and count every row. Orphan rows fall into the
group with null attributes. A count of zero rows is null, as is any product or quotient with a null
operand; a sum is null only if all its terms are. Ratios are always computed from their own group's
counts, never by averaging finer-grained ratios.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewarden import tallies
from sitewarden.functions.ratios import null_if_zero
from sitewarden.functions.risk import risk_score
from sitewarden.model import Model
from sitewarden.operators.frames import union_by_name, union_with_label
from sitewarden.operators.groups import GroupingSets
from sitewarden.operators.rollup import Filters, Tally, roll_up
from sitewarden.schema import EQUIPMENT, Attribute


@dataclass(frozen=True)
class Measure:
    """A named formula over the aggregate columns produced by its tallies."""

    name: str
    tallies: tuple[Tally, ...]
    formula: Callable[[], Column]


def _risk_score_expr() -> Column:
    is_at_risk = (F.col("overdue_count") > 0) | (F.col("incident_count") > 0)
    return F.when(
        is_at_risk, risk_score("overdue_count", "total_equipment", "incident_count")
    )


COMPLIANCE_RATE = Measure(
    "compliance_rate",
    (tallies.COMPLIANT_COUNT, tallies.ITEM_COUNT),
    lambda: F.try_divide(null_if_zero("compliant_count"), "total_equipment"),
)
OVERDUE_COUNT = Measure(
    "overdue_count", (tallies.OVERDUE_COUNT,), lambda: null_if_zero("overdue_count")
)
AVG_DEFICIENCIES = Measure(
    "avg_deficiencies",
    (tallies.DEFICIENCY_TOTAL, tallies.INSPECTION_COUNT),
    lambda: F.try_divide("total_deficiencies_found", "inspection_count"),
)
INCIDENT_RATE = Measure(
    "incident_rate",
    (tallies.INCIDENT_COUNT, tallies.SITE_COUNT),
    lambda: F.try_divide(100 * null_if_zero("incident_count"), "site_count"),
)
RISK_SCORE = Measure(
    "risk_score",
    (tallies.OVERDUE_COUNT, tallies.ITEM_COUNT, tallies.INCIDENT_COUNT),
    _risk_score_expr,
)
KEY_MEASURES = (
    COMPLIANCE_RATE,
    OVERDUE_COUNT,
    AVG_DEFICIENCIES,
    INCIDENT_RATE,
    RISK_SCORE,
)

# Simple counts displayed alongside the key measures.
ITEM_COUNT = Measure(
    "item_count", (tallies.ITEM_COUNT,), lambda: null_if_zero("total_equipment")
)
COMPLIANT_COUNT = Measure(
    "compliant_count",
    (tallies.COMPLIANT_COUNT,),
    lambda: null_if_zero("compliant_count"),
)
INSPECTIONS_COMPLETED = Measure(
    "inspections_completed",
    (tallies.INSPECTION_COUNT,),
    lambda: null_if_zero("inspection_count"),
)


def evaluate(
    model: Model,
    measures: Sequence[Measure],
    by: Sequence[Attribute] = (),
    *,
    filters: Filters | None = None,
    grains: GroupingSets | None = None,
    statuses: Sequence[str] = (),
) -> DataFrame:
    """Evaluate the measures for each group with at least one row in any aggregated table.

    `by`, `filters` and `grains` work as in `roll_up`. An attribute is rejected unless it is
    reachable from every aggregated table; for example, the compliance rate cannot be grouped by
    technician region.

    Equipment status is a special case. Grouping by status or passing `statuses` filters the items
    and their inspections, but the compliant and overdue counts override it with their own status
    predicates. Sites and incidents are not filtered either, since they sit above equipment in the
    hierarchy.
    """
    _validate_no_status_filter(model, filters or {})
    required_tallies = list(
        dict.fromkeys(t for measure in measures for t in measure.tallies)
    )
    if statuses or any(map(_is_status_attribute, by)):
        totals_df = _aggregate_with_status_override(
            model, required_tallies, by, filters, grains, statuses
        )
    else:
        totals_df = roll_up(
            model,
            required_tallies,
            by,
            filters=filters,
            grains=grains,
            keep_orphans=True,
        )
    measure_cols = [measure.formula().alias(measure.name) for measure in measures]
    return totals_df.select(*_grouping_columns(by, grains), *measure_cols)


def _aggregate_with_status_override(
    model: Model,
    required_tallies: Sequence[Tally],
    by: Sequence[Attribute],
    filters: Filters | None,
    grains: GroupingSets | None,
    statuses: Sequence[str],
) -> DataFrame:
    required_tallies = list(dict.fromkeys([*required_tallies, tallies.ITEM_COUNT]))
    override_tallies = (tallies.COMPLIANT_COUNT, tallies.OVERDUE_COUNT)
    status_dependent = [
        t
        for t in required_tallies
        if t.table.reaches(EQUIPMENT) and t not in override_tallies
    ]
    status_independent = [
        tally for tally in required_tallies if tally not in status_dependent
    ]
    combined_filters = dict(filters or {})
    if statuses:
        combined_filters[EQUIPMENT] = F.col("status").isin(
            list(statuses)
        ) & combined_filters.get(EQUIPMENT, True)

    def aggregate_at_grain(group_cols: Sequence[str]) -> DataFrame:
        group_attrs = [attribute for attribute in by if attribute.name in group_cols]
        non_status_attrs = [
            attr for attr in group_attrs if not _is_status_attribute(attr)
        ]
        totals_df = roll_up(
            model,
            status_dependent,
            group_attrs,
            filters=combined_filters,
            keep_orphans=True,
        )
        if not status_independent:
            return totals_df
        # The status-independent counts add just one row to each group's few per-status rows.
        combined_df = union_by_name(
            [
                totals_df,
                roll_up(
                    model,
                    status_independent,
                    non_status_attrs,
                    filters=filters,
                    keep_orphans=True,
                ),
            ]
        )
        if len(non_status_attrs) == len(group_attrs):
            sum_cols = [
                F.coalesce(F.sum(t.name), F.lit(0)).alias(t.name)
                for t in required_tallies
            ]
            return combined_df.groupBy(*group_cols).agg(*sum_cols)
        window = Window.partitionBy(*_grouping_columns(non_status_attrs))
        window_totals = {
            t.name: F.coalesce(F.sum(t.name).over(window), F.lit(0))
            for t in status_independent
        }
        return combined_df.withColumns(window_totals).dropna(
            subset=tallies.ITEM_COUNT.name
        )

    if grains is None:
        return aggregate_at_grain(_grouping_columns(by))
    return union_with_label(
        "grain", {grain: aggregate_at_grain(cols) for grain, cols in grains.items()}
    )


def _grouping_columns(
    by: Sequence[Attribute], grains: GroupingSets | None = None
) -> list[str]:
    return ["grain"] * (grains is not None) + [attribute.name for attribute in by]


def _is_status_attribute(attribute: Attribute) -> bool:
    return isinstance(attribute.source, str) and attribute.source == "status"


def _validate_no_status_filter(model: Model, filters: Filters) -> None:
    """Reject equipment filters that reference `status`.

    A filter expression cannot be decomposed, so measures could not override its status predicate.
    """
    if EQUIPMENT in filters:
        model.equipment.select(filters[EQUIPMENT])
        try:
            model.equipment.drop("status").select(filters[EQUIPMENT])
        except AnalysisException:
            raise ValueError(
                "select statuses with `statuses`, not with a filter"
            ) from None
