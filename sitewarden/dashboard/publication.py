"""Publish the datasets for all three pages together, using the same slicer selections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.dashboard import measures, pages
from sitewarden.functions.compliance import COMPLIANT, OVERDUE
from sitewarden.model import Filters, Model
from sitewarden.operators.frames import explode_rows, union_with_label
from sitewarden.operators.relationships import slice_model
from sitewarden.schema import TECHNICIANS
from sitewarden.session import run_concurrently
from sitewarden.sources.parquet import write_result
from sitewarden.sources.releases import new_release


def publish(
    model: Model, output_dir: str, filters: Filters, technician_ids: Sequence[int] = ()
) -> dict[str, DataFrame]:
    """Write one dataset per visual to a new release and return the written datasets by name."""
    workload_measures = [measures.INSPECTIONS_COMPLETED, measures.AVG_DEFICIENCIES]
    technician_attrs = [TECHNICIANS["technician_id"], TECHNICIANS["full_name"]]

    def build_drillthrough() -> DataFrame:
        selected_ids = technician_ids or pages.get_top_technician_ids(model, 1, filters)
        return pages.technician_drillthrough(model, selected_ids, filters)

    builders = {
        "cards": lambda: pages.compliance_kpis(model, filters),
        "regions": lambda: pages.compliance_status_by_region(model, filters),
        "technicians": lambda: measures.evaluate(
            slice_model(model, filters), workload_measures, technician_attrs
        ),
        "drillthrough": build_drillthrough,
        "incidents": lambda: pages.incidents_by_month_severity(model, filters),
        "top_risk": lambda: pages.top_risk_accounts(model, filters=filters),
    }
    with new_release(model.spark, output_dir) as release:
        written_dfs = run_concurrently(
            model.spark,
            lambda v: write_result(builders[v](), release.published, v),
            builders,
        )
    return dict(zip(builders, written_dfs, strict=True))


def plotted_values(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the datasets into non-null plotted values by `visual`, `label` and `series`."""

    def unpivot_visual(
        visual: str, label: Column, *series: tuple[Column | str, str]
    ) -> DataFrame:
        label = label.cast("string")
        rows = [
            {
                "label": label,
                "series": F.lit(series_name),
                "value": F.col(value_col).cast("double"),
            }
            for series_name, value_col in series
        ]
        return datasets[visual].select(explode_rows(*rows)).dropna(subset="value")

    technician_label = F.coalesce(
        F.col("technician_id").cast("string"), F.lit("unknown")
    )
    specs = {
        "cards": (F.lit("all"), ("compliance_rate",) * 2, ("overdue_count",) * 2),
        "regions": (
            F.col("region"),
            (COMPLIANT, "compliant_count"),
            (OVERDUE, "overdue_count"),
        ),
        "technicians": (
            technician_label,
            ("inspections", "inspections_completed"),
            ("avg_deficiencies",) * 2,
        ),
        "drillthrough": (
            F.col("inspection_id"),
            (F.col("result"), "deficiencies_found"),
        ),
        "incidents": (F.col("incident_month"), (F.col("severity"), "incident_count")),
        "top_risk": (F.col("customer_id"), ("risk_score",) * 2),
    }
    return union_with_label(
        "visual", {name: unpivot_visual(name, *specs[name]) for name in specs}
    )
