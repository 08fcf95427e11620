"""Test the physical plan properties that jobs need to scale to large, skewed data."""

import itertools
import re

import pytest
from pyspark.sql import functions as F

from sitewarden import Model
from sitewarden.catalog import discover_entry_points
from sitewarden.learning.topics import count_normalized_notes
from sitewarden.plans import consolidation
from sitewarden.schema import INSPECTIONS
from sitewarden.sources.releases import ReleaseRejectedError
from tests.support import get_executed_plan

JOBS = discover_entry_points()


@pytest.fixture(scope="module")
def skewed(spark, larger_sample, tmp_path_factory):
    """Sample with a third of equipment overdue at one site and a third of inspections duplicates."""
    model = Model.read(spark, larger_sample)

    def with_skew(df, **hot_values):
        is_hot = F.col(df.columns[0]) % 3 == 0
        skewed_cols = {
            name: F.when(is_hot, value).otherwise(df[name])
            for name, value in hot_values.items()
        }
        return df.withColumns(skewed_cols)

    hot_inspection = model.inspections.drop("inspection_id", "notes").first().asDict()
    model = model.replace(
        equipment=with_skew(model.equipment, site_id=1, status="Overdue"),
        inspections=with_skew(model.inspections, **hot_inspection),
    )
    folder = str(tmp_path_factory.mktemp("skewed"))
    model.write(folder)
    return folder


@pytest.fixture(autouse=True)
def like_a_cluster(configure):
    """Disable automatic broadcast joins to simulate large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize(
    ("name", "hot_key"),
    [
        ("overdue_equipment", "site_id"),
        ("with_dimensions", "site_id"),
        ("with_dimensions", "equipment_id"),
        ("with_dimensions", "technician_id"),
        ("dq_violations", "inspection_date"),
        ("inspection_conflicts", "inspection_date"),
    ],
)
def test_row_level_joins_salt_a_hot_key(spark, skewed, name, hot_key):
    assert re.search(
        rf"Exchange .*{hot_key}.*_lane", get_executed_plan(JOBS[name](spark, skewed))
    )


@pytest.mark.parametrize(
    "name",
    [
        "compliance_by_region",
        "technician_performance",
        "incident_trends",
        "top_risk_sites",
    ],
)
def test_fact_table_is_partially_aggregated_before_shuffle(spark, skewed, name):
    plan_lines = get_executed_plan(JOBS[name](spark, skewed)).splitlines()
    is_fact_scan = re.compile(r"FileScan.*(status|result|severity)#").search
    scan_index = next(i for i, line in enumerate(plan_lines) if is_fact_scan(line))
    shuffle_index = max(i for i in range(scan_index) if "Exchange" in plan_lines[i])
    assert "partial_sum" in plan_lines[shuffle_index + 1]


def test_top_n_limit_is_applied_before_shuffle(spark, skewed):
    per_province_plan = get_executed_plan(JOBS["top_risk_sites"](spark, skewed))
    assert re.search(r"WindowGroupLimit .* 10, Partial", per_province_plan)
    assert "TakeOrderedAndProject(limit=10" in get_executed_plan(
        JOBS["top_risk_accounts"](spark, skewed)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, skewed):
    assert "EqualTo(status,Overdue)" in get_executed_plan(
        JOBS["overdue_equipment"](spark, skewed)
    )
    assert "In(technician_id" in get_executed_plan(
        JOBS["technician_drillthrough"](spark, skewed)
    )
    assert "notes#" not in get_executed_plan(JOBS["customer_scorecard"](spark, skewed))


def test_csv_line_is_parsed_only_once(spark, sample):
    assert (
        get_executed_plan(JOBS["csv_scan"](spark, sample)).count("regexp_extract_all")
        == 1
    )


@pytest.mark.parametrize(
    ("name", "most"), [("avg_deficiencies", 9), ("technician_workload", 10)]
)
def test_customer_served_by_all_technicians_is_salted(
    spark, tables, configure, name, most
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    keys = range(1, 9001)
    folder = tables(
        customers=[{}],
        technicians=[{}] * 9000,
        sites=[{}] * 9000,
        equipment=[{"site_id": key} for key in keys],
        inspections=[{"equipment_id": key, "technician_id": key} for key in keys],
    )
    exchanges = re.findall(
        r"Exchange (.*)", get_executed_plan(JOBS[name](spark, folder))
    )
    assert len(exchanges) <= most
    assert [
        "_lane" in exchange for exchange in exchanges if "customer_id" in exchange
    ] == [True, True]


def test_hot_equipment_key_is_salted_even_when_all_notes_are_distinct(spark, tables):
    # The notes are synthetic.
    texts = ("".join(letters) for letters in itertools.product("abcdefghijk", repeat=4))
    notes = [
        {"equipment_id": n if n % 3 else 1, "notes": text}
        for n, text in enumerate(texts)
    ]
    model = Model.read(spark, tables(equipment=[{}] * len(notes), inspections=notes))
    assert re.search(
        r"Exchange .*equipment_id.*_lane",
        get_executed_plan(count_normalized_notes(model)),
    )


def test_compliance_overview_scans_equipment_once(spark, sample):
    plan = get_executed_plan(JOBS["compliance_overview"](spark, sample))
    assert len(re.findall("FileScan.*status#", plan)) == 1


@pytest.fixture
def tasks(spark, skewed, small_tasks):
    """Lower the rows-per-task target and return the minimum task count for the inspections."""
    min_tasks = 2 * spark.sparkContext.defaultParallelism + 9
    row_count = Model.read(spark, skewed).inspections.count()
    small_tasks(row_count // min_tasks)
    return min_tasks


def fixed_shuffle_partition_counts(plan, key):
    """Return the partition counts of the shuffles on `key` that AQE does not coalesce."""
    return [
        int(n)
        for n in re.findall(rf"Exchange .*{key}.*, (\d+)\), REPARTITION_BY_NUM", plan)
    ]


def test_consolidation_key_check_partitions_scale_with_row_count(spark, skewed, tasks):
    violations_df = consolidation._count_key_violations(
        Model.read(spark, skewed).inspections, INSPECTIONS, {}
    )
    [num_partitions] = fixed_shuffle_partition_counts(
        get_executed_plan(violations_df), "inspection_id"
    )
    assert num_partitions >= tasks


def test_key_validation_reports_duplicate_keys_and_only_new_orphans(spark, tables):
    sites = [{"customer_id": key} for key in (8, 1, 9, 9, None)]
    customers = [{"customer_id": key} for key in (1, 1, None)]
    model = Model.read(spark, tables(customers=customers, sites=sites))
    key_map = spark.range(2, 6).selectExpr("'sites' AS table_name", "id AS new_id")
    issues = {"repeated customer_id": 2, "unknown customer_id in sites": 3}
    with pytest.raises(ReleaseRejectedError, match=re.escape(str(issues))):
        consolidation._validate_key_integrity(model, key_map)


@pytest.mark.parametrize(
    "name", ["inspection_intervals", "failure_episodes", "compliance_history"]
)
def test_equipment_history_partitions_scale_with_row_count(spark, skewed, tasks, name):
    [num_partitions] = fixed_shuffle_partition_counts(
        get_executed_plan(JOBS[name](spark, skewed)), "equipment_id"
    )
    assert num_partitions >= tasks


def test_site_timeline_partitions_scale_with_row_count(spark, skewed, tasks):
    [num_partitions] = fixed_shuffle_partition_counts(
        get_executed_plan(JOBS["compliance_at_incident"](spark, skewed)), "site_id"
    )
    assert num_partitions >= tasks


def test_primary_key_audit_partitions_scale_with_row_count(spark, larger_sample, tasks):
    [num_partitions] = fixed_shuffle_partition_counts(
        get_executed_plan(JOBS["audit_primary_keys"](spark, larger_sample)), "key"
    )
    assert num_partitions >= tasks


@pytest.mark.parametrize(("name", "shuffles"), [("dq_violations", 3), ("dq_suite", 1)])
def test_duplicate_check_partitions_scale_with_row_count(
    spark, skewed, tasks, name, shuffles
):
    partition_counts = fixed_shuffle_partition_counts(
        get_executed_plan(JOBS[name](spark, skewed)), "inspection_date"
    )
    assert len(partition_counts) == shuffles and min(partition_counts) >= tasks
