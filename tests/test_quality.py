import math
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean

import pytest

from sitewarden import Model
from sitewarden.quality import audits, duplicates, queries
from sitewarden.schema import TABLES
from tests.support import (
    reference_connected_components,
    copy_tables_reordered,
    collect_sorted_rows,
    sql_rows,
)


def test_three_duplicates_count_as_one_issue_and_three_violations(spark, tables):
    folder = tables(
        technicians=[{}], inspections=[{}, {}, {"notes": "x"}, {"result": "pass"}]
    )
    assert (
        dict(collect_sorted_rows(queries.dq_suite(spark, folder)))[
            "Duplicate Inspections"
        ]
        == 1
    )
    assert collect_sorted_rows(queries.dq_violations(spark, folder), "row_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_primary_key_audit_runs_without_csv_export(spark, tables):
    folder = tables(sites=[{"site_id": key} for key in (1, 1, 1, 2, None)])
    audit = audits.check_primary_keys(Model.read(spark, folder)).where(
        "table_name = 'sites'"
    )
    assert collect_sorted_rows(audit) == [("sites", 5, 1, 1, 2, 0)]


def test_dedupe_keeps_lowest_id_and_removes_all_duplicates(spark, awkward, out):
    queries.dedupe_inspections(spark, awkward, out)
    window_spec = "PARTITION BY equipment_id, technician_id, inspection_date, result"
    rows = sql_rows(
        awkward, f"SELECT *, min(inspection_id) OVER ({window_spec}) FROM inspections"
    )
    deduplicated_df = spark.read.parquet(f"{out}/inspections.parquet")
    removed_df = spark.read.parquet(f"{out}/removed_inspections.parquet")
    assert collect_sorted_rows(deduplicated_df) == [
        row[:-1] for row in rows if row[0] == row[-1]
    ]
    assert (
        collect_sorted_rows(removed_df)
        == [row for row in rows if row[0] != row[-1]]
        != []
    )
    assert queries.dedupe_inspections(spark, out).isEmpty()


def within_one_edit(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def clusters_by_brute_force(data_dir):
    customers = [
        (key, region, normalized)
        for key, name, _, region, _ in sql_rows(data_dir, "FROM customers")
        if (
            normalized := "".join(
                c for c in (name or "").lower() if c.isalpha() or c.isdecimal()
            )
        )
    ]
    edges = [(key, key) for key, _, _ in customers] + [
        (a[0], b[0])
        for a, b in combinations(customers, 2)
        if a[1] == b[1] and within_one_edit(a[2], b[2])
    ]
    clusters = reference_connected_components(edges)
    sizes = Counter(clusters.values())
    return sorted((key, cluster, sizes[cluster]) for key, cluster in clusters.items())


def test_customer_clusters_match_brute_force_reference(
    spark, data_dir, many_partitions
):
    clusters = queries.duplicate_customer_clusters(spark, data_dir)
    assert collect_sorted_rows(clusters) == clusters_by_brute_force(data_dir)


def test_customer_clusters_are_transitive_and_exclude_transpositions(spark, tables):
    names = ["z" * length for length in range(70, 10, -1)] + [
        "form",
        "from",
        "𠀀𠀁c",
        "𠀀c",
    ]
    folder = tables(customers=[{"customer_name": name} for name in names])
    clusters = collect_sorted_rows(queries.duplicate_customer_clusters(spark, folder))
    assert {row[1:] for row in clusters} == {(1, 60), (61, 1), (62, 1), (63, 2)}


@pytest.mark.parametrize("block_length", [1, 3, 512])
def test_customer_clusters_find_edits_on_either_side_of_a_block_boundary(
    spark, tables, monkeypatch, block_length
):
    monkeypatch.setattr(duplicates, "_BLOCK_LENGTH", block_length)
    name, customers = "abcdef", []
    edits = [
        (pos, removed, added)
        for pos in range(7)
        for removed in range(3)
        for added in range(3)
    ]
    for pos, removed, added in edits:
        edited = name[:pos] + "x" * added + name[pos + removed :]
        region = f"{pos} {removed} {added}"
        customers += [
            {"customer_name": text, "region": region} for text in (name, edited)
        ]
    folder = tables(customers=customers)
    clusters = queries.duplicate_customer_clusters(spark, folder)
    assert collect_sorted_rows(clusters) == clusters_by_brute_force(folder)


def test_customer_clusters_do_not_truncate_long_names(spark, tables):
    names = ["ab" * 20_000 + suffix for suffix in ("", "x", "yyy")]
    folder = tables(customers=[{"customer_name": name} for name in names])
    clusters = queries.duplicate_customer_clusters(spark, folder)
    assert collect_sorted_rows(clusters) == [(1, 1, 2), (2, 1, 2), (3, 3, 1)]


def test_customer_merge_reassigns_child_rows_to_lowest_id_in_cluster(
    spark, awkward, out
):
    merge_log_df = queries.merge_duplicate_customers(spark, awkward, out)
    merged_into = {
        key: min_id
        for key, min_id, _ in clusters_by_brute_force(awkward)
        if key != min_id
    }
    assert (
        dict(collect_sorted_rows(merge_log_df, "customer_id", "merged_into"))
        == merged_into
        != {}
    )
    survivors = [
        row for row in sql_rows(awkward, "FROM customers") if row[0] not in merged_into
    ]
    assert sql_rows(out, "FROM customers") == survivors
    for table, count_col in [
        ("sites", "sites_moved"),
        ("training_sessions", "sessions_moved"),
    ]:
        rows = sql_rows(awkward, f"FROM {table}")
        assert sql_rows(out, f"FROM {table}") == [
            (k, merged_into.get(c, c), *r) for k, c, *r in rows
        ]
        counts = Counter(row[1] for row in rows)
        assert dict(collect_sorted_rows(merge_log_df, "customer_id", count_col)) == {
            key: counts[key] for key in merged_into
        }


def test_code_spelling_repair_passes_audit_and_preserves_other_data(
    spark, awkward, out
):
    queries.repair_code_spellings(spark, awkward, out)
    assert queries.audit_code_spellings(spark, out).isEmpty()
    for table in TABLES:
        normalized_cols = [
            f"lower(trim({f.name}))" if f.is_code else f.name for f in table.fields
        ]
        query = f"SELECT {', '.join(normalized_cols)} FROM {table.name}"
        assert sql_rows(out, query) == sql_rows(awkward, query)


def test_column_profile_is_exact_except_for_approx_distinct_counts(spark, data_dir):
    profile = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_column_profile(spark, data_dir))
    }
    assert len(profile) == 40
    for table in TABLES:
        rows = sql_rows(data_dir, f"FROM {table.name}")
        for index, field in enumerate(table.fields):
            values = [row[index] for row in rows if row[index] is not None]
            dates = values * field.is_date
            strings = values * field.is_text
            count, nulls, distinct, min_date, max_date, max_length = profile[
                table.name, field.name
            ]
            assert (count, nulls) == (len(rows), len(rows) - len(values))
            assert abs(distinct - len(set(values))) <= 0.03 * len(set(values))
            assert (min_date, max_date) == (
                min(dates, default=None),
                max(dates, default=None),
            )
            assert max_length == max(map(len, strings), default=None)


def test_audit_sample_has_exact_size_per_stratum_and_is_unbiased(
    spark, data_dir, many_partitions
):
    strata = defaultdict(list)
    sampled_ids = defaultdict(list)
    keys_query = "SELECT technician_id, result, inspection_id FROM inspections"
    for technician, result, key in sql_rows(data_dir, keys_query):
        strata[technician, result].append(key)
    positions = []
    sample = collect_sorted_rows(queries.inspection_audit_sample(spark, data_dir))
    for technician, result, draw_no, key, size in sample:
        stratum_ids = strata[technician, result]
        sampled_ids[technician, result].append(key)
        assert (draw_no, size) == (
            len(sampled_ids[technician, result]),
            len(stratum_ids),
        )
        positions.append((stratum_ids.index(key) + 0.5) / size)
    for stratum, stratum_ids in strata.items():
        assert len(sampled_ids[stratum]) == math.ceil(len(stratum_ids) / 50)
        assert sampled_ids[stratum] == sorted(set(sampled_ids[stratum]))
    assert not positions or abs(fmean(positions) - 0.5) < 2 / math.sqrt(len(positions))


def test_audit_sample_depends_on_the_seed_but_not_on_row_order(
    spark, awkward, tmp_path
):
    sample = collect_sorted_rows(queries.inspection_audit_sample(spark, awkward))
    assert (
        collect_sorted_rows(
            queries.inspection_audit_sample(
                spark, copy_tables_reordered(awkward, tmp_path)
            )
        )
        == sample
    )
    assert (
        collect_sorted_rows(queries.inspection_audit_sample(spark, awkward, seed=7))
        != sample
    )
