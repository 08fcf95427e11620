import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sitewarden import Model, tallies
from sitewarden.operators.combining import aggregate_skewed_groups
from sitewarden.operators.components import connected_components
from sitewarden.operators.groups import join_groups
from sitewarden.operators.ordering import (
    SLICE_ID,
    add_row_numbers,
    assign_range_slices,
    cross_join_values,
)
from sitewarden.operators.range_join import join_within_days
from sitewarden.operators.relationships import with_dimensions
from sitewarden.operators.rollup import roll_up, with_totals
from sitewarden.operators.salting import SaltedJoin, SizedShuffleJoin, find_hot_keys
from sitewarden.schema import CUSTOMERS, INCIDENTS, SITES, TECHNICIANS
from tests.support import (
    get_executed_plan,
    reference_connected_components,
    collect_sorted_rows,
)


@pytest.fixture
def lopsided(spark):
    """Return 3,000 skewed rows: a third on one key, a third with a null key, the rest in small groups."""
    group_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 200 END AS group"
    return spark.range(3000).selectExpr("id", group_expr, "hash(id) % 7 AS weight")


@pytest.mark.parametrize("within", [[], ["group"]])
def test_add_row_numbers_matches_window_functions(lopsided, many_partitions, within):
    sort_keys = [F.desc("weight"), "id"]
    window = Window.partitionBy(*within)
    numbered_df = add_row_numbers(
        lopsided, "n", sort_keys, within=within, start=5, size="size"
    )
    expected_df = lopsided.select(
        "id", F.row_number().over(window.orderBy(*sort_keys)) + 4
    )
    assert collect_sorted_rows(numbered_df, "id", "n") == collect_sorted_rows(
        expected_df
    )
    assert collect_sorted_rows(numbered_df, "id", "size") == collect_sorted_rows(
        lopsided, "id", F.count("*").over(window)
    )


def test_hot_key_is_spread_across_range_slices(lopsided, many_partitions):
    sliced_df = assign_range_slices(lopsided, ["group", "id"]).where("group = -1")
    assert (
        max(
            count
            for _, count in collect_sorted_rows(sliced_df.groupBy(SLICE_ID).count())
        )
        < 600
    )


def test_join_groups_matches_null_keys(lopsided):
    joined_df = join_groups(lopsided, lopsided.groupBy("group").count(), ["group"])
    assert joined_df.columns == ["id", "group", "weight", "count"]
    assert (
        collect_sorted_rows(joined_df.where("group IS NULL"), "count")
        == [(1000,)] * 1000
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_unsalted_join(
    spark, lopsided, many_partitions, how, match_nulls
):
    lookup_df = spark.range(-1, 100).selectExpr(
        "int(nullif(id, 7)) AS group", "id * 2 AS label"
    )
    salted_df = SaltedJoin(lopsided, ["group"], match_nulls=match_nulls)(
        lopsided, lookup_df, how
    )
    expected_df = (join_groups if match_nulls else type(lookup_df).join)(
        lopsided, lookup_df, ["group"], how
    )
    assert salted_df.columns == expected_df.columns
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(expected_df)


def test_salted_join_distributes_hot_and_null_keys_without_aqe(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    df = spark.range(90_000).selectExpr(
        "id", "nullif(if(id % 3 = 2, id, id % 3), 0) AS key"
    )
    lookup_df = (
        spark.range(90_000).selectExpr("id AS key", "-id AS label").hint("merge")
    )
    joined_df = SaltedJoin(df, ["key"])(df, lookup_df, "left")
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert len(partition_sizes) == 32
    assert max(partition_sizes) < 0.1 * sum(partition_sizes)


def test_hot_key_threshold_scales_with_partition_size_and_allows_many_keys(
    spark, configure
):
    keys_df = spark.range(1_500_000).selectExpr("id % 150")
    assert find_hot_keys(keys_df) == {}
    configure({"spark.sql.shuffle.partitions": "100"})
    assert sorted(find_hot_keys(keys_df)) == list(range(150))


def test_hot_keys_are_cached_until_input_files_change(spark, out):
    def get_hot_keys():
        return find_hot_keys(spark.read.parquet(out).select("key"))

    for key in (1, 2):
        spark.range(9000).selectExpr("id", f"{key} AS key").write.parquet(
            out, mode="overwrite"
        )
        assert get_hot_keys() is get_hot_keys()
        assert get_hot_keys() == {key: 1}


def test_cross_join_values_returns_cartesian_product(spark, many_partitions):
    df = spark.range(2)
    values_df = spark.range(20).toDF("value")
    assert collect_sorted_rows(cross_join_values(df, values_df)) == [
        (a, b) for a in range(2) for b in range(20)
    ]
    assert cross_join_values(df, values_df.limit(0)).isEmpty()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    randrange = random.Random(1).randrange
    chain_edges = [(n, n + 1) for n in range(-500, -1)]
    star_edges = [(n, 999) for n in range(500, 999)]
    random_edges = [(randrange(400), randrange(400)) for _ in range(250)]
    edges = [
        edge for edge in chain_edges + star_edges + random_edges if edge[0] != edge[1]
    ]
    edges_df = spark.createDataFrame(
        [*edges, (2000, 2000)], "node long, neighbour long"
    )
    assert dict(
        collect_sorted_rows(connected_components(edges_df))
    ) == reference_connected_components(edges)


@pytest.mark.parametrize("block_rows", [3, 1000])
def test_join_within_days_matches_filtered_join(spark, many_partitions, block_rows):
    def make_events(prefix):
        return spark.range(400).selectExpr(
            f"id AS {prefix}_id",
            "nullif(greatest(id % 6, 2), 5) AS site",
            f"date_add(DATE '1969-12-01', pmod(hash(id, '{prefix}'), 80)) AS {prefix}_on",
        )

    left_df = make_events("a")
    right_df = make_events("b")
    joined_df = join_within_days(
        left_df, right_df, "site", "a_on", "b_on", 9, block_rows
    )
    expected_df = left_df.join(right_df, "site").where(
        "datediff(b_on, a_on) BETWEEN 0 AND 9"
    )
    assert collect_sorted_rows(joined_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def test_with_totals_avoids_fan_out_between_fact_tables(spark, tables):
    folder = tables(
        customers=[{}, {}], sites=[{}], equipment=[{}] * 3, incidents=[{}] * 2
    )
    aggregates = [tallies.ITEM_COUNT, tallies.INCIDENT_COUNT]
    totals_df = with_totals(Model.read(spark, folder), CUSTOMERS, aggregates)
    columns = ["customer_id", "total_equipment", "incident_count"]
    assert collect_sorted_rows(totals_df, *columns) == [(1, 3, 2), (2, 0, 0)]


def test_rejects_invalid_join_paths_and_unknown_columns(spark, empty):
    model = Model.read(spark, empty)
    with pytest.raises(ValueError, match="does not lead to technicians"):
        roll_up(model, [tallies.ITEM_COUNT], [TECHNICIANS["region"]])
    with pytest.raises(ValueError, match="not an ancestor"):
        with_dimensions(model, SITES, [INCIDENTS["severity"]])
    with pytest.raises(KeyError, match="no column"):
        roll_up(model, [tallies.ITEM_COUNT], [SITES["region"]])


@pytest.mark.parametrize("spread_by", [[], ["group"]])
def test_aggregate_skewed_groups_matches_group_by(
    lopsided, many_partitions, small_tasks, spread_by
):
    df = lopsided.withColumn("count", F.lit(1))
    group_keys = ["group", "weight"]
    small_tasks(30)
    aggregated_df = aggregate_skewed_groups(
        df, group_keys, {"count": F.sum, "id": F.min}, spread_by=spread_by
    )
    assert collect_sorted_rows(aggregated_df) == collect_sorted_rows(
        df.groupBy(group_keys).agg(F.count("*"), F.min("id"))
    )
    assert aggregated_df.rdd.getNumPartitions() >= 100
    assert "Union" in get_executed_plan(aggregated_df)


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_null_safe_sized_shuffle_join_matches_join_groups(
    lopsided, many_partitions, how
):
    join_keys = ["group", "weight"]
    groups_df = lopsided.groupBy(join_keys).count().where("count > 1")
    joined_df = SizedShuffleJoin(lopsided, join_keys, match_nulls=True)(
        lopsided, groups_df, how
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        join_groups(lopsided, groups_df, join_keys, how)
    )
