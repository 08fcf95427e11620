import pytest
from pyspark.sql import functions as F

from sitewarden.schema import CSV_LINES
from sitewarden.sources.parquet import read_on_all_cores, read_table, write_table
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


def test_read_on_all_cores_repartitions_only_tables_with_few_splits(
    spark, sample, tmp_path
):
    num_cores = spark.sparkContext.defaultParallelism
    if num_cores < 3:
        pytest.skip("one split already keeps half of the cores busy")
    source_df, repartitioned_df = (
        read(spark, sample, CSV_LINES) for read in (read_table, read_on_all_cores)
    )
    assert (
        len(set(collect_sorted_rows(repartitioned_df.select(F.spark_partition_id()))))
        == num_cores
    )
    assert_same_rows(
        collect_sorted_rows(repartitioned_df), collect_sorted_rows(source_df)
    )

    write_table(repartitioned_df, str(tmp_path), CSV_LINES)
    assert "Exchange" not in get_executed_plan(
        read_on_all_cores(spark, str(tmp_path), CSV_LINES)
    )
