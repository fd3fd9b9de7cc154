import pytest
from pyspark.sql import functions as F

from streamhealth.scratch import (
    NARROW_ROWS_PER_FILE,
    repartition_for_write,
    materialize,
)


@pytest.mark.parametrize(
    ("expected_rows", "files"), [(0, 1), (2 * NARROW_ROWS_PER_FILE, 3)]
)
def test_small_result_is_written_to_few_files_without_losing_rows(
    spark, many_partitions, expected_rows, files
):
    df = spark.range(1000).repartition(100, F.col("id"))
    materialized_df = materialize(repartition_for_write(df, expected_rows))
    assert len(materialized_df.inputFiles()) == files
    assert sorted(row.id for row in materialized_df.collect()) == list(range(1000))


def test_skips_repartition_for_large_result(spark, many_partitions):
    df = spark.range(1000)
    assert repartition_for_write(df, 50 * NARROW_ROWS_PER_FILE) is df


def test_skips_repartition_when_partition_count_is_low(spark):
    df = spark.range(1000)
    assert repartition_for_write(df, 1000) is df
