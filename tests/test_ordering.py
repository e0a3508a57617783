"""Tests for row numbering and batch range boundaries."""

import pytest
from pyspark.sql import functions as F
from blotterflow.operators.ordering import compute_batch_boundaries, number_rows
from blotterflow.plans.catalog import JOBS
from blotterflow.sinks.paths import SharedPath


def test_large_group_is_numbered_across_multiple_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(30_000).selectExpr(
        "if(id < 100, 'small', 'large') AS side", "-id AS rank"
    )
    with number_rows(df, ["side"], ["rank"]) as numbered_df:
        assert (
            numbered_df.where(
                "row_index != rank + if(side = 'small', 99, 29999)"
            ).count()
            == 0
        )
        partition_counts = (
            numbered_df.groupBy(F.spark_partition_id()).count().toPandas()
        )
        temp_files = numbered_df.inputFiles()
    assert not any(SharedPath(spark, file).exists() for file in temp_files)
    assert partition_counts["count"].sum() == 30_000
    assert partition_counts["count"].max() < 10_000


def test_batch_boundaries_are_independent_of_batch_size(spark):
    df = spark.range(1_000).selectExpr("10 * least(id, 5) AS batch_id")
    assert compute_batch_boundaries(df, n_runs=2) == [20]
    assert compute_batch_boundaries(df, n_runs=3) == [10, 30]
    assert compute_batch_boundaries(df.limit(0), n_runs=2) == []
