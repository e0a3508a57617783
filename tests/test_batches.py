"""Test how rows are partitioned into blocks and shards."""

import pytest
from pyspark.sql import functions as F

from blotterflow.operators.batches import Batch, Batches
from blotterflow.operators.blocks import cache_blocks
from blotterflow.schema import FEATURES


@pytest.fixture
def rows(spark):
    """Batch 0 has 100 rows and batch 1 has 32,000. All keys are multiples of 4."""
    return spark.range(-100, 32_000).selectExpr(
        "4 * id AS key",
        "if(id < 0, 0L, 1L) AS batch_id",
        "0 AS label",
        *(f"double(id) AS {feature}" for feature in FEATURES),
    )


def n_rows(blocks) -> int:
    return blocks.agg(F.sum(F.size("label"))).first()[0]


def test_blocks_respect_size_limit_and_preserve_row_order(rows, monkeypatch):
    monkeypatch.setattr("blotterflow.operators.blocks.BLOCK_ROWS", 700)
    with cache_blocks(rows, "batch_id") as blocks:
        collected = blocks.select("batch_id", "key").collect()
    assert max(len(keys) for _, keys in collected) == 700
    flattened = [(batch_id, key) for batch_id, keys in collected for key in keys]
    assert flattened == [(int(n >= 0), 4 * n) for n in range(-100, 32_000)]
    assert not blocks.is_cached


def test_large_batch_with_evenly_spaced_keys_is_partitioned_without_skew(
    rows, monkeypatch
):
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 4)
    for small_batch, large_batch in Batches(
        rows, 1, F.col("key"), rows_per_shard=50
    ).groups():
        partition_counts_df = large_batch.training.groupBy(F.spark_partition_id()).agg(
            F.sum(F.size("label"))
        )
        sizes = [size for _, size in partition_counts_df.collect()]
        assert (len(sizes), sum(sizes)) == (4, 32_000)
        assert max(sizes) < 12_000

        combined = Batch.joining([small_batch, large_batch])
        assert combined.moments.n_rows == n_rows(combined.training) == 32_100


def test_multiple_batch_groups_do_not_add_source_scans(spark, rows):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for batch in record_batches:
            rows_read.add(len(batch))
            yield batch

    batches = Batches(rows.mapInArrow(count_rows, rows.schema), 1, F.col("key"))
    assert [n_rows(batch.training) for [batch] in batches.groups(size=1)] == [
        100,
        32_000,
    ]
    assert rows_read.value == 2 * 32_100
