"""Row numbering and top-N selection that scale to groups of any size."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotterflow.frames import broadcast_if_small
from blotterflow.sinks.paths import scratch_folder


def top_n_per_group(
    rows: DataFrame, n: int, group_col: str, order: Sequence[str]
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``row_no``.

    Spark also applies the limit on the map side, so a task shuffles at most ``n`` rows per group.
    """
    return rows.withColumn("row_no", _row_number(group_col, order)).where(
        F.col("row_no") <= n
    )


@contextmanager
def number_rows(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str]
) -> Iterator[DataFrame]:
    """Add a zero-based ``row_index`` per group, or across all rows, following a unique ``order``.

    A window would sort a whole group in one task. Instead, the rows are range-partitioned and each
    partition is offset by the group's row count in earlier partitions. Range boundaries are
    sampled, so the partitions are materialised until the context exits: a recomputed partition
    could contain different rows from those that were counted.
    """
    group_key = F.struct(*groups) if groups else F.lit(0)
    sorted_df = (
        rows.repartitionByRange(*groups, *order)
        .sortWithinPartitions(*groups, *order)
        .withColumn("_group", group_key)
        .withColumns(
            {"_range": F.spark_partition_id(), "_seat": F.monotonically_increasing_id()}
        )
    )
    n_preceding = F.sum("n").over(
        Window.partitionBy("_group").orderBy("_range")
    ) - F.col("n")
    with scratch_folder(rows.sparkSession) as temp_dir:
        temp_dir.publish_parquet("ranges", sorted_df)
        sorted_df = (temp_dir / "ranges").read_parquet(sorted_df.schema)
        offsets_df = (
            sorted_df.groupBy("_group", "_range")
            .agg(F.count("*").alias("n"), F.min("_seat").alias("first_seat"))
            .select(
                "_group", "_range", (n_preceding - F.col("first_seat")).alias("_offset")
            )
        )
        joined_df = sorted_df.join(broadcast_if_small(offsets_df), ["_group", "_range"])
        yield joined_df.select(
            *rows.columns, (F.col("_seat") + F.col("_offset")).alias("row_index")
        )


def equal_width_bucket(rows: DataFrame, key: str, n_buckets: int) -> Column:
    """Return the zero-based bucket of an integer ``key`` among ``n_buckets`` of equal width."""
    min_key, max_key = (
        bound or 0 for bound in rows.agg(F.min(key), F.max(key)).first()
    )
    width = (max_key - min_key) // n_buckets + 1
    return F.expr(f"({key} - ({min_key})) DIV {width}")


def compute_batch_boundaries(rows: DataFrame, n_runs: int) -> list[int]:
    """Return the batch ids after which to split into at most ``n_runs`` runs of similar length."""
    quantiles = [i / n_runs for i in range(1, n_runs)]
    batch_ids_df = rows.select("batch_id").distinct()
    [boundaries] = batch_ids_df.agg(F.percentile_approx("batch_id", quantiles)).first()
    return sorted(set(boundaries or ()))


def _row_number(group_col: str, order: Sequence[str]) -> Column:
    return F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
