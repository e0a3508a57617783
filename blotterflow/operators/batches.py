"""Partition labelled rows for incremental, batch-by-batch training."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate, batched, chain, islice
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotterflow.models.moments import Moments
from blotterflow.operators.blocks import cache_blocks
from blotterflow.operators.statistics import BatchSummaries, BatchSummary
from blotterflow.schema import FEATURES
from blotterflow.sinks.paths import scratch_folder

BATCHES_PER_SHUFFLE = 32

MIN_ROWS_PER_TASK = 6_000
MOST_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Batch:
    """A batch's training and holdout blocks, with the per-class moments of its training rows."""

    batch_id: int
    moments: Moments
    n_holdout: int
    _shared_blocks: DataFrame
    _first_id: int

    @classmethod
    def joining(cls, batches: Sequence["Batch"]) -> "Batch":
        """Merge consecutive batches from one group into a single batch with the last batch's id."""
        first, last = batches[0], batches[-1]
        moments = sum((batch.moments for batch in batches[1:]), first.moments)
        n_holdout = sum(batch.n_holdout for batch in batches)
        return replace(
            first, batch_id=last.batch_id, moments=moments, n_holdout=n_holdout
        )

    @cached_property
    def training(self) -> DataFrame:
        return self._side("NOT is_holdout")

    @cached_property
    def holdout(self) -> DataFrame:
        return self._side("is_holdout")

    @property
    def n_classes(self) -> int:
        return len(self.moments.counts)

    def _side(self, condition: str) -> DataFrame:
        in_batch = f"batch_id BETWEEN {self._first_id} AND {self.batch_id}"
        return self._shared_blocks.where(f"{in_batch} AND {condition}")


class Batches:
    """The batches of ``df`` in ascending ``batch_id`` order. The ``is_holdout`` column is optional.

    ``row_key`` is a unique integer key. With ``rows_per_shard``, a batch of n training rows is
    split into ``ceil(n / rows_per_shard)`` shards by ``row_key`` modulo that number, and each shard
    is sorted by ``row_key``. Sharding therefore depends on the data and not on the cluster.
    One shuffle covers many batches and distributes each of them, however large, across all tasks.
    Without ``rows_per_shard`` there is no shuffle.
    """

    def __init__(
        self,
        df: DataFrame,
        n_classes: int,
        row_key: Column,
        rows_per_shard: int | None = None,
    ):
        self.summaries = BatchSummaries(df, n_classes)
        if "is_holdout" not in df.columns:
            df = df.withColumn("is_holdout", F.lit(False))
        self._rows = df.select(
            "batch_id", "is_holdout", row_key.alias("row_key"), "label", *FEATURES
        )
        self._rows_per_shard = rows_per_shard

    def __iter__(self) -> Iterator[Batch]:
        return chain.from_iterable(self.groups())

    def groups(self, size: int | None = None) -> Iterator[list[Batch]]:
        """Yield groups of batches that share a shuffle, each cached until the next is requested."""
        size = size or BATCHES_PER_SHUFFLE
        with self._by_batch(size) as source_df:
            for group in batched(self.summaries, size):
                first_id, last_id = group[0].batch_id, group[-1].batch_id
                group_df = source_df.where(F.col("batch_id").between(first_id, last_id))
                if self._rows_per_shard is not None:
                    group_df = self._sharded(group_df, group)
                with cache_blocks(
                    group_df, "batch_id", "is_holdout", eager=True
                ) as blocks:
                    yield [
                        Batch(*summary, blocks, summary.batch_id) for summary in group
                    ]

    @contextmanager
    def _by_batch(self, group_size: int) -> Iterator[DataFrame]:
        """Yield the rows, staged by batch if there are several groups so each reads only its own."""
        if next(islice(self.summaries, group_size, None), None) is None:
            yield self._rows
            return
        with scratch_folder(self._rows.sparkSession) as staging_dir:
            staging_dir.publish_parquet("rows", self._rows, "batch_id")
            yield (staging_dir / "rows").read_parquet(self._rows.schema)

    def _sharded(self, df: DataFrame, group: Sequence[BatchSummary]) -> DataFrame:
        """Add a ``shard`` column, numbered consecutively across batches, and repartition by it."""
        batch_ids = F.lit([batch.batch_id for batch in group])

        def lookup_by_batch(values: list[int]) -> Column:
            return F.try_element_at(
                F.map_from_arrays(batch_ids, F.lit(values)), "batch_id"
            )

        shard_counts = [
            max(1, ceil(batch.moments.n_rows / self._rows_per_shard)) for batch in group
        ]
        shard = lookup_by_batch([0, *accumulate(shard_counts[:-1])]) + F.pmod(
            "row_key", lookup_by_batch(shard_counts)
        )
        n_tasks = _compute_num_tasks(
            group, df.sparkSession.sparkContext.defaultParallelism
        )
        return (
            df.withColumn("shard", shard)
            .repartition(n_tasks, "shard")
            .sortWithinPartitions("shard", "row_key")
        )


def _compute_num_tasks(group: Sequence[BatchSummary], n_cores: int) -> int:
    """Return the number of cores the largest batch can use times the waves needed for all rows."""
    batch_sizes = [batch.moments.n_rows + batch.n_holdout for batch in group]
    tasks_per_wave = min(n_cores, ceil(max(batch_sizes) / MIN_ROWS_PER_TASK))
    return tasks_per_wave * ceil(
        sum(batch_sizes) / (tasks_per_wave * MOST_ROWS_PER_TASK)
    )
