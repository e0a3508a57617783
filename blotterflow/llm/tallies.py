"""Exact sums by 64-bit key. Each task pre-aggregates its rows and Spark merges the partial sums."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotterflow.llm.blocks import find_run_starts

KEYS_PER_SHARD = 1_500_000


@dataclass(frozen=True)
class Tally:
    """An array of keys and an ``amounts`` matrix with one row per metric and one column per key."""

    keys: np.ndarray
    amounts: np.ndarray

    @classmethod
    def count(cls, keys: np.ndarray) -> "Tally":
        unique_keys, counts = np.unique(keys, return_counts=True)
        return cls(unique_keys, counts[None])

    @classmethod
    def total(cls, tallies: Iterable["Tally"]) -> "Tally":
        """Sum one or more tallies by key, returning distinct keys in ascending order."""
        tallies = list(tallies)
        keys = np.concatenate([tally.keys for tally in tallies])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = find_run_starts(keys)
        metrics = zip(*(tally.amounts for tally in tallies), strict=True)
        sums = [
            np.add.reduceat(np.concatenate(metric)[order], starts) for metric in metrics
        ]
        return cls(keys[starts], np.stack(sums))

    @classmethod
    def of(cls, table: pa.Table) -> "Tally":
        """Build a sorted tally by grouping on a table's first column and summing the others."""
        keys, *amounts = (column.to_numpy() for column in table.columns)
        return cls.total([cls(keys, np.stack(amounts))])

    def __getitem__(self, index: np.ndarray | slice) -> "Tally":
        return Tally(self.keys[index], np.ascontiguousarray(self.amounts[:, index]))


def estimate_shard_count(n_keys: int) -> int:
    """Return the number of shards needed for each one to fit in task memory."""
    return max(-(-n_keys // KEYS_PER_SHARD), 1)


def partial_sums(tallies: Iterable[Tally]) -> Iterator[Tally]:
    """Pre-aggregate a stream of tallies, flushing at ``KEYS_PER_SHARD`` keys to bound memory."""
    buffer, n_keys = [], 0
    for tally in tallies:
        buffer.append(tally)
        n_keys += len(tally.keys)
        if n_keys >= KEYS_PER_SHARD:
            total, buffer, n_keys = Tally.total(buffer), [], 0
            yield total
    if n_keys:
        yield Tally.total(buffer)


def aggregate_tallies(
    df: DataFrame,
    tally_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Tally]],
    *amount_cols: str,
) -> DataFrame:
    """Apply ``tally_fn`` to each partition and return the sums of ``amount_cols`` by ``key``."""

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tally in partial_sums(tally_fn(batches)):
            yield pa.record_batch(
                [tally.keys, *tally.amounts], names=["key", *amount_cols]
            )

    partial_df = df.mapInArrow(
        pre_aggregate, ", ".join(f"{name} long" for name in ("key", *amount_cols))
    )
    # The rows are already pre-aggregated, so another map-side combine would save little.
    by_key = partial_df.repartition("key").groupBy("key")
    return by_key.agg(*(F.sum(name).alias(name) for name in amount_cols))
