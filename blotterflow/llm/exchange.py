"""Distributed exchange clustering for class bigram models (Kneser and Ney, 1993).

Units, which represent words, are partitioned into slices along with their bigram counts. In each
step, every slice greedily reassigns some of its units, one at a time, to the class that most
increases the likelihood, and Spark then recounts the class bigrams (Uszkoreit and Brants, 2008).
Unit 0 is the text boundary and is always the only member of class 0.

Each task streams its slices and keeps a bounded number of their counts in memory. Slices do not see
each other's moves, so those in memory are processed together with vectorized array operations.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotterflow.llm.blocks import (
    to_binary_array,
    lengths_to_offsets,
    find_run_starts,
    mix64,
)
from blotterflow.llm.tallies import Tally, partial_sums
from blotterflow.llm.workspace import (
    Workspace,
    use_small_batches,
    use_small_parquet_pages,
)

UNIT_BITS = 31

_UNITS_PER_SLICE = 256
_TARGET_SLICES = 127
_NEIGHBOUR_MASK = 2**UNIT_BITS - 1
_MIN_GAIN = 1e-9
_MAX_CELLS_PER_BATCH = 3_000_000
_NEIGHBOURS_DDL = "part long, sides binary, sizes binary, others binary, counts binary"


@dataclass(frozen=True)
class Clustering:
    """The class assignment of each unit and the resulting class bigram counts."""

    classes: np.ndarray
    bigrams: np.ndarray

    def log_likelihood(self) -> float:
        """Return the class-dependent part of the training log-likelihood."""
        return float(
            _x_log_x(self.bigrams).sum() - 2 * _x_log_x(self.bigrams.sum(axis=1)).sum()
        )


@dataclass(frozen=True)
class Neighbours:
    """A sparse matrix of bigram counts in a CSR-like layout.

    ``sides`` holds the row ids in ascending order: ``2 * unit`` for a unit's successors and
    ``2 * unit + 1`` for its predecessors. ``sizes`` holds the number of entries in each row,
    ``others`` their column indices and ``counts`` their values.
    """

    sides: np.ndarray
    sizes: np.ndarray
    others: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, batches: Iterable[pa.RecordBatch]) -> Iterator["Neighbours"]:
        for batch in batches:
            for row in zip(
                *batch.select(["sides", "sizes", "others", "counts"]).columns
            ):
                *index_buffers, counts = (field.as_py() for field in row)
                sides, sizes, others = (
                    np.frombuffer(buffer, np.uint32) for buffer in index_buffers
                )
                itemsize = len(counts) // len(others)
                yield cls(sides, sizes, others, np.frombuffer(counts, f"u{itemsize}"))

    def as_tally(self) -> Tally:
        keys = (
            np.repeat(self.sides.astype(np.int64) << UNIT_BITS, self.sizes)
            | self.others
        )
        return Tally(keys, self.counts.astype(np.int64)[None])

    def where(self, row_mask: np.ndarray) -> "Neighbours":
        entry_mask = np.repeat(row_mask, self.sizes)
        rows = self.sides[row_mask], self.sizes[row_mask]
        return Neighbours(*rows, self.others[entry_mask], self.counts[entry_mask])


def build_neighbour_rows(tally: Tally, part_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize a tally as one ``Neighbours`` row per partition.

    Its keys must have the form ``side << UNIT_BITS | other`` and be in ascending order.
    """
    part_ids = _downcast_unsigned(part_ids)
    order = np.argsort(part_ids, kind="stable")
    keys = tally.keys[order]
    counts = _downcast_unsigned(tally.amounts[0])[order]
    part_ids = part_ids[order]
    sides = (keys >> UNIT_BITS).astype(np.uint32)
    others = (keys & _NEIGHBOUR_MASK).astype(np.uint32)
    row_starts = find_run_starts(part_ids.astype(np.int64) << 32 | sides)
    part_bounds = np.append(find_run_starts(part_ids), len(part_ids))
    sizes = np.diff(row_starts, append=len(keys))
    side_bounds = row_starts.searchsorted(part_bounds)
    return pa.record_batch(
        {
            "part": part_ids[part_bounds[:-1]].astype(np.int64),
            "sides": to_binary_array(sides[row_starts], side_bounds),
            "sizes": to_binary_array(sizes.astype(np.uint32), side_bounds),
            "others": to_binary_array(others, part_bounds),
            "counts": to_binary_array(counts, part_bounds),
        }
    )


def build_bigram_slices(
    df: DataFrame,
    count_bigrams: Callable[[Iterator[pa.RecordBatch]], Iterable[Tally]],
    n_shards: int,
    n_units: int,
    workspace: Workspace,
) -> DataFrame:
    """Aggregate and store bigram counts as one ``Neighbours`` row per slice of units.

    ``count_bigrams`` yields tallies keyed by ``first << UNIT_BITS | second``. They are first
    aggregated by bigram hash to avoid skew: otherwise all partial sums for a very frequent word
    would go to a single task.
    """
    n_slices = min(
        -(-n_units // _UNITS_PER_SLICE), max(4 * n_shards + 1, _TARGET_SLICES)
    )

    def sum_counts(group: pa.Table) -> Tally:
        return Tally.total(
            part.as_tally() for part in Neighbours.read(group.to_batches())
        )

    def partition_by_hash(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tally in partial_sums(count_bigrams(batches)):
            keys = tally.keys + (tally.keys & ~_NEIGHBOUR_MASK)
            yield build_neighbour_rows(
                Tally(keys, tally.amounts), (mix64(keys) >> 32) % n_slices
            )

    def partition_by_slice(group: pa.Table) -> pa.Table:
        forward = sum_counts(group)
        first = forward.keys >> UNIT_BITS + 1
        second = forward.keys & _NEIGHBOUR_MASK
        backward = Tally((2 * second + 1) << UNIT_BITS | first, forward.amounts)
        combined = Tally.total([forward, backward[np.argsort(backward.keys)]])
        return pa.table(
            build_neighbour_rows(combined, (combined.keys >> UNIT_BITS + 1) % n_slices)
        )

    def merge_slice(group: pa.Table) -> pa.Table:
        tally = sum_counts(group)
        return pa.table(
            build_neighbour_rows(
                tally, np.full(len(tally.keys), group["part"][0].as_py())
            )
        )

    partial_counts = df.mapInArrow(partition_by_hash, _NEIGHBOURS_DDL)
    totals = partial_counts.groupBy("part").applyInArrow(
        partition_by_slice, _NEIGHBOURS_DDL
    )
    with use_small_parquet_pages(df.sparkSession):
        return workspace.table(
            totals.groupBy("part").applyInArrow(merge_slice, _NEIGHBOURS_DDL)
        )


def cluster_units(
    slices: DataFrame, n_units: int, n_classes: int, n_sweeps: int
) -> Clustering:
    """Return the highest-likelihood clustering found in ``n_sweeps`` sweeps over all units.

    Units must be numbered by descending frequency, as the first ones start in singleton classes.
    Slices do not see each other's moves within a step, so steps alternate between even and odd
    units.
    """
    classes = _downcast_unsigned(np.minimum(np.arange(n_units), n_classes), n_classes)
    best = current = _rebuild_clustering(slices, classes, n_classes + 1)
    for step in range(2 * n_sweeps):
        classes = current.classes.copy()
        for moves in _collect_task_results(slices, _compute_moves, current, step % 2):
            units, targets = np.frombuffer(moves, np.int32).reshape(2, -1)
            classes[units] = targets
        if (classes != current.classes).any():
            current = _rebuild_clustering(slices, classes, n_classes + 1)
            best = max(best, current, key=Clustering.log_likelihood)
    return best


def _compute_moves(
    slices: Iterator[Neighbours], start: Clustering, parity: int
) -> Iterator[np.ndarray]:
    """Yield the moves for units of the given parity, batching slices to bound memory use."""
    active = (
        slice_.where((slice_.sides > 1) & (slice_.sides >> 1 & 1 == parity))
        for slice_ in slices
    )
    active = (slice_ for slice_ in active if len(slice_.sides))
    for batch in _batch_by_size(
        active,
        lambda slice_: len(slice_.others) + start.bigrams.size,
        _MAX_CELLS_PER_BATCH,
    ):
        yield run_exchange_pass(batch, start).astype(np.int32)


def run_exchange_pass(slices: list[Neighbours], start: Clustering) -> np.ndarray:
    """Greedily reassign the units of each slice, one at a time.

    Returns an array with two rows: the units that moved and their new classes.
    """
    n_units = len(start.classes)
    n_classes = len(start.bigrams)
    slice_ids = np.arange(len(slices))
    units, self_loops, bounds, offsets, others, counts = _interleave_slices(
        slices, n_units, n_classes
    )
    bigrams = np.repeat(start.bigrams[None].astype(float), len(slices), axis=0)
    classes = np.tile(start.classes, 2)
    new_classes = classes[n_units:]
    for unit_ids, loop_counts, (begin, end) in zip(units, self_loops, pairwise(bounds)):
        cells = offsets[begin:end] + classes.take(others[begin:end])
        current = new_classes[unit_ids].astype(int)
        neighbour_counts = np.bincount(
            cells, counts[begin:end], 2 * len(slices) * n_classes
        )
        successors, predecessors = neighbour_counts.reshape(2, -1, n_classes)
        _update_bigram_counts(
            bigrams, slice_ids, current, -successors, -predecessors, -loop_counts
        )
        gains = log_likelihood_gains(
            bigrams, successors, predecessors, loop_counts[:, None]
        )
        targets = 1 + gains[:, 1:].argmax(axis=1)
        current_gain = gains[slice_ids, current]
        should_move = gains[slice_ids, targets] - current_gain > _MIN_GAIN * abs(
            current_gain
        )
        new_classes[unit_ids] = assigned = np.where(should_move, targets, current)
        _update_bigram_counts(
            bigrams, slice_ids, assigned, successors, predecessors, loop_counts
        )
    moved = np.flatnonzero(new_classes != start.classes)
    return np.stack([moved, new_classes[moved]])


def _interleave_slices(
    slices: list[Neighbours], n_units: int, n_classes: int
) -> tuple[np.ndarray, ...]:
    """Interleave slices so that the counts of the n-th unit of every slice are contiguous.

    Returns the unit id (padded with 0) and self-loop count per position and slice; the bounds of
    each position's entries; and, per neighbour, the offset of its side and slice, its id and its
    count. Ids of neighbours in the same slice are shifted by ``n_units`` so their moves are visible.
    """
    slice_units = [
        np.unique(slice_.sides >> 1, return_inverse=True) for slice_ in slices
    ]
    shape = max(len(unit_ids) for unit_ids, _ in slice_units), len(slices)
    units = np.zeros(shape, int)
    self_loops = np.zeros(shape)
    sizes = np.zeros((*shape, 2), int)
    for slice_id, (slice_, (unit_ids, positions)) in enumerate(
        zip(slices, slice_units)
    ):
        units[: len(unit_ids), slice_id] = unit_ids
        sizes[positions, slice_id, slice_.sides & 1] = slice_.sizes
    bounds = lengths_to_offsets(sizes.ravel())
    row_starts = bounds[:-1].reshape(sizes.shape)
    in_slice = np.zeros(n_units, bool)
    offsets, others = np.empty((2, bounds[-1]), np.uint32)
    counts = np.empty(
        bounds[-1], np.result_type(*{slice_.counts.dtype for slice_ in slices})
    )
    for slice_id, (slice_, (unit_ids, positions)) in enumerate(
        zip(slices, slice_units)
    ):
        shifts = (
            row_starts[positions, slice_id, slice_.sides & 1]
            - lengths_to_offsets(slice_.sizes)[:-1]
        )
        dest_idx = np.arange(len(slice_.others)) + np.repeat(shifts, slice_.sizes)
        offsets[dest_idx] = np.repeat(
            ((slice_.sides & 1) * len(slices) + slice_id) * n_classes, slice_.sizes
        )
        in_slice[unit_ids] = True
        others[dest_idx] = slice_.others + in_slice.take(slice_.others) * np.uint32(
            n_units
        )
        in_slice[unit_ids] = False
        counts[dest_idx] = slice_.counts
        loop_idx = np.flatnonzero(
            slice_.others == np.repeat(slice_.sides >> 1, slice_.sizes)
        )
        counts[dest_idx[loop_idx]] = 0
        self_loops[unit_ids.searchsorted(slice_.others[loop_idx]), slice_id] = (
            slice_.counts[loop_idx]
        )
    return units, self_loops, bounds[:: 2 * len(slices)], offsets, others, counts


def log_likelihood_gains(
    bigrams: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: np.ndarray | float,
) -> np.ndarray:
    """Return the change in log-likelihood from adding an unassigned unit to each class.

    ``successors`` and ``predecessors`` count the classes that follow and precede the unit. All
    arguments may have a leading batch axis, for several units that each have their own ``bigrams``.
    """
    diagonal = bigrams.diagonal(axis1=-2, axis2=-1)
    with_both, with_successors, with_predecessors, baseline = _x_log_x(
        diagonal
        + np.array(
            [
                successors + predecessors + self_loops,
                successors,
                predecessors,
                np.zeros_like(successors),
            ]
        )
    )
    diagonal_correction = with_both - with_successors - with_predecessors + baseline
    bigram_gains = _column_gains(bigrams.mT, successors) + _column_gains(
        bigrams, predecessors
    )
    class_totals = np.einsum("...ij->...i", bigrams) + predecessors
    new_totals = class_totals + successors.sum(axis=-1, keepdims=True) + self_loops
    return (
        diagonal_correction
        + bigram_gains
        - 2 * (_x_log_x(new_totals) - _x_log_x(class_totals))
    )


def _column_gains(bigrams: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Return each column's gain from adding ``increments``, which are very sparse for most words."""
    row_mask = increments != 0
    # Always include row 0, so each unit's reduceat segment starts there and is never empty.
    row_mask[..., 0] = True
    row_idx = row_mask.nonzero()
    cells = bigrams[row_idx]
    gains = _x_log_x(cells + increments[row_idx][:, None])
    gains -= _x_log_x(cells)
    return np.add.reduceat(gains, np.flatnonzero(row_idx[-1] == 0)).reshape(
        increments.shape
    )


def _update_bigram_counts(
    bigrams: np.ndarray,
    slice_ids: np.ndarray,
    class_ids: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: np.ndarray,
):
    bigrams[slice_ids, class_ids] += successors
    bigrams[slice_ids, :, class_ids] += predecessors
    bigrams[slice_ids, class_ids, class_ids] += self_loops


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    values = np.maximum(counts, 1.0)
    return np.multiply(np.log(values, out=values), counts, out=values)


def _downcast_unsigned(values: np.ndarray, max_value: int = 0) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that fits both them and ``max_value``."""
    return values.astype(np.min_scalar_type(values.max(initial=max_value)))


def _batch_by_size[T](
    items: Iterable[T], size_of: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Group items into batches, yielding each as soon as its total size reaches ``target_size``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _count_class_bigrams(
    slices: Iterator[Neighbours], classes: np.ndarray, n_classes: int
) -> Iterator[np.ndarray]:
    bigrams = np.zeros(n_classes**2, np.int64)
    for successors in (slice_.where(slice_.sides & 1 == 0) for slice_ in slices):
        row_offsets = classes[successors.sides >> 1].astype(int) * n_classes
        cells = np.repeat(row_offsets, successors.sizes) + classes.take(
            successors.others
        )
        bigrams += np.bincount(cells, successors.counts, n_classes**2).astype(np.int64)
    yield bigrams


def _rebuild_clustering(
    slices: DataFrame, classes: np.ndarray, n_classes: int
) -> Clustering:
    bigrams = np.zeros(n_classes**2, np.int64)
    for partial_counts in _collect_task_results(
        slices, _count_class_bigrams, classes, n_classes
    ):
        bigrams += np.frombuffer(partial_counts, np.int64)
    return Clustering(classes, bigrams.reshape(n_classes, n_classes))


def _collect_task_results(
    slices: DataFrame, func: Callable, *args: object
) -> list[bytes]:
    """Run ``func`` on each task's slices and collect the arrays it yields as bytes.

    The size of each array depends on the model, not on the corpus.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(Neighbours.read(batches), *args):
            yield pa.record_batch({"result": [result.tobytes()]})

    with use_small_batches(slices.sparkSession, 1):
        return [
            row.result
            for row in slices.mapInArrow(process_partition, "result binary").collect()
        ]
