"""Conversions between Arrow batches, blocks of rows and NumPy arrays."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from blotterflow.schema import FEATURES

# Maximum size (rows x classes) of one score matrix, chosen to fit in the CPU cache.
_SLICE_CELLS = 1 << 16

# The feature matrix under the key "points", and every other column under its own name.
Block = Mapping[str, np.ndarray]

# The output columns of a kernel, in order. A scalar represents a constant column.
Columns = Sequence[np.ndarray | int]


def to_feature_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack Arrow columns into an ``(n_rows, n_features)`` matrix. Nulls become NaN."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns]).T


def iter_row_slices(n_rows: int, n_classes: int) -> Iterator[slice]:
    """Split a row range into slices whose score matrices fit in the CPU cache."""
    slice_size = max(1, _SLICE_CELLS // n_classes)
    return (slice(start, start + slice_size) for start in range(0, n_rows, slice_size))


def pack(
    keys: Sequence[str], block_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack up to ``block_rows`` rows with equal ``keys`` into one row of lists, preserving order."""
    for table in _rebatch(batches, block_rows):
        for group in _split_by_keys(table, keys):
            columns = {
                name: group[name].combine_chunks() for name in group.column_names
            }
            list_columns = {
                name: _to_single_list_array(values) for name, values in columns.items()
            }
            yield pa.record_batch(
                list_columns | {key: columns[key][:1] for key in keys}
            )


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Convert each row produced by :func:`pack` into a block of NumPy arrays."""
    for batch in batches:
        for row_idx in range(len(batch)):
            columns = {name: batch[name][row_idx].values for name in batch.column_names}
            points = to_feature_matrix(columns.pop(feature) for feature in FEATURES)
            yield {name: values.to_numpy() for name, values in columns.items()} | {
                "points": points
            }


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Rebatch into tables of up to ``n_rows`` rows, regardless of the session's Arrow batch size."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= n_rows:
            yield buffer[:n_rows]
            buffer = buffer[n_rows:]
    if buffer:
        yield buffer


def _split_by_keys(table: pa.Table, keys: Sequence[str]) -> Iterator[pa.Table]:
    if not keys:
        yield table
        return
    values = table[keys[0]].to_numpy()
    for value in np.unique(values):
        yield from _split_by_keys(table.filter(values == value), keys[1:])
