"""Executor-side NumPy kernels for the two per-character steps of line deduplication."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from blotterflow.llm.blocks import (
    lengths_to_offsets,
    rolling_hashes,
    find_run_starts,
    mix64,
)

# An odd multiplier: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
_EMPTY_SENTINEL = np.uint32(2**32 - 1)


def band_keys(
    lines: list[bytes], shingle_chars: int, n_bands: int, band_rows: int
) -> pa.Array:
    """Compute an LSH bucket key per line and band.

    Uses one-permutation MinHash (Shrivastava and Li, 2014): each shingle hashes to one bin of the
    signature, and empty bins are densified from the next non-empty bin in the same row.
    """
    code_points, line_offsets = _to_code_points(lines, shingle_chars)
    n_windows = len(code_points) - shingle_chars + 1
    n_bins = n_bands * band_rows
    hashes = np.zeros(n_windows, np.uint32)
    for i in range(shingle_chars):
        hashes += code_points[i : i + n_windows]
        hashes *= _HASH_MULTIPLIER
    for _ in range(2):
        hashes ^= hashes >> 15
        hashes *= _HASH_MULTIPLIER
    hashes[line_offsets[1:-1, None] - np.arange(1, shingle_chars)] = _EMPTY_SENTINEL

    bins = np.repeat(np.arange(len(lines)) * n_bins, np.diff(line_offsets))[:n_windows]
    bins += (hashes >> 16) * n_bins >> 16
    signatures = np.full((len(lines), band_rows, n_bands), _EMPTY_SENTINEL)
    np.minimum.at(signatures.reshape(-1), bins, hashes)
    for _ in range(n_bands - 1):
        signatures = np.where(
            signatures == _EMPTY_SENTINEL, np.roll(signatures, -1, axis=2), signatures
        )
    buckets = mix64(signatures.astype(np.int64) * n_bands + np.arange(n_bands)).sum(
        axis=1
    )
    list_offsets = np.arange(0, buckets.size + 1, n_bands, dtype=np.int32)
    return pa.ListArray.from_arrays(list_offsets, buckets.view(np.int64).ravel())


def similarities(
    left: list[bytes], right: list[bytes], shingle_chars: int
) -> list[float]:
    """Compute the Jaccard similarity of the shingle sets of each pair of lines."""
    scores = []
    for a, b in zip(
        _build_shingle_sets(left, shingle_chars),
        _build_shingle_sets(right, shingle_chars),
        strict=True,
    ):
        n_common = len(np.intersect1d(a, b, assume_unique=True))
        scores.append(n_common / (len(a) + len(b) - n_common))
    return scores


def _build_shingle_sets(lines: list[bytes], shingle_chars: int) -> list[np.ndarray]:
    code_points, line_offsets = _to_code_points(lines, shingle_chars)
    hashes = rolling_hashes(mix64(code_points), shingle_chars)
    sorted_hashes = (
        np.sort(hashes[start : end - shingle_chars + 1])
        for start, end in pairwise(line_offsets)
    )
    return [line_hashes[find_run_starts(line_hashes)] for line_hashes in sorted_hashes]


def _to_code_points(
    lines: list[bytes], shingle_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and line offsets, padding short lines to one shingle with newlines."""
    padded = [
        line.decode(errors="replace").ljust(shingle_chars, "\n") for line in lines
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets([len(line) for line in padded])
