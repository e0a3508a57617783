"""Executor-side utilities for processing text in blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BLOCK_BYTES = 2**20

# Fibonacci hashing multiplier (2**64 / golden ratio). It is odd, so it has an inverse modulo 2**64.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 2**64))
_BYTE_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def iter_block_slices(values: pa.Array) -> Iterator[slice]:
    """Slice a binary array into blocks of about ``BLOCK_BYTES``, never splitting a value."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64)
    block_starts = find_run_starts((np.cumsum(sizes) - sizes) // BLOCK_BYTES)
    return (
        slice(start, stop)
        for start, stop in pairwise([*block_starts.tolist(), len(values)])
    )


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """Yield blocks of values from the first column of a partition, which must be binary."""
    for batch in batches:
        texts = batch.column(0)
        yield from (texts[block].to_pylist() for block in iter_block_slices(texts))


def map_blocks(
    func: Callable[..., Sequence | pa.Array], ddl: str, *columns: Column
) -> Column:
    """Apply ``func`` to blocks of ``columns`` as an Arrow UDF with return type ``ddl``.

    The first column must be binary and non-null. ``func`` receives one list per column and returns
    one value per row.
    """
    result_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(result_type)

    def compute(*arrays: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for block in iter_block_slices(arrays[0]):
            values = func(*(array[block].to_pylist() for array in arrays))
            results.append(pa.array(values, arrow_type))
        return pa.concat_arrays(results)

    return F.arrow_udf(compute, result_type)(*columns)


def map_rows(func: Callable[..., object], ddl: str, *columns: Column) -> Column:
    """Like ``map_blocks``, but call ``func`` once per row."""
    return map_blocks(
        lambda *column_values: list(map(func, *column_values)), ddl, *columns
    )


def to_binary_array(data: np.ndarray, element_offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` as a zero-copy Arrow binary array, split at ``element_offsets``."""
    byte_offsets = (element_offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(element_offsets) - 1, buffers)


def to_byte_planes(values: np.ndarray) -> bytes:
    """Byte-shuffle rows (all first bytes, then all second bytes, etc.) to improve compression."""
    row_bytes = values.itemsize * prod(values.shape[1:])
    return values.ravel().view(np.uint8).reshape(-1, row_bytes).T.tobytes()


def from_byte_planes(
    planes: bytes, dtype: np.dtype | str, n_columns: int = 1
) -> np.ndarray:
    """Decode the output of ``to_byte_planes`` back into rows."""
    data = np.frombuffer(planes, np.uint8).reshape(
        np.dtype(dtype).itemsize * n_columns, -1
    )
    return np.stack(data, axis=1).view(dtype)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def stable_argsort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable ``argsort`` of 64-bit integer keys, and the sorted keys.

    Sorting values is several times faster than ``argsort``, so each key's index is packed into its
    low bits. A second sort fixes the order of keys that differ only in the overwritten bits.
    """
    index_mask = (1 << len(keys).bit_length()) - 1
    order = (
        keys << 63 - int(max(keys.max(initial=0), ~keys.min(initial=0))).bit_length()
    )
    order &= ~index_mask
    order |= np.arange(len(keys))
    order.sort()
    order &= index_mask
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] >= sorted_keys[:-1]).all():
        return order, sorted_keys
    fixup_order = np.argsort(sorted_keys, kind="stable")
    return order.take(fixup_order), sorted_keys.take(fixup_order)


def hash_words(words: Iterable[bytes | str]) -> np.ndarray:
    """Return a 64-bit hash of each word. Words whose hashes collide are treated as equal."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def hash_texts(texts: Sequence[Sequence[bytes | str]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of tokenized texts, and the word count of each text."""
    return hash_words(chain.from_iterable(texts)), np.fromiter(
        map(len, texts), np.int64
    )


def dictionary_encode_words(
    texts: Sequence[bytes],
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the distinct words, each token's dictionary index, and
    the word count of each text. This lets callers compute per-word values once per distinct word.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    in_word, starts, ends = _word_edges(data)
    words = to_binary_array(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        _count_words_per_text(texts, starts),
    )


def _word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a word-byte mask and word start/end offsets. Pad both ends of ``data`` with spaces."""
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    return in_word, *(np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T


def _count_words_per_text(texts: Sequence[bytes], starts: np.ndarray) -> np.ndarray:
    return np.diff(
        starts.searchsorted(lengths_to_offsets([len(text) + 1 for text in texts]))
    )


def hash_split_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hash_texts``, but split on ASCII whitespace and use a different hash function.

    Words of up to 16 bytes use a vectorized hash of their length and their first and last eight
    bytes. Only longer words are converted to Python objects.
    """
    joined = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    _, starts, ends = _word_edges(data)
    lengths = ends - starts
    u64_view = np.ndarray(len(data) - 7, "<u8", joined, strides=(1,))
    prefixes = u64_view[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")
    hashes = mix64(mix64(prefixes) + lengths.view(np.uint64))
    long_idx = np.flatnonzero(lengths > 8)
    hashes[long_idx] = mix64(hashes[long_idx] + mix64(u64_view[ends[long_idx] - 8]))
    long_idx = long_idx[lengths[long_idx] > 16]
    spans = zip(starts[long_idx].tolist(), ends[long_idx].tolist(), strict=True)
    hashes[long_idx] = hash_words(joined[start:end] for start, end in spans)
    return hashes, _count_words_per_text(texts, starts)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash integers with a bijective (collision-free) 64-bit mixing function."""
    mixed = np.multiply(keys, _HASH_MULTIPLIER, dtype=np.uint64, casting="unsafe")
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    return mixed


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` hashes, in linear time."""
    n_windows = len(hashes) - width + 1
    if n_windows <= 0:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), _HASH_MULTIPLIER)), out=prefix_sums[1:]
    )
    return (prefix_sums[width:] - prefix_sums[:n_windows]) * np.cumprod(
        np.full(n_windows, _HASH_MULTIPLIER_INVERSE)
    )
