"""Store the full counts of a Kneser-Ney model as a table with one row of arrays per shard.

One row per n-gram would take many times the disk space of the texts. Instead, as in blocked matrix
algorithms, each row holds the data for one (text block, shard) pair, and Spark groups by either key.

A block holds the concatenated token ``ids`` of its texts, each running from ``START`` to ``END``,
and a ``learned`` flag marking the training texts. N-gram arrays have one row per n-gram and one
column per word.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotterflow.frames import union_all
from blotterflow.llm.blocks import (
    to_binary_array,
    lengths_to_offsets,
    from_byte_planes,
    find_run_starts,
    mix64,
    stable_argsort,
    to_byte_planes,
)
from blotterflow.llm.kneser_ney import START, ModelSize, discounts
from blotterflow.llm.tallies import KEYS_PER_SHARD, estimate_shard_count
from blotterflow.llm.workspace import (
    bucketed_scratch,
    coalesce_for_passes,
    compute_num_passes,
    scratch,
)

ID_TYPE = np.dtype("<i4")

_COUNTING_PASSES = 4
_SHARDS_PER_BUCKET = 8
_N_COMMON_IDS = 2**12
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HISTOGRAM_DDL = "histogram array<struct<count: long, n: long>>"
_COUNTS_DDL = f"length long, ngrams binary, amounts binary, {_HISTOGRAM_DDL}"


@dataclass(frozen=True)
class Smoothing:
    """The discounts and pruning threshold for one n-gram order."""

    discounts: np.ndarray
    min_count: int

    @classmethod
    def of(cls, histogram: np.ndarray, min_count: int) -> "Smoothing":
        counts, frequencies = histogram
        return cls(
            discounts(np.array([frequencies[counts == k].sum() for k in range(1, 5)])),
            min_count,
        )

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts, with zero for counts below ``min_count``."""
        discounted = np.append(0, -self.discounts).take(
            counts.astype(np.int64), mode="clip"
        )
        discounted += counts
        discounted *= counts >= self.min_count
        return discounted


@dataclass(frozen=True)
class InterpolationParams:
    """Smoothing for each order, lowest first, and the empty context's total and backoff weight."""

    orders: list[Smoothing]
    total: int
    backoff: float

    def probabilities(
        self, ids: np.ndarray, lookup_results: pa.Table, base_prob: float
    ) -> list[np.ndarray]:
        """Return the probability of each non-``START`` token in a block at every order, lowest first."""
        entries = _binary_to_numpy(
            lookup_results.sort_by("shard")["entries"], np.float32
        ).reshape(-1, 3)
        sort_order, keys = stable_argsort(_build_lookup_keys(ids, len(self.orders)))
        entry_indices = np.empty(len(keys), np.int32)
        entry_indices[sort_order] = _dense_rank(keys)
        probs = [np.float64(base_prob)]
        total = self.total
        backoff = self.backoff
        for smoothing, indices in zip(
            self.orders, entry_indices.reshape(-1, len(ids)), strict=True
        ):
            counts, totals, backoffs = entries.take(indices, axis=0).T.copy()
            discounted_probs = (
                smoothing.kept(counts[1:]) / np.maximum(total, 1)
            ).astype(np.float32)
            # An unseen context has a backoff weight of 1.
            probs.append(discounted_probs + np.maximum(backoff, total == 0) * probs[-1])
            total, backoff = totals[:-1], backoffs[:-1]
        is_token = ids[1:] != START
        return [order_probs[is_token] for order_probs in probs[1:]]


@dataclass(frozen=True)
class NgramTable:
    """A materialized model. Each row has a ``shard``, its sorted ``keys`` and their ``entries``.

    An entry holds an n-gram's count, plus its total and backoff weight when used as a context.
    """

    shards: DataFrame
    n_shards: int
    interpolation: InterpolationParams


@contextmanager
def counted(blocks: DataFrame, n_ids: int, size: ModelSize) -> Iterator[NgramTable]:
    """Build a model from materialized ``blocks`` containing ``n_ids`` tokens, and delete it on exit."""
    spark = blocks.sparkSession
    n_passes = compute_num_passes(n_ids, _COUNTING_PASSES)
    n_shards = n_passes * estimate_shard_count(n_ids // n_passes)
    with bucketed_scratch(
        spark, "shard", n_shards // _SHARDS_PER_BUCKET + 1
    ) as model_store:
        with scratch(spark, compression="zstd") as staging:
            counts = union_all(
                staging.table(_counts(blocks, size, n_shards, pass_index, n_passes))
                for pass_index in range(n_passes)
            )
            smoothing_by_order = {
                order: Smoothing.of(
                    _collect_histogram(counts.where(F.col("length") == order)),
                    size.min_count,
                )
                for order in range(2, size.order + 1)
            }
            parts = (
                _build_shard_entries(
                    counts, smoothing_by_order, n_shards, pass_index, n_passes
                )
                for pass_index in range(n_passes)
            )
            table = model_store.fill(parts)
        word_counts, frequencies = histogram = _collect_histogram(table)
        unigram_smoothing = Smoothing.of(histogram, size.min_count)
        total = int(word_counts @ frequencies)
        backoff = float(
            np.float32(
                1 - unigram_smoothing.kept(word_counts) @ frequencies / max(total, 1)
            )
        )
        interpolation = InterpolationParams(
            [unigram_smoothing, *smoothing_by_order.values()], total, backoff
        )
        yield NgramTable(table.drop("histogram"), n_shards, interpolation)


def look_up(blocks: DataFrame, table: NgramTable) -> DataFrame:
    """Return the ``entries`` for each block's distinct n-grams, one row per ``block`` and ``shard``."""
    n_shards = table.n_shards
    order = len(table.interpolation.orders)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            keys = _build_lookup_keys(read_block_ids(block), order)
            keys.sort()
            keys = keys.take(find_run_starts(keys))
            bounds = np.append(
                keys.searchsorted(_hash_range_lower_bounds(n_shards)), len(keys)
            )
            shards = np.flatnonzero(np.diff(bounds))
            columns = {
                "shard": shards,
                "keys": _split_to_binary_array(
                    keys, np.append(bounds[shards], len(keys))
                ),
            }
            yield pa.record_batch(
                {**columns, "block": pa.repeat(block["block"][0], len(shards))}
            )

    def fetch_entries(requests: pa.Table, shard: pa.Table) -> pa.Table:
        keys = from_byte_planes(
            _binary_to_numpy(shard["keys"], np.uint8), "<i8"
        ).ravel()
        entries = np.append(
            _binary_to_numpy(shard["entries"], np.float32), np.zeros(3, np.float32)
        )
        sort_order, query_keys = stable_argsort(
            _binary_to_numpy(requests["keys"], np.int64)
        )
        matches = keys.searchsorted(query_keys)
        entry_indices = np.empty(len(query_keys), np.int64)
        entry_indices[sort_order] = np.where(
            np.append(keys, 0).take(matches) == query_keys, matches, len(keys)
        )
        bounds = (
            lengths_to_offsets(pc.binary_length(requests["keys"]).to_numpy())
            // keys.itemsize
        )
        matches = _split_to_binary_array(
            entries.reshape(-1, 3).take(entry_indices, axis=0), bounds
        )
        return requests.select(["block", "shard"]).append_column("entries", matches)

    requests_df = blocks.select("block", "ids").mapInArrow(
        build_requests, "shard long, keys binary, block long"
    )
    cogrouped = requests_df.groupBy("shard").cogroup(table.shards.groupBy("shard"))
    return cogrouped.applyInArrow(
        fetch_entries, "block long, shard long, entries binary"
    )


def read_block_ids(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decode the token ``ids`` of a single stored block."""
    return from_byte_planes(block["ids"][0].as_py(), ID_TYPE).ravel()


def _binary_to_numpy(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    """Read all rows of a binary column as one flat array of ``dtype``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    if not len(column) or not column.total_values_length:
        return np.empty(0, dtype)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    begin, end = np.frombuffer(offsets, np.int64)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data, np.uint8)[begin:end].view(dtype)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _extract_ngrams(ids: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the n-gram ending at each token, as one array per word position."""
    words = [ids]
    while len(words) < order:
        words.insert(0, np.where(words[0] == START, START, np.roll(words[0], 1)))
    return words


def _hash_suffixes(words: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return the 64-bit hash of every n-gram suffix, shortest first."""
    keys = [mix64(words[-1] + 1).view(np.int64)]
    for ids in words[-2::-1]:
        keys.append(mix64(keys[-1] + (ids + 1)).view(np.int64))
    return keys


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return _hash_suffixes(ngrams.T)[-1]


def _build_lookup_keys(ids: np.ndarray, order: int) -> np.ndarray:
    return np.concatenate(_hash_suffixes(_extract_ngrams(ids, order)))


def _partition_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each word pair if both words are common, otherwise of the rarer word.

    This spreads a common word's pairs over all shards to avoid skew, and colocates a rare word's.
    """
    rarer_ids = np.maximum(first, second)
    partition_keys = np.where(
        rarer_ids < _N_COMMON_IDS, ~(first * _N_COMMON_IDS + second), rarer_ids
    )
    return partition_keys.view(np.uint32) * _HASH_MULTIPLIER


def _hash_range_index(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    """Map each key to one of ``n_ranges`` equal-width hash ranges."""
    return ((keys >> 32) + 2**31) * n_ranges >> 32


def _hash_range_lower_bounds(n_ranges: int) -> np.ndarray:
    """Return the smallest key that ``_hash_range_index`` maps to each range."""
    return (-(-np.arange(n_ranges) * 2**32 // n_ranges) - 2**31) << 32


def _split_to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return to_binary_array(values.ravel(), bounds * prod(values.shape[1:]))


def _group_by_shard(shards: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack the columns into one row per ``shard``, preserving input order within each shard."""
    sort_order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(shards[sort_order])
    bounds = np.append(starts, len(shards))
    packed = {
        name: _split_to_binary_array(values.take(sort_order, axis=0), bounds)
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": shards[sort_order[starts]], **packed})


def _dense_rank(ascending: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value in a sorted array."""
    ranks = np.zeros(len(ascending), np.int32)
    np.not_equal(ascending[1:], ascending[:-1], out=ranks[1:])
    return ranks.cumsum(out=ranks)


def _sum_by_key(
    keys: np.ndarray, labels: np.ndarray, amounts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the first label and the summed amounts for each distinct key, sorted by key."""
    sort_order, keys = stable_argsort(keys)
    first_indices = sort_order.take(find_run_starts(keys))
    duplicate_indices = np.flatnonzero(keys[1:] == keys[:-1])
    # Most keys are unique, so start from each key's first occurrence and add only the duplicates.
    sums = amounts.take(first_indices, axis=0)
    duplicate_amounts = amounts.take(sort_order.take(duplicate_indices + 1), axis=0)
    group_indices = duplicate_indices - np.arange(len(duplicate_indices))
    for column, increments in zip(
        np.atleast_2d(sums.T), np.atleast_2d(duplicate_amounts.T)
    ):
        np.add.at(column, group_indices, increments)
    return labels.take(first_indices, axis=0), sums


def _sum_by_ngram(ngrams: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sum amounts per distinct n-gram. Unigrams and bigrams are returned sorted, so they compress well."""
    if ngrams.shape[1] > 2:
        return _sum_by_key(_hash_ngrams(ngrams), ngrams, amounts)
    keys = ngrams[:, 0].astype(np.int64)
    if ngrams.shape[1] == 2:
        keys = keys * (int(ngrams.max(initial=0)) + 1) + ngrams[:, 1]
    return _sum_by_key(keys, ngrams, amounts)


def _aggregate_ngram_batches(
    batches: Iterator[pa.RecordBatch], order: int
) -> tuple[np.ndarray, ...]:
    """Sum ``counts`` per distinct n-gram, compacting whenever the buffer exceeds ``KEYS_PER_SHARD``."""
    parts, n_buffered = [], 0
    for batch in batches:
        if n_buffered > KEYS_PER_SHARD:
            parts = [_sum_by_ngram(*map(np.concatenate, zip(*parts)))]
            n_buffered = 0
        counts = _binary_to_numpy(batch["counts"], ID_TYPE).astype(np.int64)
        parts.append(
            (_binary_to_numpy(batch["ngrams"], ID_TYPE).reshape(-1, order), counts)
        )
        n_buffered += len(counts)
    return _sum_by_ngram(*map(np.concatenate, zip(*parts)))


def _build_histogram_row(counts: np.ndarray) -> pa.Array:
    bins = np.unique(counts[counts > 0].astype(np.int64), return_counts=True)
    bins = pa.StructArray.from_arrays(bins, ["count", "n"])
    return pa.ListArray.from_arrays([0, len(bins)], bins)


def _collect_histogram(df: DataFrame) -> np.ndarray:
    """Collect a two-row array: the distinct counts, and the number of n-grams with each count."""
    bins = df.select(F.inline("histogram")).groupBy("count").agg(F.sum("n")).toArrow()
    return np.array([column.to_numpy() for column in bins.sort_by("count").columns])


def _counts(
    blocks: DataFrame, size: ModelSize, n_shards: int, pass_index: int, n_passes: int
) -> DataFrame:
    """Run one counting pass, returning ``ngrams`` of each ``length`` with (count, total) ``amounts``.

    The highest-order n-grams are partitioned by all words except the first, so their counts and
    those of the order below are complete within a shard. Each shard is aggregated incrementally.
    In a trigram model, the unigram amounts are partial sums.
    """
    hash_start, hash_end = (
        -(-boundary * 2**32 // n_passes) for boundary in (pass_index, pass_index + 1)
    )

    def partition_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            ids = read_block_ids(block)
            lengths = np.diff(np.flatnonzero(ids == START), append=len(ids))
            is_training = np.repeat(block["learned"].flatten().to_numpy(False), lengths)
            words = _extract_ngrams(ids, size.order)
            hashes = _partition_hashes(words[1], words[-1])
            selected = np.flatnonzero(
                is_training
                & (ids != START)
                & (hash_start <= hashes)
                & (hashes < hash_end)
            )
            ngrams = np.column_stack([word_ids.take(selected) for word_ids in words])
            ngrams, counts = _sum_by_ngram(ngrams, np.ones(len(ngrams), np.int32))
            shards = (
                _partition_hashes(ngrams[:, 1], ngrams[:, -1]).astype(np.int64)
                * n_shards
                >> 32
            )
            yield _group_by_shard(shards, ngrams=ngrams, counts=counts.astype(ID_TYPE))

    def build_row(
        ngrams: np.ndarray, amounts: np.ndarray, unpruned_counts: np.ndarray
    ) -> pa.RecordBatch:
        amounts = amounts.astype(np.min_scalar_type(amounts.max(initial=0)))
        arrays = {
            "ngrams": [to_byte_planes(ngrams)],
            "amounts": [to_byte_planes(amounts)],
        }
        histogram = _build_histogram_row(unpruned_counts)
        return pa.record_batch(
            {"length": [ngrams.shape[1]], **arrays, "histogram": histogram}
        )

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams, counts = _aggregate_ngram_batches(batches, size.order)
        retained = np.flatnonzero(counts >= size.min_count)
        retained = retained[stable_argsort(ngrams[retained, 0].astype(np.int64))[0]]
        yield build_row(
            ngrams.take(retained, axis=0), np.outer(counts[retained], [1, 0]), counts
        )

        # A context's total equals its occurrence count. The all-START context is the exception: it
        # never occurs as an n-gram, so its total is emitted separately.
        start_amounts = np.array([[0, counts[ngrams[:, -2] == START].sum()]])
        yield build_row(
            np.full((1, size.order - 1), START, ID_TYPE), start_amounts, counts[:0]
        )
        ngrams, amounts = _sum_by_ngram(
            ngrams[:, 1:], np.column_stack([np.ones_like(counts), counts])
        )
        if size.order > 2:
            counts = amounts[:, 0]
            retained = np.flatnonzero(amounts[:, 1] >= size.min_count)
            yield build_row(
                ngrams.take(retained, axis=0), amounts.take(retained, axis=0), counts
            )
            context_starts = find_run_starts(ngrams[:, 0])
            last_words, continuation_counts = np.unique(
                ngrams[:, 1], return_counts=True
            )
            partial_amounts = np.outer(
                np.add.reduceat(counts, context_starts), [0, 1]
            ), np.outer(continuation_counts, [1, 0])
            words = np.append(ngrams[context_starts, 0], last_words)
            ngrams, amounts = _sum_by_ngram(words[:, None], np.vstack(partial_amounts))
        yield build_row(ngrams, amounts, counts[:0])

    texts = coalesce_for_passes(blocks.select("ids", "learned"), n_passes)
    partial_counts = texts.mapInArrow(
        partition_ngrams, "shard long, ngrams binary, counts binary"
    )
    return partial_counts.groupBy("shard").applyInArrow(aggregate_shard, _COUNTS_DDL)


def _build_shard_entries(
    counts: DataFrame,
    smoothing_by_order: dict[int, Smoothing],
    n_shards: int,
    pass_index: int,
    n_passes: int,
) -> DataFrame:
    """Build the final shards for one pass, each with a ``histogram`` of its unigram counts."""

    def filter_to_pass(
        ngrams: np.ndarray, amounts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        selected = np.flatnonzero(
            _hash_range_index(_hash_ngrams(ngrams), n_passes) == pass_index
        )
        return ngrams.take(selected, axis=0), amounts.take(selected, axis=0)

    def build_sharded_batch(
        ngrams: np.ndarray, amounts: np.ndarray, columns: slice | int
    ) -> pa.RecordBatch:
        keys = _hash_ngrams(ngrams)
        sums = np.zeros((len(ngrams), 3))
        sums[:, columns] = amounts
        is_unigram = np.full(len(keys), ngrams.shape[1] == 1)
        return _group_by_shard(
            _hash_range_index(keys, n_shards), keys=keys, sums=sums, is_word=is_unigram
        )

    def partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            length, ngrams, amounts = (column[0].as_py() for column in row.columns)
            if not ngrams:
                continue
            ngrams = from_byte_planes(ngrams, ID_TYPE, length)
            amounts = from_byte_planes(
                amounts, f"<u{len(amounts) // len(ngrams) // 2}", 2
            )
            yield build_sharded_batch(*filter_to_pass(ngrams, amounts), slice(2))
            if length > 1:
                contexts, ngram_counts = filter_to_pass(ngrams[:, :-1], amounts[:, 0])
                yield build_sharded_batch(
                    *_sum_by_ngram(
                        contexts, smoothing_by_order[length].kept(ngram_counts)
                    ),
                    2,
                )

    def aggregate_shard(rows: pa.Table) -> pa.Table:
        keys = _binary_to_numpy(rows["keys"], np.int64)
        sums = _binary_to_numpy(rows["sums"], np.float64)
        first_indices, sums = _sum_by_key(
            keys, np.arange(len(keys)), sums.reshape(-1, 3)
        )
        ngram_counts, totals, discounted_totals = sums.T
        entries = np.column_stack(
            [ngram_counts, totals, 1 - discounted_totals / np.maximum(totals, 1)]
        )
        entries[discounted_totals == 0, 1:] = 0
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "keys": [to_byte_planes(keys[first_indices])],
                "entries": [entries.astype(np.float32).tobytes()],
                "histogram": _build_histogram_row(
                    ngram_counts[_binary_to_numpy(rows["is_word"], bool)[first_indices]]
                ),
            }
        )

    partial_sums_ddl = "shard long, keys binary, sums binary, is_word binary"
    coalesced_counts = coalesce_for_passes(counts.drop("histogram"), n_passes)
    grouped = coalesced_counts.mapInArrow(partition_counts, partial_sums_ddl).groupBy(
        "shard"
    )
    return grouped.applyInArrow(
        aggregate_shard, f"shard long, keys binary, entries binary, {_HISTOGRAM_DDL}"
    )
