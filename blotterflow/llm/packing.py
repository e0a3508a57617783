"""Pack documents into fixed-length sequences that each mix the sources in target proportions.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1996). In
each cycle, a queue's deficit grows by its share of one window, it emits as many whole tokens as the
deficit covers, and the remainder carries over. Documents can be split at any token, so the number
of tokens a queue has emitted after any cycle is the floor of its cumulative credit. Each task can
therefore compute the deficits at any window independently of earlier tasks.

Computing a token's position is linear in the number of queues in a schedule. When there are many
sources, the smaller ones go through a tree of nested schedules, where each keeps its own deficit.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotterflow.errors import BadSetting
from blotterflow.llm.blocks import (
    to_binary_array,
    iter_block_slices,
    lengths_to_offsets,
    map_blocks,
    find_run_starts,
)
from blotterflow.llm.corpus import DOC_KEY, Corpus
from blotterflow.llm.offsets import with_offsets
from blotterflow.llm.tokenizing import TextEncoder
from blotterflow.llm.workspace import broadcast, materialize_result

_PIECE_DDL = (
    "doc_id long, source string, start long, length long, doc_tokens long,"
    " sequence_id long, offset long, ids binary"
)
_TOKENS_PER_BATCH = 2**14


def pack_mixture(
    docs: DataFrame,
    encoder: TextEncoder,
    window: int = 1024,
    weights: Mapping[str, float] | None = None,
    source_column: str = "source",
    max_queues: int = 64,
) -> DataFrame:
    """Split documents into pieces and assign each piece a ``sequence_id`` and an ``offset``.

    Each output row has its document's ``doc_id``, ``source`` and ``doc_tokens``, the piece's
    ``start`` and ``length`` within that document, and its token ``ids`` as little-endian uint32.
    Every token belongs to exactly one piece, and only the last sequence can be partially filled.

    ``weights`` maps sources to their target share of a window. Unlisted sources keep their share of
    the corpus, and all shares are normalized to sum to 1. When a queue is exhausted, its share is
    redistributed to the others. Every source has its own queue and deficit. The sources in
    ``weights`` and the ``max_queues`` largest others are scheduled directly; the rest go through
    nested schedules of ``max_queues`` queues each. A null or missing source is treated as ``""``.
    Rows are not deduplicated, and an empty text produces only the end-of-text token.
    """
    weights = dict(weights or {})
    if window < 1 or not all(0 < weight < np.inf for weight in weights.values()):
        raise BadSetting("the window and all weights must be positive")
    corpus = Corpus(docs)
    encoder_bc = broadcast(corpus.spark, encoder)
    id_type = encoder.id_type
    ids = map_blocks(
        lambda texts: to_binary_array(*encoder_bc.value.encode(texts)),
        "binary",
        corpus.text_bytes,
    )
    encoded_df = materialize_result(
        corpus.rows.select(
            *DOC_KEY,
            corpus.doc_id.alias("doc_id"),
            corpus.label(source_column).alias("source"),
            ids.alias("ids"),
        ).withColumn("doc_tokens", (F.length("ids") / id_type.itemsize).cast("long"))
    )
    n_docs, mixture = _plan_mixture(encoded_df, window, weights, max_queues)
    mixture_bc = broadcast(corpus.spark, mixture)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in iter_block_slices(batch["ids"]):
                yield _split_into_pieces(batch[block_slice], mixture_bc.value, id_type)

    keyed_df = encoded_df.withColumn("source_hash", F.xxhash64("source"))
    offsets_df = with_offsets(keyed_df, "source_hash", F.col("doc_tokens"), n_docs)
    return offsets_df.mapInArrow(split_batches, _PIECE_DDL)


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate ``pieces`` into rows of ``sequence_id``, ``n_tokens`` and padded ``ids``."""
    ordered_ids = F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated = F.aggregate(
        ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(concatenated, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded.alias("ids")
    )


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Deficit round-robin over queues of ``sizes`` tokens, with quanta proportional to ``weights``.

    In every cycle, the quanta of the non-empty queues sum to ``window``.
    """

    sizes: np.ndarray
    weights: np.ndarray
    window: int

    def sent(self, queue: np.ndarray, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted after ``cycles`` cycles."""
        return self._sent_by(queue, self._time_after(cycles))

    def cycle_of(self, queue: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        """Return the cycle that emits each token, given its queue and its index in that queue."""
        virtual_times, total_sent = self._dry_points
        sent_when_due = np.interp(
            (token_idx + 1) / self.weights[queue], virtual_times, total_sent
        )
        cycle = np.ceil(sent_when_due / self.window).astype(np.int64) - 1
        # Correct off-by-one cycles caused by floating-point rounding.
        cycle -= self.sent(queue, cycle) > token_idx
        return cycle + (self.sent(queue, cycle + 1) <= token_idx)

    def positions(self, queue: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        """Return the position of each token in the output stream."""
        cycle = self.cycle_of(queue, token_idx)[:, None]
        queues = np.arange(len(self.sizes))
        has_had_turn = queues < queue[:, None]
        time = np.where(
            has_had_turn, self._time_after(cycle + 1), self._time_after(cycle)
        )
        return token_idx + self._sent_by(queues, time).sum(
            axis=1, where=queues != queue[:, None]
        )

    @cached_property
    def shortest_turns(self) -> np.ndarray:
        """Per-queue lower bound on the tokens emitted in a turn, excluding the final turn."""
        return np.maximum(
            (self.window * self.weights / self.weights.sum()).astype(np.int64) - 1, 1
        )

    def _time_after(self, cycles: np.ndarray) -> np.ndarray:
        virtual_times, total_sent = self._dry_points
        return np.interp(cycles * self.window, total_sent, virtual_times)

    def _sent_by(self, queue: np.ndarray, time: np.ndarray) -> np.ndarray:
        is_empty = time >= (self.sizes / self.weights)[queue]
        return np.where(
            is_empty, self.sizes[queue], (time * self.weights[queue]).astype(np.int64)
        )

    @cached_property
    def _dry_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Virtual times (credit per unit weight) when queues empty, and the total sent by each."""
        times = np.unique(np.append(self.sizes / self.weights, 0))
        is_empty = times[:, None] >= self.sizes / self.weights
        total_sent = np.where(is_empty, self.sizes, times[:, None] * self.weights).sum(
            axis=1
        )
        return times, np.minimum.accumulate(total_sent[::-1])[::-1]


@dataclass(frozen=True)
class Mixture:
    """Source hashes in queue order, and the schedule that interleaves them.

    The last queue of ``schedule`` combines the remaining sources, whose token counts are
    ``nested_sizes``.
    """

    sources: pd.Index
    schedule: DeficitRoundRobin
    nested_sizes: np.ndarray
    fan_out: int

    @property
    def n_direct(self) -> int:
        return len(self.schedule.sizes) - 1

    def positions(self, queue: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        """Return each token's output position, given its source's queue and its index there."""
        nested = np.flatnonzero(queue >= self.n_direct)
        token_idx = token_idx.copy()
        nested = nested[np.argsort(queue[nested], kind="stable")]
        node = queue[nested] - self.n_direct
        outer = self.schedule
        # Each level can run one cycle ahead, so split a single window's quantum across all levels.
        quantum = (
            outer.window
            * outer.weights[-1]
            / outer.weights.sum()
            / (len(self._levels) or 1)
        )
        for level in self._levels if len(nested) else ():
            node, child = np.divmod(node, self.fan_out)
            for group in np.split(np.arange(len(node)), find_run_starts(node)[1:]):
                sizes = level[node[group[0]] * self.fan_out :][: self.fan_out]
                window = max(int(quantum * sizes.sum() / outer.sizes[-1]), 1)
                inner = DeficitRoundRobin(sizes, sizes / sizes.sum(), window)
                token_idx[nested[group]] = inner.positions(
                    child[group], token_idx[nested[group]]
                )
        return outer.positions(np.minimum(queue, self.n_direct), token_idx)

    @cached_property
    def _levels(self) -> list[np.ndarray]:
        """Queue sizes at each level of the tree, starting from the leaves (the sources)."""
        levels, sizes = [], self.nested_sizes
        while len(sizes) > 1:
            levels.append(sizes)
            sizes = np.add.reduceat(sizes, np.arange(0, len(sizes), self.fan_out))
        return levels


def _plan_mixture(
    encoded_df: DataFrame, window: int, weights: Mapping[str, float], max_queues: int
) -> tuple[int, Mixture]:
    """Return the document count and the mixture, which stores only a hash and size per source."""
    name_col = F.when(F.col("source").isin(list(weights)), F.col("source")).alias(
        "name"
    )
    stats = (
        encoded_df.groupBy(F.xxhash64("source").alias("hash"), name_col)
        .agg(F.sum("doc_tokens").alias("size"), F.count("*").alias("n_docs"))
        .toArrow()
        .sort_by([("name", "ascending"), ("size", "descending"), ("hash", "ascending")])
    )
    names = stats["name"][: len(weights) + max_queues].to_pylist()
    sizes, nested_sizes = np.split(stats["size"].to_numpy(), [len(names)])
    sizes = np.append(sizes, nested_sizes.sum())
    corpus_shares = np.maximum(sizes, 1) / max(sizes.sum(), 1)
    shares = [
        weights.get(name, share) for name, share in zip([*names, None], corpus_shares)
    ]
    schedule = DeficitRoundRobin(sizes, np.array(shares, float), window)
    hashes = pd.Index(stats["hash"].to_numpy())
    n_docs = int(stats["n_docs"].to_numpy().sum())
    return n_docs, Mixture(hashes, schedule, nested_sizes, max(max_queues, 2))


def _split_into_pieces(
    docs: pa.RecordBatch, mixture: Mixture, id_type: np.dtype
) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(docs["ids"].to_pylist()), id_type).astype("<u4")
    doc_tokens = docs["doc_tokens"].to_numpy()
    doc_starts = lengths_to_offsets(doc_tokens)[:-1]
    queues = mixture.sources.get_indexer(docs["source_hash"].to_numpy())
    schedule = mixture.schedule
    shifts = docs["offset"].to_numpy() - doc_starts

    def locate_tokens(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map token indices in this block to their document, queue and index in that queue."""
        doc = np.searchsorted(doc_starts, indices, side="right") - 1
        return doc, queues[doc], indices + shifts[doc]

    # Position the tokens of nested sources individually, then merge contiguous ones into pieces.
    doc_ends = doc_starts + doc_tokens
    is_nested = queues >= mixture.n_direct
    strides = np.where(is_nested, 1, schedule.shortest_turns.take(queues, mode="clip"))
    turn_samples = np.concatenate(
        [*map(np.arange, doc_starts, doc_ends, strides), doc_ends - 1]
    )
    doc, queue, token_idx = locate_tokens(turn_samples)
    queue = np.minimum(queue, mixture.n_direct)
    turn_starts = (
        schedule.sent(queue, schedule.cycle_of(queue, token_idx)) - shifts[doc]
    )
    turn_starts = np.where(is_nested[doc], turn_samples, turn_starts)
    starts = np.unique(np.maximum(turn_starts, doc_starts[doc]))
    batches = np.split(starts, range(_TOKENS_PER_BATCH, len(starts), _TOKENS_PER_BATCH))
    positions = np.concatenate(
        [mixture.positions(*locate_tokens(batch)[1:]) for batch in batches]
    )
    doc = locate_tokens(starts)[0]
    can_merge = (
        is_nested[doc]
        & (starts > doc_starts[doc])
        & (np.diff(positions, prepend=0) == 1)
    )
    is_piece_start = ~can_merge | (positions % schedule.window == 0)
    starts, positions = starts[is_piece_start], positions[is_piece_start]

    capacity = schedule.window - positions % schedule.window
    split = np.flatnonzero(capacity < np.diff(starts, append=len(ids)))
    starts, positions = (
        np.insert(x, split + 1, (x + capacity)[split]) for x in (starts, positions)
    )
    doc, bounds = locate_tokens(starts)[0], np.append(starts, len(ids))
    sequence_id, offset = np.divmod(positions, schedule.window)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc),
            "source": docs["source"].take(doc),
            "start": starts - doc_starts[doc],
            "length": np.diff(bounds),
            "doc_tokens": doc_tokens[doc],
            "sequence_id": sequence_id,
            "offset": offset,
            "ids": to_binary_array(ids, bounds),
        }
    )
