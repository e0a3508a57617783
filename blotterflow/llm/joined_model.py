"""A join-based Kneser-Ney model covering every word and n-gram seen at least ``min_count`` times.

The model is stored in tables and joined to the texts. Only the ids of the most frequent words are
broadcast, so neither ``max_words`` nor ``max_ngrams`` affects the scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotterflow.frames import union_all
from blotterflow.llm import ngram_table
from blotterflow.llm.blocks import (
    to_binary_array,
    iter_block_slices,
    lengths_to_offsets,
    find_run_starts,
    to_byte_planes,
)
from blotterflow.llm.kneser_ney import END, START, UNKNOWN, ModelSize
from blotterflow.llm.ngram_table import ID_TYPE, read_block_ids
from blotterflow.llm.vocabulary import (
    Tokenizer,
    Vocabulary,
    build_vocabulary,
    count_words,
)
from blotterflow.llm.workspace import (
    Workspace,
    coalesce_for_passes,
    compute_num_passes,
    scratch,
    use_small_batches,
)

_ID_BUCKETS = 4096
_NUMBERING_PASSES, _SCORING_PASSES = 6, 14
_RUN_LENGTH_BITS = 14
_BLOCK_DDL = (
    "block long, turn long, row_nos array<long>, learned array<boolean>, ids binary"
)
_COSTS_DDL = "row_no long, cost double, word_cost double, cost_error double"


@dataclass(frozen=True)
class Lexicon:
    """A word-to-id mapping with an in-memory ``head`` and a stored ``tail``.

    ``head`` holds the most frequent words. ``tail`` maps the hash (``key``) of every other word in
    the lexicon to its id (``value``).
    """

    head: Vocabulary
    tail: DataFrame
    n_listed: int

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        tokenizer: Tokenizer,
        model_size: ModelSize,
        workspace: Workspace,
    ) -> "Lexicon":
        """Assign ids to words seen at least ``min_count`` times. All others map to ``UNKNOWN``."""
        with scratch(texts.sparkSession) as temp_workspace:
            counts = temp_workspace.table(count_words(texts, tokenizer))
            head = build_vocabulary(counts, model_size.max_words, model_size.min_count)
            max_tail_count = int(head.counts.min(initial=2**63 - 1)) - 1
            bucket = F.pmod("word", F.lit(_ID_BUCKETS))
            rank_in_bucket = F.row_number().over(
                Window.partitionBy(bucket).orderBy("word")
            )
            word_id = (len(head) + rank_in_bucket * _ID_BUCKETS + bucket).cast("int")
            tail, n_tail = workspace.counted_table(
                counts.where(
                    F.col("count").between(model_size.min_count, max_tail_count)
                ).select(F.col("word").alias("key"), word_id.alias("value"))
            )
        return cls(head, tail, len(head) + n_tail)


def lookup_head_ids(
    head: Vocabulary, hashes: np.ndarray, n_words: np.ndarray
) -> dict[str, pa.Array]:
    """Look up each text's word ``ids`` in ``head``, and return the hashes not found as ``rare``."""
    ranks = head.ranks(hashes)
    offsets = lengths_to_offsets(n_words)
    rare_offsets = pa.array(lengths_to_offsets(ranks < 0)[offsets], pa.int32())
    rare_hashes = pa.ListArray.from_arrays(
        rare_offsets, hashes.view(np.int64)[ranks < 0]
    )
    return {
        "ids": to_binary_array((ranks + UNKNOWN + 1).astype(ID_TYPE), offsets),
        "rare": rare_hashes,
    }


@dataclass(frozen=True)
class NumberedTexts:
    """Stored ``blocks`` of texts encoded as word ids, each assigned to a scoring pass (``turn``)."""

    blocks: DataFrame
    n_ids: int
    n_turns: int

    @classmethod
    def of(
        cls, df: DataFrame, lexicon: Lexicon, order: int, workspace: Workspace
    ) -> "NumberedTexts":
        """Resolve the ids of rare words by joining with the lexicon's tail, and store the blocks.

        ``df`` must be a stored table with a unique ``row_no``, ``n_words``, ``learned`` and the
        fields returned by ``lookup_head_ids``.
        """
        runs = df.groupBy(F.shiftright("row_no", _RUN_LENGTH_BITS)).agg(
            F.sum(F.col("n_words") + 2)
        )
        runs, run_sizes = np.array(sorted(runs.collect()) or [(0, 0)]).T
        n_ids = int(run_sizes.sum())
        run_offsets = lengths_to_offsets(run_sizes)[:-1]
        # Each word needs one n-gram lookup per order.
        n_turns = compute_num_passes(order * n_ids, _SCORING_PASSES)
        # Numbering passes read row ranges and scoring passes whole row groups, so scans skip the rest.
        pass_ids = (
            run_offsets * compute_num_passes(n_ids, _NUMBERING_PASSES) // max(n_ids, 1)
        )
        row_bounds = (
            np.append(runs[find_run_starts(pass_ids)], runs[-1] + 1) << _RUN_LENGTH_BITS
        ).tolist()
        parts = [
            df.where(F.col("row_no").between(start, end - 1))
            for start, end in pairwise(row_bounds)
        ]
        base_turns = (i * n_turns // len(parts) for i in range(len(parts)))
        blocks = (
            _resolve_rare_word_ids(part, lexicon, turn, n_turns)
            for part, turn in zip(parts, base_turns)
        )
        return cls(
            union_all(map(workspace.by_single_rows().table, blocks)), n_ids, n_turns
        )


def compute_text_costs(
    texts: NumberedTexts, lexicon: Lexicon, model_size: ModelSize, workspace: Workspace
) -> DataFrame:
    """Train on the texts flagged ``learned``, then store one ``_COSTS_DDL`` row for every text.

    ``cost`` is the mean -log10 probability per token; ``word_cost`` uses unigram probabilities.
    """
    uniform_prob = 1 / (lexicon.n_listed + 2)
    # All out-of-vocabulary words share the probability mass of the unknown token.
    oov_penalty = np.log10(lexicon.head.n_distinct - lexicon.n_listed + 1)

    def score_block(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        ids = read_block_ids(block)
        probs_by_order = interpolation.probabilities(ids, lookup_results, uniform_prob)
        tokens = ids[ids != START]
        offsets = np.append(0, np.flatnonzero(tokens == END) + 1)
        penalties = (tokens == UNKNOWN) * oov_penalty
        n_tokens = np.diff(offsets)
        word_costs, costs = (penalties - np.log10(probs_by_order[n]) for n in (0, -1))
        sums = np.add.reduceat([costs, word_costs, costs**2], offsets[:-1], axis=1)
        cost, word_cost, mean_square = sums / n_tokens
        std_error = np.sqrt(np.maximum(mean_square - cost**2, 0) / n_tokens)
        metrics = {"cost": cost, "word_cost": word_cost, "cost_error": std_error}
        return pa.table(
            {"row_no": block["row_nos"].combine_chunks().flatten(), **metrics}
        )

    def score_blocks(blocks: DataFrame) -> DataFrame:
        lookup_results = ngram_table.look_up(blocks, table).groupBy("block")
        return (
            blocks.groupBy("block")
            .cogroup(lookup_results)
            .applyInArrow(score_block, _COSTS_DDL)
        )

    blocks = coalesce_for_passes(texts.blocks, texts.n_turns)
    parts = (blocks.where(F.col("turn") == turn) for turn in range(texts.n_turns))
    with (
        use_small_batches(blocks.sparkSession, n_rows=1),
        ngram_table.counted(texts.blocks, texts.n_ids, model_size) as table,
    ):
        interpolation = table.interpolation
        return union_all(workspace.table(score_blocks(part)) for part in parts)


def _iter_id_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each block of rows with its concatenated ``ids`` and the word count of each row."""
    for block in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_block_slices(batch["ids"])
    ):
        ids_by_text = [np.frombuffer(ids, ID_TYPE) for ids in block["ids"].to_pylist()]
        yield block, np.concatenate(ids_by_text), np.array(
            [len(ids) for ids in ids_by_text]
        )


def _with_lookup_results(
    df: DataFrame, lookup_keys: DataFrame, lookup_table: DataFrame
) -> DataFrame:
    """Add ``answers``: the ``place`` and ``value`` of each ``key`` found in the lookup table."""
    answers = F.collect_list(F.struct("place", "value")).alias("answers")
    # A row's matches are spread across all tasks, so map-side aggregation would save nothing.
    matches = lookup_keys.join(lookup_table.hint("shuffle_hash"), "key").repartition(
        "row_no"
    )
    return df.join(matches.groupBy("row_no").agg(answers), "row_no", "left")


def _unpack_lookup_results(
    block: pa.RecordBatch, row_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a block's ``answers`` into positions and values, shifting positions by row offset."""
    positions, values = (
        field.to_numpy() for field in block["answers"].flatten().flatten()
    )
    n_matches = block["answers"].value_lengths().fill_null(0).to_numpy()
    return positions + np.repeat(row_offsets[:-1], n_matches), values


def _resolve_rare_word_ids(
    df: DataFrame, lexicon: Lexicon, base_turn: int, n_turns: int
) -> DataFrame:
    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_turn = base_turn + TaskContext.get().partitionId()
        for turn, (block, ids, n_words) in enumerate(
            _iter_id_blocks(batches), first_turn
        ):
            rare_idx = np.flatnonzero(ids == UNKNOWN)
            offsets = lengths_to_offsets(n_words)
            positions, values = _unpack_lookup_results(
                block, np.searchsorted(rare_idx, offsets)
            )
            ids[rare_idx[positions]] = values
            ids = np.insert(
                ids, np.repeat(offsets, 2)[1:-1], np.tile([START, END], len(block))
            )
            row_nos, learned = (
                pa.ListArray.from_arrays([0, len(block)], block[name])
                for name in ("row_no", "learned")
            )
            columns = {
                "row_nos": row_nos,
                "learned": learned,
                "ids": [to_byte_planes(ids)],
            }
            yield pa.record_batch(
                {"block": block["row_no"][:1], "turn": [turn % n_turns], **columns}
            )

    lookup_keys = df.select("row_no", F.posexplode("rare").alias("place", "key"))
    joined = _with_lookup_results(
        df.select("row_no", "learned", "ids"), lookup_keys, lexicon.tail
    )
    return joined.mapInArrow(build_blocks, _BLOCK_DDL)
