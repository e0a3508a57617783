"""A class-based bigram language model (Brown et al., 1992).

A word's probability is P(class | previous class) * P(word | class). Classes are learned by exchange
clustering. Frequent words are clustered individually, while rare words are bucketed by their first
and last byte (the ``bundle`` column), which also assigns a class to unseen words. Both factors use
Witten-Bell smoothing, and exact counts are kept for every word.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotterflow.errors import BadSetting
from blotterflow.frames import collect_as_ndarray
from blotterflow.llm import exchange, tallies
from blotterflow.llm.blocks import (
    lengths_to_offsets,
    dictionary_encode_words,
    hash_words,
    map_blocks,
    iter_text_blocks,
)
from blotterflow.llm.corpus import Corpus
from blotterflow.llm.exchange import UNIT_BITS, Clustering
from blotterflow.llm.tallies import Tally
from blotterflow.llm.vocabulary import Vocabulary, build_vocabulary
from blotterflow.llm.workspace import broadcast, materialize_result, scratch

N_WORD_BUCKETS = 1021

_PARTIAL_SCORES_DDL = (
    "n_tokens long, n_known long, log_counts double, score double,"
    " rare array<struct<word: long, bundle: long, if_unseen: long>>"
)


@dataclass(frozen=True)
class ClassModelSettings:
    """Settings for clustering words into ``n_classes`` classes over ``n_sweeps`` passes.

    Words seen at least ``min_count`` times are clustered individually. Counts are broadcast for
    those words or for up to ``broadcast_words`` words, whichever is more, and the rest are looked
    up with a join. ``broadcast_words`` does not affect scores.
    """

    n_classes: int = 64
    n_sweeps: int = 3
    min_count: int = 2
    broadcast_words: int = 2**20

    def __post_init__(self):
        if self.n_classes < 1 or self.min_count < 1:
            raise BadSetting("a model needs a class, and a positive least count")


@dataclass(frozen=True)
class UnitIndex:
    """Assigns ids to clustering units: the text boundary, then frequent words, then buckets."""

    vocabulary: Vocabulary
    n_single: int

    def __len__(self) -> int:
        return 1 + self.n_single + N_WORD_BUCKETS

    def of_tokens(
        self, ranks: np.ndarray, buckets: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        """Map each token to its unit id, inserting a boundary after each text."""
        is_frequent = (ranks >= 0) & (ranks < self.n_single)
        unit_ids = 1 + np.where(is_frequent, ranks, self.n_single + buckets)
        return np.insert(unit_ids, np.cumsum(n_words), 0)


@dataclass(frozen=True)
class ClassBigrams:
    """The broadcast part of the model. ``bundle_words`` counts distinct seen words per bucket."""

    units: UnitIndex
    clustering: Clustering
    bundle_words: np.ndarray

    @property
    def n_texts(self) -> int:
        return int(self.clustering.bigrams[0].sum())

    @cached_property
    def log_steps(self) -> np.ndarray:
        """log10 of each class transition probability divided by the target class's total weight.

        A seen word's weight is its count. The unseen words in a bucket have a combined weight of
        its number of distinct seen words plus one. The end-of-text token has weight 1.
        """
        bigrams = self.clustering.bigrams
        bucket_classes = self.clustering.classes[-N_WORD_BUCKETS:]
        unseen_weights = np.bincount(
            bucket_classes, self.bundle_words + 1, len(bigrams)
        )
        weights = bigrams.sum(axis=0) + unseen_weights
        weights[0] = max(weights[0], 1)
        n_successors = np.maximum((bigrams > 0).sum(axis=1, keepdims=True), 1)
        smoothed = bigrams + n_successors * weights / weights.sum()
        transitions = smoothed / smoothed.sum(axis=1, keepdims=True)
        weights[0] = 1
        return np.log10(
            np.divide(transitions, weights, np.ones_like(smoothed), where=weights > 0)
        )

    def partial_scores(self, texts: list[bytes]) -> pa.StructArray:
        """Compute per-text sums, omitting the count terms of the words returned in ``rare``."""
        hashes, buckets, indices, n_words = _encode_words(texts)
        ranks = self.units.vocabulary.ranks(hashes)
        word_counts = np.zeros_like(hashes)
        word_counts[ranks >= 0] = self.units.vocabulary.counts[ranks[ranks >= 0]]
        ranks = ranks[indices]
        word_counts = word_counts[indices]
        buckets = buckets[indices]
        classes = self.clustering.classes[self.units.of_tokens(ranks, buckets, n_words)]
        ends = np.cumsum(n_words)
        counts = np.insert(word_counts, ends, self.n_texts)
        weights = np.insert(np.maximum(word_counts, 1), ends, 1)
        scores = self.log_steps[np.roll(classes, 1), classes] + np.log10(weights)
        starts = lengths_to_offsets(n_words + 1)[:-1]
        rare_idx = np.flatnonzero(ranks < 0)
        rare_words = pa.StructArray.from_arrays(
            [
                hashes[indices[rare_idx]],
                buckets[rare_idx],
                self.bundle_words[buckets[rare_idx]] + 1,
            ],
            ["word", "bundle", "if_unseen"],
        )
        rare_offsets = pa.array(
            np.searchsorted(rare_idx, lengths_to_offsets(n_words)), pa.int32()
        )
        columns = {
            "n_tokens": n_words + 1,
            "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
            "log_counts": np.add.reduceat(np.log10(counts + 1), starts),
            "score": np.add.reduceat(scores, starts),
            "rare": pa.ListArray.from_arrays(rare_offsets, rare_words),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))


@dataclass(frozen=True)
class ClassModel:
    """Fitted class bigrams and a materialized table of ``count`` by ``word`` and ``bundle``."""

    bigrams: ClassBigrams
    word_counts: DataFrame


def fit_class_model(
    docs: DataFrame, settings: ClassModelSettings = ClassModelSettings()
) -> ClassModel:
    """Fit the model on all rows, splitting on ASCII whitespace and lowercasing ASCII letters.

    An end token is appended to each text, so an empty text has one token. Duplicate rows are not
    removed. With empty input, all buckets are equally likely.
    """
    corpus = Corpus(docs)
    texts_df = corpus.rows.select(corpus.text_bytes.alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        _count_words, "word long, bundle long, count long"
    )
    word_counts_df = materialize_result(
        partial_counts_df.groupBy("word", "bundle").agg(F.sum("count").alias("count"))
    )
    frequent_vocab = build_vocabulary(word_counts_df, sys.maxsize, settings.min_count)
    vocabulary = max(
        frequent_vocab,
        build_vocabulary(word_counts_df, settings.broadcast_words),
        key=len,
    )
    unit_index = UnitIndex(vocabulary, len(frequent_vocab))
    bucketed_df = word_counts_df.where(F.col("count") < settings.min_count)
    bucket_sizes = collect_as_ndarray(
        bucketed_df.groupBy("bundle").count(), {"bundle": N_WORD_BUCKETS}
    )

    unit_index_bc = broadcast(
        corpus.spark, UnitIndex(frequent_vocab, len(frequent_vocab))
    )
    n_shards = tallies.estimate_shard_count(vocabulary.n_tokens)

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Tally]:
        return (
            _count_unit_bigrams(block, unit_index_bc.value)
            for block in iter_text_blocks(batches)
        )

    with scratch(corpus.spark) as workspace:
        slices = exchange.build_bigram_slices(
            texts_df, count_bigrams, n_shards, len(unit_index), workspace
        )
        unit_index_bc.destroy()
        clustering = exchange.cluster_units(
            slices, len(unit_index), settings.n_classes, settings.n_sweeps
        )
    bigrams = ClassBigrams(unit_index, clustering, bucket_sizes[:, 0].astype(np.int64))
    return ClassModel(bigrams, word_counts_df)


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return the ``doc_id``, log10 probability ``score`` and ``perplexity`` of each row.

    ``n_tokens`` includes the end token, ``n_known`` counts the tokens seen in training, and
    ``train_tokens`` is the number of tokens in the training corpus. ``base_score`` is the log10
    probability under a unigram baseline with add-one smoothing.
    """
    corpus, bigrams = Corpus(docs), model.bigrams
    bigrams_bc = broadcast(corpus.spark, bigrams)
    partial_scores = map_blocks(
        lambda texts: bigrams_bc.value.partial_scores(texts),
        _PARTIAL_SCORES_DDL,
        corpus.text_bytes,
    )
    partial_scores_df = materialize_result(
        corpus.rows.select(
            corpus.doc_id.alias("doc_id"), partial_scores.alias("sums")
        ).select(F.monotonically_increasing_id().alias("row_no"), "doc_id", "sums.*")
    )
    rare_scores_df = (
        partial_scores_df.select("row_no", F.inline("rare"))
        .join(model.word_counts, ["word", "bundle"], "left")
        .groupBy("row_no")
        .agg(
            F.count("count").alias("rare_n_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
            F.sum(F.log10(F.coalesce("count", "if_unseen"))).alias("rare_score"),
        )
    )
    n_known, log_counts, score = (
        F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
        for name in ("n_known", "log_counts", "score")
    )
    train_tokens = bigrams.units.vocabulary.n_tokens + bigrams.n_texts
    n_distinct = bigrams.units.vocabulary.n_distinct + bool(bigrams.n_texts)
    log_total = float(np.log10(train_tokens + n_distinct + 1))
    return partial_scores_df.join(rare_scores_df, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _encode_words(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct words' hashes and buckets, token dictionary indices, and words per text."""
    words, indices, n_words = dictionary_encode_words([text.lower() for text in texts])
    _, offsets_buffer, data = words.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(words) + 1)
    data = np.frombuffer(data, np.uint8)
    first_bytes = data[offsets[:-1]].astype(np.int64)
    last_bytes = data[offsets[1:] - 1]
    hashes = hash_words(words.to_numpy(zero_copy_only=False)).view(np.int64)
    return (
        hashes,
        (first_bytes * 97 + last_bytes) % N_WORD_BUCKETS,
        indices.astype(np.int64),
        n_words,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_block(texts: list[bytes]) -> Tally:
        hashes, buckets, indices, _ = _encode_words(texts)
        counts = np.bincount(indices)
        return Tally(hashes, np.stack([counts, counts * buckets]))[np.argsort(hashes)]

    for tally in tallies.partial_sums(map(count_block, iter_text_blocks(batches))):
        counts, buckets = tally.amounts[0], tally.amounts[1] // tally.amounts[0]
        yield pa.record_batch({"word": tally.keys, "bundle": buckets, "count": counts})


def _count_unit_bigrams(texts: list[bytes], unit_index: UnitIndex) -> Tally:
    hashes, buckets, indices, n_words = _encode_words(texts)
    unit_ids = unit_index.of_tokens(
        unit_index.vocabulary.ranks(hashes)[indices], buckets[indices], n_words
    )
    return Tally.count(np.roll(unit_ids, 1) << UNIT_BITS | unit_ids)
