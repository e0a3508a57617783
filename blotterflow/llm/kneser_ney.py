"""Interpolated modified Kneser-Ney n-gram models (Chen and Goodman, 1998), trained with Spark.

Discounts, continuation counts and context totals are computed from the unpruned counts of all
n-grams in the training texts. The model then retains the most frequent n-grams in sorted hash
arrays. The probability mass of pruned n-grams goes to the backoff weight of their context, so that
probabilities still sum to 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotterflow.errors import BadSetting
from blotterflow.llm import tallies
from blotterflow.llm.blocks import (
    lengths_to_offsets,
    find_run_starts,
    mix64,
    iter_text_blocks,
)
from blotterflow.llm.tallies import Tally
from blotterflow.llm.vocabulary import (
    Tokenizer,
    Vocabulary,
    build_vocabulary,
    count_words,
)
from blotterflow.llm.workspace import broadcast, scratch

# An n-gram is packed into one integer, WORD_BITS bits per word id, with the last word in the low bits.
WORD_BITS = 20
START, END, UNKNOWN, _FIRST_WORD = range(4)

# Fallback discounts for counts of 1, 2 and 3+, used when the counts of counts give no valid estimate.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class ModelSize:
    """Model size limits. The broadcast takes at most 16 bytes per word and 24 per n-gram of each order."""

    order: int = 3
    max_words: int = 500_000
    max_ngrams: int = 1_000_000
    min_count: int = 2

    def __post_init__(self):
        if not 2 <= self.order <= 63 // WORD_BITS:
            raise BadSetting(f"the order must lie between 2 and {63 // WORD_BITS}")
        if self.max_words > 2**WORD_BITS - _FIRST_WORD:
            raise BadSetting(f"a model has at most {2**WORD_BITS - _FIRST_WORD} words")


@dataclass(frozen=True)
class OrderCounts:
    """The retained n-grams, context totals and discounts for one n-gram order.

    The highest order uses raw counts. Lower orders use continuation counts (distinct preceding words).
    """

    listed: Tally
    contexts: Tally
    discounts: np.ndarray


@dataclass(frozen=True)
class SortedHashes:
    """A lookup table from n-grams to floats, stored as parallel arrays sorted by n-gram hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "SortedHashes":
        hashes = mix64(keys)
        sort_order = np.argsort(hashes)
        return cls(hashes[sort_order], values[sort_order].astype(np.float32))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        result = np.full(len(keys), default)
        if len(self.hashes):
            query_hashes = mix64(keys)
            # Probe in ascending order for better cache locality on large arrays.
            sort_order = np.argsort(
                (query_hashes >> np.uint64(48)).astype(np.uint16), kind="stable"
            )
            query_hashes = query_hashes[sort_order]
            indices = np.minimum(
                np.searchsorted(self.hashes, query_hashes), len(self.hashes) - 1
            )
            hits = self.hashes[indices] == query_hashes
            result[sort_order[hits]] = self.values[indices[hits]]
        return result


@dataclass(frozen=True)
class KneserNey:
    """Discounted n-gram probabilities and context backoff weights for each order, lowest first."""

    shares: list[SortedHashes]
    backoffs: list[SortedHashes]

    @classmethod
    def from_counts(cls, orders: list[OrderCounts]) -> "KneserNey":
        discounted_probs, backoffs = [], []
        for order in orders:
            ngrams = order.listed.keys
            counts = order.listed.amounts[0]
            contexts = ngrams >> WORD_BITS
            totals = order.contexts.amounts[
                0, np.searchsorted(order.contexts.keys, contexts)
            ]
            probs = (counts - order.discounts[np.minimum(counts, 3) - 1]) / totals
            starts = find_run_starts(contexts)
            discounted_probs.append(SortedHashes.of(ngrams, probs))
            backoffs.append(
                SortedHashes.of(contexts[starts], 1 - np.add.reduceat(probs, starts))
            )
        return cls(discounted_probs, backoffs)

    def probabilities(
        self, ngrams: np.ndarray, base_prob: np.ndarray | float
    ) -> list[np.ndarray]:
        """Return the probability of each n-gram's last word at every order, lowest first.

        ``base_prob`` is its probability under the distribution that the lowest order backs off to.
        """
        probs = [base_prob]
        for order, (discounted_probs, backoffs) in enumerate(
            zip(self.shares, self.backoffs), 1
        ):
            keys = ngram_suffixes(ngrams, order)
            probs.append(
                discounted_probs.get(keys, 0.0)
                + backoffs.get(keys >> WORD_BITS, 1.0) * probs[-1]
            )
        return probs[1:]


def fit_vocabulary(
    texts: DataFrame, tokenizer: Tokenizer, size: ModelSize
) -> Vocabulary:
    """Build the model's vocabulary. Out-of-vocabulary words map to ``UNKNOWN``."""
    with scratch(texts.sparkSession) as workspace:
        counts = workspace.table(count_words(texts, tokenizer))
        return build_vocabulary(counts, size.max_words, size.min_count)


def uniform_probability(vocabulary: Vocabulary) -> float:
    """Return the uniform probability over the vocabulary plus ``UNKNOWN`` and ``END``."""
    return 1 / (len(vocabulary) + 2)


def ngram_suffixes(ngrams: np.ndarray, n_words: int) -> np.ndarray:
    return ngrams & ((1 << WORD_BITS * n_words) - 1)


def extract_ngrams(
    hashes: np.ndarray, n_words: np.ndarray, vocabulary: Vocabulary, order: int
) -> np.ndarray:
    """Return the packed n-gram ending at each word of each text, and at its ``END`` token."""
    ids = np.insert(vocabulary.ranks(hashes) + _FIRST_WORD, np.cumsum(n_words), END)
    positions = np.arange(len(ids)) - np.repeat(
        lengths_to_offsets(n_words + 1)[:-1], n_words + 1
    )
    ngrams = ids.copy()
    for lag in range(1, order):
        ngrams |= (
            np.where(positions >= lag, np.roll(ids, lag), START) << WORD_BITS * lag
        )
    return ngrams


def count_ngrams(
    texts: DataFrame, tokenizer: Tokenizer, vocabulary: Vocabulary, size: ModelSize
) -> list[OrderCounts]:
    """Count n-grams in binary texts, lowest order first. Each order is derived from the one above."""
    broadcast_vocab = broadcast(texts.sparkSession, vocabulary)
    order = size.order

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Tally]:
        for block in iter_text_blocks(batches):
            yield Tally.count(
                extract_ngrams(*tokenizer(block), broadcast_vocab.value, order)
            )

    counts = tallies.aggregate_tallies(texts, count_partition, "count")
    orders = []
    count = F.col("count")
    context = F.shiftright("key", WORD_BITS).alias("context")
    with scratch(texts.sparkSession) as workspace:
        for n_words in range(order, 0, -1):
            counts = workspace.table(counts)
            frequent = counts.where(count >= size.min_count)
            retained = workspace.table(
                frequent.orderBy(count.desc(), "key").limit(size.max_ngrams)
            )
            totals = counts.groupBy(context).agg(F.sum(count))
            contexts = totals.join(
                retained.select(context).distinct(), "context", "semi"
            )
            counts_of_counts = np.array(
                counts.agg(*(F.count_if(count == n) for n in range(1, 5))).first()
            )
            collected = (Tally.of(df.toArrow()) for df in (retained, contexts))
            orders.append(OrderCounts(*collected, discounts(counts_of_counts)))
            suffix = F.col("key") % (1 << WORD_BITS * (n_words - 1))
            counts = counts.groupBy(suffix.alias("key")).count()
    return orders[::-1]


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the three discounts from the numbers of n-grams with a count of 1, 2, 3 and 4."""
    n, counts = counts_of_counts, np.arange(1, 4)
    if n.all():
        estimates = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (estimates > 0).all():
            return estimates
    return np.array(_DEFAULT_DISCOUNTS)
