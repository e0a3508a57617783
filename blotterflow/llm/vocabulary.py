"""Count words across a corpus and build a bounded vocabulary of the most frequent ones."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from blotterflow.llm.blocks import iter_text_blocks
from blotterflow.llm.tallies import Tally, partial_sums

# Maps texts to their concatenated word hashes and the number of words in each text.
Tokenizer = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

_BINS_PER_DOUBLING = 32


@dataclass(frozen=True)
class Vocabulary:
    """Word hashes and counts, most frequent first. The totals include out-of-vocabulary words."""

    words: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_distinct: int

    def __len__(self) -> int:
        return len(self.words)

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Return the frequency rank of each word, or -1 if it is out of vocabulary."""
        return self._index.get_indexer(hashes.view(np.int64))

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)


def count_words(texts: DataFrame, tokenize: Tokenizer) -> DataFrame:
    """Return ``word`` and ``count`` for every word in a DataFrame with one binary text column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = (
            Tally.count(tokenize(block)[0].view(np.int64))
            for block in iter_text_blocks(batches)
        )
        for tally in partial_sums(tallies):
            yield pa.record_batch({"word": tally.keys, "count": tally.amounts[0]})

    counts = texts.mapInArrow(count_partition, "word long, count long")
    return counts.groupBy("word").agg(F.sum("count").alias("count"))


def build_count_histogram(counts: DataFrame) -> list[Row]:
    """Return a log-scale histogram of ``count``, highest bin first.

    Each bin has its minimum count (``least``), row count (``n``) and sum of counts (``tokens``).
    """
    bin_id = F.floor(F.log2("count") * _BINS_PER_DOUBLING)
    aggs = (
        F.min("count").alias("least"),
        F.count("*").alias("n"),
        F.sum("count").alias("tokens"),
    )
    return sorted(counts.groupBy(bin_id).agg(*aggs).collect(), reverse=True)


def find_count_threshold(histogram: list[Row], max_rows: int) -> int:
    """Return the lowest bin minimum that, used as a threshold, keeps at most ``max_rows`` rows."""
    within_limit = np.cumsum([row.n for row in histogram]) <= max_rows
    return min(
        (row.least for row, fits in zip(histogram, within_limit) if fits),
        default=2**63 - 1,
    )


def build_vocabulary(
    counts: DataFrame, max_words: int, min_count: int = 1
) -> Vocabulary:
    """Build a vocabulary of up to ``max_words`` words from the materialized ``counts``.

    Words with equal counts are kept or dropped together. The threshold comes from a histogram of
    the counts, which avoids sorting or collecting the full table.
    """
    histogram = build_count_histogram(counts)
    threshold = find_count_threshold(histogram, max_words)
    frequent_df = counts.where(F.col("count") >= max(threshold, min_count)).select(
        "word", "count"
    )
    table = frequent_df.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    return Vocabulary(
        table["word"].to_numpy(),
        table["count"].to_numpy(),
        n_tokens=sum(row.tokens for row in histogram),
        n_distinct=sum(row.n for row in histogram),
    )
