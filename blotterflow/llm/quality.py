"""Quality filtering using surface heuristics and per-language n-gram perplexity bands.

A Kneser-Ney model is trained on all documents that look like prose. A document whose perplexity is
far above the norm for its language is treated as noise, and one far below it as filler.
"""

from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotterflow.frames import broadcast_if_small
from blotterflow.llm.blocks import (
    lengths_to_offsets,
    hash_split_texts,
    rolling_hashes,
    map_blocks,
)
from blotterflow.llm.corpus import Corpus
from blotterflow.llm.joined_model import (
    Lexicon,
    NumberedTexts,
    lookup_head_ids,
    compute_text_costs,
)
from blotterflow.llm.kneser_ney import ModelSize
from blotterflow.llm.vocabulary import Vocabulary
from blotterflow.llm.workspace import (
    broadcast,
    materialize_result,
    scratch,
    use_small_batches,
)

MIN_WORDS = 10
REPEAT_WINDOW, MAX_REPEAT_PERCENT = 5, 20
MAX_TRAINING_SYMBOLS_PER_WORD = 0.1

SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_DDL = ", ".join(f"{name} long" for name in _COUNTS) + (
    ", base_failed boolean, learned boolean, ids binary, rare array<long>"
)
_TEXTS_PER_BATCH = 512
_BINS_PER_DECADE = 1000
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class PerplexityBands:
    """Limits on how far a document's log10 perplexity may deviate from its language's median.

    The band's half-width is ``deviations`` robust standard deviations, and at least ``min_reach``.
    A document must fall outside the band by ``standard_errors`` standard errors of its own mean, so
    that short documents are not rejected by chance. A language with fewer than ``min_documents``
    documents falls back to the corpus-wide band.
    """

    deviations: float = 4.0
    min_reach: float = 0.5
    standard_errors: float = 2.0
    min_documents: int = 30


def assess_quality(
    docs: DataFrame,
    size: ModelSize = ModelSize(),
    bands: PerplexityBands = PerplexityBands(),
) -> DataFrame:
    """Return the ``doc_id``, quality metrics and ``kept`` flag for every row.

    Words are split on ASCII whitespace. ``word_chars`` counts their characters, ``n_symbols`` the
    characters in ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words in five-word windows that occur more than once. ``base_failed``
    flags texts with fewer than ten words (including null and empty) or over 20% repeated words.

    Any other document is kept unless its ``perplexity`` lies outside ``lower`` and ``upper``, and
    ``reason`` names the rule that failed. Duplicates lower a text's perplexity without lowering its
    quality, so the lower bound rejects a document only if its unigram perplexity is also too low.
    A null or missing ``lang`` is treated as its own language, and duplicate rows count separately.
    """
    corpus = Corpus(docs)
    assessed = _apply_quality_rules(
        corpus, [corpus.doc_id.alias("doc_id")], size, bands
    )
    return assessed.select(
        "doc_id",
        *_COUNTS,
        "base_failed",
        F.col("reason").isNull().alias("kept"),
        "reason",
        F.pow(10, "cost").alias("perplexity"),
        *(F.pow(10, F.col("band")[bound]).alias(bound) for bound in ("lower", "upper")),
    )


def drop_low_quality(
    docs: DataFrame,
    size: ModelSize = ModelSize(),
    bands: PerplexityBands = PerplexityBands(),
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, unchanged."""
    corpus = Corpus(docs)
    return corpus.restore(
        _apply_quality_rules(corpus, [F.col("*")], size, bands).where("reason IS NULL")
    )


def count_repeated_words(hashes: np.ndarray) -> int:
    """Count the words covered by windows that occur more than once in a text."""
    windows = rolling_hashes(hashes, REPEAT_WINDOW)
    sorted_windows = np.sort(windows)
    duplicates = sorted_windows[1:][sorted_windows[1:] == sorted_windows[:-1]]
    if not len(duplicates):
        return 0
    is_repeat_start = (
        duplicates.take(duplicates.searchsorted(windows), mode="clip") == windows
    )
    return int(
        np.count_nonzero(np.convolve(is_repeat_start, np.ones(REPEAT_WINDOW, bool)))
    )


def _count_repeated_words_per_text(
    hashes: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Apply ``count_repeated_words`` per text. One sort of all windows rules out most texts."""
    windows = rolling_hashes(hashes, REPEAT_WINDOW)
    offsets = lengths_to_offsets(n_words)
    text_prefixes = np.repeat(np.arange(len(n_words)) << 32, n_words)[: len(windows)]
    window_keys = np.sort(text_prefixes | (windows >> np.uint64(32)).view(np.int64))
    counts = np.zeros(len(n_words), np.int64)
    for text_index in np.unique(
        window_keys[1:][window_keys[1:] == window_keys[:-1]] >> 32
    ):
        counts[text_index] = count_repeated_words(
            hashes[offsets[text_index] : offsets[text_index + 1]]
        )
    return counts


class _SurfaceFeatures:
    """Word hashes and model-independent metrics for a block of texts."""

    def __init__(self, texts: list[bytes]):
        self.hashes, self.n_words = hash_split_texts(texts)
        self.n_repeat_words = _count_repeated_words_per_text(self.hashes, self.n_words)
        self.n_symbols = np.array(
            [len(t) - len(t.translate(None, SYMBOLS)) for t in texts]
        )
        is_repetitive = 100 * self.n_repeat_words > MAX_REPEAT_PERCENT * self.n_words
        self.base_failed = (self.n_words < MIN_WORDS) | is_repetitive
        has_few_symbols = self.n_symbols <= MAX_TRAINING_SYMBOLS_PER_WORD * self.n_words
        self.is_prose = has_few_symbols & ~self.base_failed


def _extract_training_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and word counts of the texts eligible for training."""
    features = _SurfaceFeatures(texts)
    is_prose = features.is_prose
    return (
        features.hashes[np.repeat(is_prose, features.n_words)],
        features.n_words[is_prose],
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = text.split(b"\n")
    non_blank_lines = list(compress(lines, map(bytes.strip, lines)))
    return len(non_blank_lines) - len(set(non_blank_lines))


def _compute_metrics(texts: list[bytes], head_vocab: Vocabulary) -> pa.StructArray:
    """Return one ``_METRICS_DDL`` row per text."""
    features = _SurfaceFeatures(texts)
    columns = {
        "n_words": features.n_words,
        "word_chars": [len(text.translate(None, _NON_WORD_BYTES)) for text in texts],
        "n_symbols": features.n_symbols,
        "n_dup_lines": list(map(_count_duplicate_lines, texts)),
        "n_repeat_words": features.n_repeat_words,
        "base_failed": features.base_failed,
        "learned": features.is_prose,
        **lookup_head_ids(head_vocab, features.hashes, features.n_words),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _with_metrics(
    corpus: Corpus, passthrough_cols: list[Column], lexicon: Lexicon
) -> DataFrame:
    head_vocab = broadcast(corpus.spark, lexicon.head)
    text = corpus.text_bytes
    metrics = map_blocks(
        lambda texts: _compute_metrics(texts, head_vocab.value), _METRICS_DDL, text
    )
    language = corpus.label("lang").alias("language")
    metrics_df = corpus.rows.select(
        *passthrough_cols, language, metrics.alias("measures")
    )
    row_no = F.monotonically_increasing_id().alias("row_no")
    return metrics_df.select("*", "measures.*", row_no).drop("measures")


def _scored(
    corpus: Corpus, passthrough_cols: list[Column], size: ModelSize
) -> DataFrame:
    """Materialize the passthrough columns, metrics and costs, dropping temp tables after use."""
    texts = corpus.rows.select(corpus.text_bytes.alias("text"))
    open_workspace = partial(scratch, corpus.spark, compression="zstd")
    with open_workspace() as workspace, use_small_batches(
        corpus.spark, _TEXTS_PER_BATCH
    ):
        with open_workspace() as scoring_workspace:
            with open_workspace() as encoding_workspace:
                lexicon = Lexicon.fit(
                    texts, _extract_training_words, size, encoding_workspace
                )
                metrics_df = encoding_workspace.table(
                    _with_metrics(corpus, passthrough_cols, lexicon)
                )
                encoded_texts = NumberedTexts.of(
                    metrics_df, lexicon, size.order, scoring_workspace
                )
                metrics_df = workspace.table(metrics_df.drop("ids", "rare", "learned"))
            costs = compute_text_costs(encoded_texts, lexicon, size, workspace)
        return materialize_result(metrics_df.join(costs.hint("shuffle_hash"), "row_no"))


def _apply_quality_rules(
    corpus: Corpus,
    passthrough_cols: list[Column],
    size: ModelSize,
    bands: PerplexityBands,
) -> DataFrame:
    """Return each row's passthrough columns, metrics, ``band`` and rejection ``reason`` or null."""
    scored = _scored(corpus, passthrough_cols, size)
    all_bands = materialize_result(
        _compute_language_bands(scored.where("NOT base_failed"), bands)
    )
    global_band = all_bands.where("language IS NULL").first()
    bounds = ("lower", "upper", "word_lower")
    fallback = F.struct(
        *(F.lit(global_band and global_band[b]).cast("double").alias(b) for b in bounds)
    )
    language_bands = all_bands.where(
        F.col("language").isNotNull() & (F.col("n") >= bands.min_documents)
    )
    language_bands = broadcast_if_small(
        language_bands.select("language", F.struct(*bounds).alias("band"))
    )
    with_band = scored.join(language_bands, "language", "left").withColumn(
        "band", F.coalesce("band", fallback)
    )

    band = F.col("band")
    error_margin = bands.standard_errors * F.col("cost_error")
    too_high = F.col("cost") - error_margin > band["upper"]
    too_low = (F.col("cost") + error_margin < band["lower"]) & (
        F.col("word_cost") + error_margin < band["word_lower"]
    )
    reason = (
        F.when(F.col("n_words") < MIN_WORDS, "too_short")
        .when(F.col("base_failed"), "repetitive")
        .when(too_high, "high_perplexity")
        .when(too_low, "low_perplexity")
    )
    return with_band.withColumn("reason", reason)


def _compute_language_bands(scored: DataFrame, bands: PerplexityBands) -> DataFrame:
    """Compute the band's bounds per ``language``, plus a corpus-wide row with a null language.

    Quartiles come from a histogram of all documents, with a resolution of 0.001 log10 perplexity.
    """
    costs_by_metric = F.create_map(F.lit("text"), "cost", F.lit("word"), "word_cost")
    histogram = (
        scored.withColumn("language", F.explode(F.array("language", F.lit(None))))
        .select("language", F.explode(costs_by_metric).alias("measure", "cost"))
        .groupBy(
            "language",
            "measure",
            F.floor(F.col("cost") * _BINS_PER_DECADE).alias("bin"),
        )
        .count()
    )
    window = Window.partitionBy("language", "measure")
    cumulative_share = F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(
        window
    )

    def quantile(metric: str, level: float) -> Column:
        reaches_level = (F.col("measure") == metric) & (F.col("share") >= level)
        return F.min(F.when(reaches_level, F.col("bin"))) / _BINS_PER_DECADE

    def half_width(metric: str) -> Column:
        # Duplicates widen the lower half of the distribution and noise the upper; use the narrower.
        q1, median, q3 = (quantile(metric, level) for level in (0.25, 0.5, 0.75))
        robust_stddev = 2 * F.least(median - q1, q3 - median) / _NORMAL_IQR
        return F.greatest(bands.deviations * robust_stddev, F.lit(bands.min_reach))

    return (
        histogram.withColumn("share", cumulative_share)
        .groupBy("language")
        .agg(
            F.sum(F.when(F.col("measure") == "text", F.col("count"))).alias("n"),
            (quantile("text", 0.5) - half_width("text")).alias("lower"),
            (quantile("text", 0.5) + half_width("text")).alias("upper"),
            (quantile("word", 0.5) - half_width("word")).alias("word_lower"),
        )
    )
