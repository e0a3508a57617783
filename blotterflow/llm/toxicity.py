"""Toxicity scoring with two class-conditional Kneser-Ney models that back off to a shared model.

Each class model stores only the discriminative n-grams. All others, especially rare ones, get
their probability from the counts pooled over both classes, so they cancel out in the
log-likelihood ratio.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotterflow.frames import union_all
from blotterflow.llm import tallies
from blotterflow.llm.blocks import (
    iter_block_slices,
    lengths_to_offsets,
    hash_texts,
    rolling_hashes,
    hash_words,
    map_blocks,
    map_rows,
)
from blotterflow.llm.corpus import Corpus
from blotterflow.llm.kneser_ney import (
    WORD_BITS,
    KneserNey,
    ModelSize,
    OrderCounts,
    count_ngrams,
    fit_vocabulary,
    ngram_suffixes,
    extract_ngrams,
    uniform_probability,
)
from blotterflow.llm.tallies import Tally
from blotterflow.llm.vocabulary import Vocabulary
from blotterflow.llm.workspace import broadcast, scratch

# Split each word after its first five characters so that inflected forms share a token.
_TOKEN = re.compile(r"\b\w{1,5}|\w+")
_MINHASH_SHINGLE_SIZE = 5
_ORDER_SHIFT = 3 * WORD_BITS
_CANDIDATE_SLOPES = np.logspace(-1, 4, 51)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. ``max_examples`` caps the number of labelled documents used per class.

    An n-gram is discriminative if it occurs in at least ``min_documents`` examples, is at least
    ``min_ratio`` times as frequent in one class, and its G-test statistic reaches ``min_evidence``.
    With many examples, the G-test alone would also select the words of a language or topic that is
    only slightly more likely to be toxic.
    """

    size: ModelSize = ModelSize(order=2, min_count=2)
    max_examples: int = 20_000
    min_documents: int = 3
    min_ratio: float = 8.0
    min_evidence: float = 12.0


@dataclass(frozen=True)
class ToxicityModel:
    """Three n-gram models and the logistic curve that maps a log-likelihood ratio to a score."""

    vocabulary: Vocabulary
    shared: KneserNey
    ordinary: KneserNey
    toxic: KneserNey
    slope: float = 0.0
    intercept: float = 0.0

    def log_ratios(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's toxic minus non-toxic log-likelihood, averaged over its tokens."""
        hashes, n_words = _tokenize_and_hash(texts)
        ngrams = extract_ngrams(
            hashes, n_words, self.vocabulary, len(self.shared.shares)
        )
        p_base = self.shared.probabilities(
            ngrams, uniform_probability(self.vocabulary)
        )[-1]
        p_toxic = self.toxic.probabilities(ngrams, p_base)[-1]
        p_nontoxic = self.ordinary.probabilities(ngrams, p_base)[-1]
        n_tokens = n_words + 1
        return (
            np.add.reduceat(
                np.log(p_toxic / p_nontoxic), lengths_to_offsets(n_tokens)[:-1]
            )
            / n_tokens
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Null ids and labels are ignored, an id with both labels is treated as toxic, and duplicate texts
    count once. If either class has no examples, every text is scored with the smoothed fraction of
    toxic examples.
    """
    corpus, size = Corpus(docs), settings.size
    with scratch(corpus.spark) as workspace:
        examples = workspace.table(
            _sample_examples(corpus, labels, settings.max_examples)
        )
        texts = [
            examples.where(cond).select("text")
            for cond in ("true", "NOT toxic", "toxic")
        ]
        vocabulary = fit_vocabulary(texts[0], _tokenize_and_hash, size)
        shared_counts, *class_counts = (
            count_ngrams(t, _tokenize_and_hash, vocabulary, size) for t in texts
        )
        selected_ngrams = _select_discriminative_ngrams(examples, vocabulary, settings)
        class_models = (
            KneserNey.from_counts(_filter_ngram_counts(counts, selected_ngrams))
            for counts in class_counts
        )
        model = ToxicityModel(
            vocabulary, KneserNey.from_counts(shared_counts), *class_models
        )
        scored = examples.select(
            _log_ratio(examples, model, F.col("text")), "toxic"
        ).toArrow()
    slope, intercept = calibrate(*(column.to_numpy() for column in scored.columns))
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``log_ratio`` and a ``score`` between 0 and 1; a score of 0.5 or more means toxic.

    A text with no words is scored on its end token alone. No shuffle is required.
    """
    corpus = Corpus(docs)
    df = corpus.rows.withColumn("ratio", _log_ratio(docs, model, corpus.text_bytes))
    score = 1 / (1 + F.exp(-model.slope * F.col("ratio") - model.intercept))
    return corpus.restore(df, log_ratio=F.col("ratio"), score=score)


def calibrate(ratios: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit a logistic slope and intercept, crossing 0.5 at the threshold with the fewest errors."""
    n_toxic = int(is_toxic.sum())
    n_nontoxic = int((~is_toxic).sum())
    values, inverse = np.unique(ratios, return_inverse=True)
    if not n_toxic or not n_nontoxic or len(values) < 2:
        return 0.0, float(np.log((n_toxic + 0.5) / (n_nontoxic + 1)))
    errors = np.cumsum(np.bincount(inverse, np.where(is_toxic, 1, -1)))[:-1]
    split_idx = np.argmax(np.where(errors == errors.min(), np.diff(values), -1))
    threshold = values[split_idx : split_idx + 2].mean()
    # Smoothed targets keep the slope finite when the classes are separable (Platt, 1999).
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_nontoxic + 2))
    logits = _CANDIDATE_SLOPES[:, None] * (ratios - threshold)
    slope = _CANDIDATE_SLOPES[
        np.argmin((np.logaddexp(0, logits) - targets * logits).sum(axis=1))
    ]
    return float(slope), float(-slope * threshold)


def _tokenize_and_hash(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return hash_texts(
        [_TOKEN.findall(text.decode(errors="replace").lower()) for text in texts]
    )


def _log_ratio(df: DataFrame, model: ToxicityModel, text: Column) -> Column:
    model_bc = broadcast(df.sparkSession, model)
    return map_blocks(lambda texts: model_bc.value.log_ratios(texts), "double", text)


def _minhash_dedup_key(text: bytes) -> int:
    """Return a MinHash of the text, shared by its exact duplicates and most near duplicates."""
    hashes = hash_words(text.split() or [b""])
    return int(
        rolling_hashes(hashes, min(_MINHASH_SHINGLE_SIZE, len(hashes)))
        .view(np.int64)
        .min()
    )


def _sample_examples(
    corpus: Corpus, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Hash-sample ``text`` and ``toxic`` for up to ``max_per_class`` documents of each class."""
    valid_labels = (
        labels.where(
            F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
        )
        .groupBy(F.col("doc_id").alias("labelled_id"))
        .agg((F.max(F.col("toxic").cast("int")) == 1).alias("toxic"))
    )
    sampled_labels = union_all(
        valid_labels.where(cond).orderBy(F.xxhash64("labelled_id")).limit(max_per_class)
        for cond in ("toxic", "NOT toxic")
    )
    texts = corpus.rows.join(
        F.broadcast(sampled_labels), corpus.doc_id == F.col("labelled_id")
    )
    keyed_df = texts.withColumn(
        "copy_key", map_rows(_minhash_dedup_key, "long", corpus.text_bytes)
    )
    return keyed_df.groupBy("toxic", "copy_key").agg(
        F.min(corpus.text_bytes).alias("text")
    )


def _select_discriminative_ngrams(
    examples: DataFrame, vocabulary: Vocabulary, settings: ToxicitySettings
) -> np.ndarray:
    """Return the n-grams whose document frequency differs by class, tagged with their order.

    Counting documents instead of occurrences keeps one repetitive text from skewing the test.
    """
    order = settings.size.order
    vocabulary_bc = broadcast(examples.sparkSession, vocabulary)
    class_bytes = dict(examples.groupBy("toxic").agg(F.sum(F.length("text"))).collect())
    exposure = np.array(
        [class_bytes.get(is_toxic, 0) + 1 for is_toxic in (False, True)]
    )[:, None]

    def tally_block(texts: list[bytes], is_toxic: np.ndarray) -> Tally:
        hashes, n_words = _tokenize_and_hash(texts)
        ngrams = extract_ngrams(hashes, n_words, vocabulary_bc.value, order)
        tagged = np.stack(
            [_tag_with_order(ngram_suffixes(ngrams, n + 1), n) for n in range(order)]
        )
        by_text = np.split(tagged, np.cumsum(n_words + 1)[:-1], axis=1)
        distinct = [Tally.count(keys).keys for keys in by_text]
        in_toxic = np.repeat(is_toxic, [len(keys) for keys in distinct]).astype(
            np.int64
        )
        return Tally(np.concatenate(distinct), np.stack([1 - in_toxic, in_toxic]))

    def tally_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Tally]:
        blocks = (
            batch[block_slice]
            for batch in batches
            for block_slice in iter_block_slices(batch["text"])
        )
        return (
            tally_block(b["text"].to_pylist(), np.array(b["toxic"].to_pylist()))
            for b in blocks
        )

    @F.arrow_udf("boolean")
    def is_discriminative(
        nontoxic_counts: pa.Array, toxic_counts: pa.Array
    ) -> pa.Array:
        observed = np.stack([nontoxic_counts.to_numpy(), toxic_counts.to_numpy()])
        expected = observed.sum(axis=0) * exposure / exposure.sum()
        g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
            axis=0
        )
        rates = observed / exposure
        meets_min_ratio = rates.max(axis=0) >= settings.min_ratio * rates.min(axis=0)
        return pa.array(meets_min_ratio & (g_statistic >= settings.min_evidence))

    doc_freqs = tallies.aggregate_tallies(
        examples.select("text", "toxic"), tally_partition, "ordinary", "toxic"
    )
    frequent_df = doc_freqs.where(
        F.col("ordinary") + F.col("toxic") >= settings.min_documents
    )
    return (
        frequent_df.where(is_discriminative("ordinary", "toxic"))
        .toArrow()["key"]
        .to_numpy()
    )


def _tag_with_order(ngrams: np.ndarray, order_idx: int) -> np.ndarray:
    return ngrams | order_idx << _ORDER_SHIFT


def _filter_ngram_counts(
    order_counts: list[OrderCounts], selected_ngrams: np.ndarray
) -> list[OrderCounts]:
    return [
        replace(
            counts,
            listed=counts.listed[
                np.isin(_tag_with_order(counts.listed.keys, i), selected_ngrams)
            ],
        )
        for i, counts in enumerate(order_counts)
    ]
