"""Test the Kneser-Ney model against a reference implementation, plus quality and toxicity filters."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from blotterflow.frames import create_local_df
from blotterflow.llm import jobs, kneser_ney, ngram_table
from blotterflow.llm.blocks import hash_texts
from blotterflow.llm.kneser_ney import WORD_BITS, KneserNey, ModelSize
from blotterflow.llm.quality import assess_quality, drop_low_quality
from blotterflow.llm.toxicity import fit_toxicity, score_toxicity
from tests.compare import assert_same_rows
from tests.llm import texts

CORPUS = [texts.words(seed, seed % 90) for seed in range(300)]


class ReferenceKneserNey:
    """Dictionary-based interpolated modified Kneser-Ney model without pruning."""

    def __init__(self, corpus: list[list[str]], order: int):
        counts = Counter(
            ngram for words in corpus for ngram in self.ngrams(words, order)
        )
        self._followers = defaultdict(dict)
        self._discounts = {}
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            ratio = n[1] / (n[1] + 2 * n[2])
            discounts = (k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3))
            self._discounts[length] = [0, *discounts]
            for ngram, count in counts.items():
                self._followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def ngrams(words: list[str], order: int) -> list[tuple]:
        padded = ["<s>"] * (order - 1) + words + ["</s>"]
        return [tuple(padded[start : start + order]) for start in range(len(words) + 1)]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self._followers[()]) + 1)
        counts = self._followers.get(ngram[:-1])
        backoff_prob = self.probability(ngram[1:])
        if not counts:
            return backoff_prob
        discount = self._discounts[len(ngram)]
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(n, 3)] for n in counts.values())
        return (count - discount[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            counts.values()
        )


def fit_model(spark, size: ModelSize, corpus: list[list[str]] = CORPUS):
    def tokenize(block):
        return hash_texts([text.split() for text in block])

    corpus_df = create_local_df(
        spark, ([" ".join(words).encode()] for words in corpus), "text binary"
    )
    vocabulary = kneser_ney.fit_vocabulary(corpus_df, tokenize, size)
    counts = kneser_ney.count_ngrams(corpus_df, tokenize, vocabulary, size)
    return vocabulary, KneserNey.from_counts(counts)


@pytest.mark.parametrize("order", [2, 3])
def test_sharded_model_matches_reference(spark, monkeypatch, order):
    monkeypatch.setattr("blotterflow.llm.tallies.KEYS_PER_SHARD", 3_000)
    vocabulary, model = fit_model(spark, ModelSize(order, min_count=1))
    test_texts = [CORPUS[50], texts.words("new", 60), ["never", "seen"], []]
    ngrams = kneser_ney.extract_ngrams(*hash_texts(test_texts), vocabulary, order)
    actual = model.probabilities(ngrams, kneser_ney.uniform_probability(vocabulary))[-1]
    reference = ReferenceKneserNey(CORPUS, order)
    expected = [
        reference.probability(ngram)
        for text in test_texts
        for ngram in reference.ngrams(text, order)
    ]
    assert actual == pytest.approx(expected, rel=1e-5)


def test_pruned_model_probabilities_sum_to_one(spark):
    vocabulary, model = fit_model(spark, ModelSize(max_words=200, max_ngrams=150))
    assert len(vocabulary) <= 200
    assert max(len(table.hashes) for table in model.shares) == 150
    word_ids = np.arange(kneser_ney.END, len(vocabulary) + 3)
    for ngram in kneser_ney.extract_ngrams(*hash_texts([CORPUS[80]]), vocabulary, 3):
        candidates = ngram >> WORD_BITS << WORD_BITS | word_ids
        probs_by_order = model.probabilities(
            candidates, kneser_ney.uniform_probability(vocabulary)
        )
        assert [probs.sum() for probs in probs_by_order] == pytest.approx([1, 1, 1])


@pytest.mark.parametrize("order", [2, 3])
def test_perplexities_match_reference_with_small_broadcast_limits(spark, order):
    corpus = [words for words in CORPUS if len(words) >= 10]
    docs = texts.create_documents_df(spark, list(enumerate(map(" ".join, corpus))))
    quality_df = assess_quality(
        docs, ModelSize(order, max_words=50, max_ngrams=40, min_count=1)
    )
    reference = ReferenceKneserNey(corpus, order)
    log_probs = (
        [math.log(reference.probability(n)) for n in reference.ngrams(text, order)]
        for text in corpus
    )
    expected = [math.exp(-np.mean(doc_log_probs)) for doc_log_probs in log_probs]
    assert [row.perplexity for row in sorted(quality_df.collect())] == pytest.approx(
        expected, rel=1e-5
    )


def test_joined_model_prunes_only_below_min_count(spark):
    corpus = [words for words in CORPUS if len(words) >= 10]
    vocabulary, model = fit_model(spark, ModelSize(), corpus)
    test_texts = [*corpus, ["never", "seen"], []]
    expected = []
    for words in test_texts:
        ngrams = kneser_ney.extract_ngrams(*hash_texts([words]), vocabulary, 3)
        probs = model.probabilities(ngrams, kneser_ney.uniform_probability(vocabulary))[
            -1
        ]
        is_unknown = kneser_ney.ngram_suffixes(ngrams, 1) == kneser_ney.UNKNOWN
        probs[is_unknown] /= vocabulary.n_distinct - len(vocabulary) + 1
        expected.append(math.exp(-np.log(probs).mean()))
    docs = texts.create_documents_df(spark, list(enumerate(map(" ".join, test_texts))))
    rows = sorted(
        assess_quality(docs, ModelSize(max_words=50, max_ngrams=40)).collect()
    )
    assert [row.perplexity for row in rows] == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("order", [2, 3])
def test_multi_pass_scoring_matches_reference_and_drops_temp_tables(
    spark, monkeypatch, order
):
    monkeypatch.setattr("blotterflow.llm.workspace.WORDS_PER_PASS", 5_000)
    monkeypatch.setattr("blotterflow.llm.tallies.KEYS_PER_SHARD", 1_000)
    monkeypatch.setattr("blotterflow.llm.blocks.BLOCK_BYTES", 4_000)
    corpus = [words for words in CORPUS if len(words) >= 10]
    tables_before = spark.catalog.listTables()
    docs = texts.create_documents_df(spark, list(enumerate(map(" ".join, corpus))))
    quality_df = assess_quality(docs, ModelSize(order, max_words=50, min_count=1))
    reference = ReferenceKneserNey(corpus, order)
    log_probs = (
        [math.log(reference.probability(n)) for n in reference.ngrams(text, order)]
        for text in corpus
    )
    expected = [math.exp(-np.mean(doc_log_probs)) for doc_log_probs in log_probs]
    assert [row.perplexity for row in sorted(quality_df.collect())] == pytest.approx(
        expected, rel=1e-5
    )
    assert spark.catalog.listTables() == tables_before


def test_each_pass_looks_up_a_disjoint_subset_of_documents(spark, monkeypatch):
    rows_by_pass = []
    original_look_up = ngram_table.look_up

    def spy_look_up(blocks, table):
        rows_by_pass.append(
            [
                row_no
                for row in blocks.select("row_nos").collect()
                for row_no in row.row_nos
            ]
        )
        return original_look_up(blocks, table)

    monkeypatch.setattr(ngram_table, "look_up", spy_look_up)
    monkeypatch.setattr("blotterflow.llm.workspace.WORDS_PER_PASS", 5_000)
    monkeypatch.setattr("blotterflow.llm.blocks.BLOCK_BYTES", 1_000)
    docs = texts.create_documents_df(
        spark, [(i, texts.generate_text(i)) for i in range(50)]
    )
    assert assess_quality(docs).where("perplexity > 1").count() == 50
    assert len(set().union(*rows_by_pass)) == sum(map(len, rows_by_pass)) == 50
    assert max(map(len, rows_by_pass)) < 35


def test_pass_filter_is_pushed_down_for_row_group_pruning(spark, monkeypatch, capsys):
    can_prune_by_pass = []
    original_look_up = ngram_table.look_up

    def spy_look_up(blocks, table):
        blocks.explain("formatted")
        is_pushed_down = (
            f"EqualTo(turn,{len(can_prune_by_pass)})" in capsys.readouterr().out
        )
        footers = [
            pq.read_metadata(path.removeprefix("file://"))
            for path in blocks.inputFiles()
        ]
        can_prune_by_pass.append(
            is_pushed_down
            and all(footer.num_row_groups == footer.num_rows for footer in footers)
        )
        return original_look_up(blocks, table)

    monkeypatch.setattr(ngram_table, "look_up", spy_look_up)
    monkeypatch.setattr("blotterflow.llm.workspace.WORDS_PER_PASS", 10_000)
    monkeypatch.setattr("blotterflow.llm.blocks.BLOCK_BYTES", 1_000)
    docs = texts.create_documents_df(
        spark, [(i, texts.generate_text(i)) for i in range(50)]
    )
    assert assess_quality(docs).where("perplexity > 1").count() == 50
    assert can_prune_by_pass == [True, True]


def reference_surface_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = texts.split_ascii_whitespace(text)
    lines = [
        line for line in (text or "").split("\n") if texts.split_ascii_whitespace(line)
    ]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {
        start + n
        for start, window in enumerate(windows)
        if counts[window] > 1
        for n in range(5)
    }
    metrics = (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return doc_id, *metrics, len(words) < 10 or 100 * len(repeated) > 20 * len(words)


def test_quality_job_keeps_good_documents_and_rejects_low_quality(spark, sample_dir):
    result = jobs.perplexity_quality(spark, sample_dir).toPandas()
    expected = [reference_surface_metrics(*row) for row in texts.read_texts(sample_dir)]
    assert_same_rows(result.iloc[:, :7].itertuples(index=False), expected)
    assert not result[result.base_failed].kept.any()
    labelled = result[~result.base_failed].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    keep_rate = labelled.groupby("quality").kept.mean()
    assert keep_rate[1] >= 0.99
    assert keep_rate[0] <= 0.2


def test_perplexity_thresholds_are_per_language_and_duplicates_are_kept(spark):
    rng = random.Random(0)
    small_vocabulary = [f"t{i}" for i in range(25)]
    rows = [(n, texts.generate_text(n, 200), "rich") for n in range(60)]
    rows += [
        (n, " ".join(rng.choices(small_vocabulary, k=200)), "terse")
        for n in range(60, 120)
    ]
    rows += [(n, texts.generate_text("copied", 200), "rich") for n in range(120, 130)]
    rows += [
        (200, " ".join(rng.choices(texts.VOCABULARY[:8], k=200)), "rich"),
        (201, texts.generate_text("out of place", 200), "terse"),
        (202, " ".join(f"#{rng.random()}" for _ in range(200)), "rich"),
    ]
    docs = create_local_df(spark, rows, "doc_id long, text string, lang string")
    rejected_df = assess_quality(docs).where("NOT kept").select("doc_id", "reason")
    expected = [
        (200, "low_perplexity"),
        (201, "high_perplexity"),
        (202, "high_perplexity"),
    ]
    assert_same_rows(rejected_df, expected)


def test_edge_case_metrics_match_reference_and_short_documents_are_dropped(spark):
    docs = texts.create_documents_df(spark, texts.edge_case_texts())
    expected = [reference_surface_metrics(*row) for row in texts.edge_case_texts()]
    assert_same_rows([row[:7] for row in assess_quality(docs).collect()], expected)
    expected_ids = [(doc_id,) for doc_id, *_, failed in expected if not failed]
    assert_same_rows(drop_low_quality(docs).select("doc_id"), expected_ids)


def test_toxicity_model_generalizes_to_unseen_word_forms(spark):
    def make_text(doc_id: int, suffix: str) -> str:
        words = texts.words(doc_id, 100)
        if doc_id % 4 == 0:
            words[doc_id % 50 :: 40] = [f"Grumph{suffix}!"] * len(
                words[doc_id % 50 :: 40]
            )
        return " ".join(words)

    train_df = texts.create_documents_df(
        spark, [(n, make_text(n, f"ly{n}")) for n in range(200)] + [(None, None)]
    )
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        train_df, create_local_df(spark, labels, "doc_id long, toxic int")
    )
    unseen = [(n, make_text(n, "ers")) for n in range(200, 300)]
    scored = score_toxicity(
        texts.create_documents_df(spark, unseen + texts.edge_case_texts()), model
    ).collect()
    assert all(0 <= row.score <= 1 for row in scored)
    assert {row.doc_id for row in scored if row.score >= 0.5} == set(range(200, 300, 4))


def test_toxicity_model_flags_nothing_without_positive_labels(spark):
    docs = texts.create_documents_df(spark, texts.edge_case_texts())
    model = fit_toxicity(
        docs, create_local_df(spark, [(1, 0), (9, 0)], "doc_id long, toxic int")
    )
    assert [row.score < 0.5 for row in score_toxicity(docs, model).collect()] == [
        True
    ] * 15


def test_toxicity_job_is_accurate_on_held_out_documents(spark, sample_dir):
    scores = jobs.toxicity_scores(spark, sample_dir).toPandas()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    positive_rate = held_out.groupby("toxic").predicted.mean()
    assert math.isclose(scores.held_out.mean(), 0.2, abs_tol=0.05)
    assert positive_rate[0] <= 0.05
    assert positive_rate[1] >= 0.6
