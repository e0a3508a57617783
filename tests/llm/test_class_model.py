"""Test exchange clustering and the class bigram model against reference implementations."""

import math
import random
import zlib
from collections import Counter
from functools import partial
from itertools import pairwise

import numpy as np
import pytest

from blotterflow.llm import exchange, jobs
from blotterflow.llm.blocks import hash_words
from blotterflow.llm.class_model import (
    N_WORD_BUCKETS,
    ClassModelSettings,
    fit_class_model,
    score_documents,
)
from blotterflow.llm.tallies import Tally
from blotterflow.llm.workspace import scratch
from tests.compare import assert_same_rows
from tests.llm import texts

PARTS_OF_SPEECH = [
    [f"{pos}{i}" for i in range(6)] for pos in ("article", "noun", "verb")
]


def make_sentence(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(pos_words) for pos_words in PARTS_OF_SPEECH * 4)


def reference_unigram_scores(rows: list[tuple], train_rows: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*texts.split_ascii_whitespace(text, lower=True), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    n_tokens, results = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (n_tokens + len(counts) + 1))
            for count in token_counts
        )
        results.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), n_tokens, score)
        )
    return results


def test_move_gain_equals_log_likelihood_change():
    sequence = np.random.default_rng(0).integers(9, size=400)
    counts = np.zeros((9, 9))
    np.add.at(counts, (sequence, np.roll(sequence, -1)), 1)

    def log_likelihood(class_id: int) -> float:
        membership = np.eye(4)[[0, 1, 1, 2, 2, 3, 3, 3, class_id]]
        return exchange.Clustering(
            membership, membership.T @ counts @ membership
        ).log_likelihood()

    other_membership = np.eye(4)[[0, 1, 1, 2, 2, 3, 3, 3]]
    other_bigrams = other_membership.T @ counts[:8, :8] @ other_membership
    successors = counts[8, :8] @ other_membership
    predecessors = counts[:8, 8] @ other_membership
    gains = exchange.log_likelihood_gains(
        other_bigrams, successors, predecessors, counts[8, 8]
    )
    assert np.diff(gains) == pytest.approx(
        np.diff([log_likelihood(class_id) for class_id in range(4)])
    )


def test_exchange_pass_matches_independent_brute_force_per_slice():
    rng, n_units = np.random.default_rng(0), 30
    sequence = rng.integers(n_units, size=2_000)
    counts = np.zeros((n_units, n_units), np.int64)
    np.add.at(counts, (sequence, np.roll(sequence, -1)), 1)

    def build_clustering(classes: np.ndarray) -> exchange.Clustering:
        membership = np.eye(5, dtype=np.int64)[classes]
        return exchange.Clustering(classes, membership.T @ counts @ membership)

    initial = build_clustering(np.minimum(np.arange(n_units), 4))
    expected = initial.classes.copy()
    counts_by_side = np.stack([counts, counts.T], axis=1).reshape(-1, n_units)
    sides, neighbours = counts_by_side.nonzero()
    tally = Tally(
        sides << exchange.UNIT_BITS | neighbours,
        counts_by_side[sides, neighbours][None],
    )
    for units in (np.arange(first, n_units, 3) for first in (1, 2, 3)):
        classes = initial.classes.copy()
        for unit in units:
            candidates = (
                np.where(np.arange(n_units) == unit, class_id, classes)
                for class_id in range(1, 5)
            )
            classes = max(
                map(build_clustering, candidates),
                key=exchange.Clustering.log_likelihood,
            ).classes
        expected[units] = classes[units]
    rows = exchange.build_neighbour_rows(tally[sides > 1], (sides[sides > 1] >> 1) % 3)
    slices = list(exchange.Neighbours.read([rows]))
    moved = np.flatnonzero(expected != initial.classes)
    assert len(moved) > 10
    assert exchange.run_exchange_pass(slices, initial).tolist() == [
        moved.tolist(),
        expected[moved].tolist(),
    ]


def test_bigram_arrow_batches_stay_within_size_limit(spark, monkeypatch):
    n_units = 20_000
    n_bigrams = 4_000_000
    df_class = type(spark.range(1))
    key_expr = (
        f"shiftleft(id % {n_units}, {exchange.UNIT_BITS}) + id % {n_units - 1} AS key"
    )
    bigrams = spark.range(n_bigrams).selectExpr(
        key_expr, "if(id = 7, 5000000000, 1) AS count"
    )

    def check_batch_size(batch):
        if batch.nbytes > 10 * 2**20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def map_with_size_check(df, func, schema, map_in_arrow=df_class.mapInArrow):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", map_with_size_check)
    with scratch(spark) as workspace:
        slices = exchange.build_bigram_slices(
            bigrams, partial(map, Tally.of), 1, n_units, workspace
        )
        slices = workspace.table(slices.coalesce(1))
        clustering = exchange.cluster_units(slices, n_units, 4, 1)
    assert clustering.bigrams.sum() == n_bigrams - 1 + 5_000_000_000


def test_clustering_recovers_parts_of_speech_and_scores_match_formula(spark):
    rows = [(seed, make_sentence(seed)) for seed in range(300)]
    model = fit_class_model(
        texts.create_documents_df(spark, rows), ClassModelSettings(n_classes=6)
    )
    bigrams = model.bigrams
    classes = bigrams.clustering.classes
    transitions = bigrams.clustering.bigrams

    def get_class(word: str) -> int:
        return classes[1 + bigrams.units.vocabulary.ranks(hash_words([word]))[0]]

    classes_by_pos = [set(map(get_class, pos_words)) for pos_words in PARTS_OF_SPEECH]
    assert sum(map(len, classes_by_pos)) == len(set().union(*classes_by_pos))
    class_sequences = [[0, *map(get_class, text.split()), 0] for _, text in rows]
    pair_counts = Counter(
        pair for sequence in class_sequences for pair in pairwise(sequence)
    )
    assert {
        pair: transitions[pair] for pair in zip(*transitions.nonzero())
    } == pair_counts

    weights = transitions.sum(axis=0) + np.bincount(
        classes[-N_WORD_BUCKETS:], minlength=7
    )
    counts = Counter(word for _, text in rows for word in text.split())
    words = rows[0][1].split()
    expected = sum(
        math.log10(counts[word] / weights[get_class(word)]) for word in words
    )
    for prev_class, next_class in pairwise(class_sequences[0]):
        n_successors = np.count_nonzero(transitions[prev_class])
        smoothed = (
            pair_counts[prev_class, next_class]
            + n_successors * weights[next_class] / weights.sum()
        )
        expected += math.log10(
            smoothed / (transitions[prev_class].sum() + n_successors)
        )
    reversed_text = " ".join(reversed(words))
    scored_df = score_documents(
        texts.create_documents_df(spark, [rows[0], (1, reversed_text)]), model
    )
    original_row, reversed_row = sorted(scored_df.collect())
    assert original_row.score == pytest.approx(expected)
    assert original_row.score > original_row.base_score > reversed_row.score


def test_repeated_words_are_clustered_individually_in_large_vocabulary(spark):
    # These words have the same first and last byte, so bucketing would put them all in one class.
    nouns, verbs = ([f"x{pos}{i}x" for i in range(9_000)] for pos in ("noun", "verb"))
    phrases = [f"the {noun} will {verb} now" for noun, verb in zip(nouns, verbs)] * 2
    docs = texts.create_documents_df(spark, list(enumerate([*phrases, "once"])))
    bigrams = fit_class_model(docs, ClassModelSettings(n_classes=8)).bigrams
    assert (bigrams.units.n_single, bigrams.bundle_words.sum()) == (18_003, 1)
    noun_classes, verb_classes = (
        set(
            bigrams.clustering.classes[
                1 + bigrams.units.vocabulary.ranks(hash_words(words))
            ]
        )
        for words in (nouns, verbs)
    )
    assert len(noun_classes | verb_classes) > 1


def test_edge_case_scores_match_between_broadcast_and_join(spark):
    rows = texts.edge_case_texts()
    docs = texts.create_documents_df(spark, rows)
    train_df = texts.create_documents_df(spark, rows[::2])
    joined, broadcast = (
        score_documents(
            docs, fit_class_model(train_df, ClassModelSettings(4, 1, 20, n))
        ).collect()
        for n in (20, 2**20)
    )
    assert_same_rows(joined, broadcast)
    assert_same_rows(
        [row[:5] for row in joined], reference_unigram_scores(rows, rows[::2])
    )
    assert all(-math.inf < row.score < 0 for row in joined)


def test_job_outperforms_unigram_model_on_held_out_documents(spark, sample_dir):
    rows = texts.read_texts(sample_dir)
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scores = jobs.class_model_scores(spark, sample_dir).toPandas()
    unigram_rows = scores.drop(columns=["held_out", "score", "perplexity"]).itertuples(
        index=False
    )
    assert_same_rows(unigram_rows, reference_unigram_scores(rows, train_rows))
    held_out = scores[scores.held_out]
    assert len(held_out) == len(rows) - len(train_rows)
    assert held_out.score.sum() > held_out.base_score.sum()
