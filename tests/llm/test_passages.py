"""Test chaining and alignment against reference implementations, and repeated passage removal."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from blotterflow.llm import chaining, jobs, passage_search, passages
from blotterflow.llm.chaining import Anchor
from blotterflow.llm.passage_search import MatchCriteria, search
from blotterflow.llm.passages import remove_repeated_passages
from tests.compare import assert_same_rows
from tests.llm import texts


def levenshtein(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


@given(
    st.lists(st.integers(0, 2), max_size=12), st.lists(st.integers(0, 2), max_size=12)
)
def test_edit_distances(left, right):
    matrix = chaining.edit_distance_matrix(np.array(left), np.array(right))
    assert matrix[-1, -1] == levenshtein(left, right)


@given(
    st.lists(
        st.builds(Anchor, st.integers(0, 300), st.integers(0, 300), st.integers(1, 20))
    )
)
def test_fenwick_tree_chain_scores_match_brute_force(anchors):
    anchors, expected = sorted(anchors), []
    for b in anchors:
        predecessor_scores = [
            score
            - chaining.GAP_COST * (b.start - a.end + b.source_start - a.source_end)
            for a, score in zip(anchors, expected)
            if a.end <= b.start and a.source_end <= b.source_start
        ]
        expected.append(b.length + max([0, *predecessor_scores]))
    assert chaining.compute_chain_scores(anchors)[0] == pytest.approx(expected)


def make_unique_words(prefix: str, count: int = 30) -> list[str]:
    return [f"{prefix}{i}" for i in range(count)]


def test_removes_exact_edited_and_shadowed_passages_but_keeps_short_ones(spark):
    passage = texts.words("passage", 120)
    shadowed = texts.words("hidden", 50)
    edited = [
        *passage[:25],
        "new",
        *passage[26:50],
        "two",
        "more",
        *passage[50:80],
        *passage[83:],
    ]
    rows = {
        1: make_unique_words("a") + passage + make_unique_words("b"),
        2: make_unique_words("c") + passage + make_unique_words("d"),
        3: make_unique_words("e") + edited + make_unique_words("f"),
        4: make_unique_words("g") + passage[:49] + make_unique_words("h"),
        5: passage[60:] + make_unique_words("i") + passage[:60],
        # Every short seed shared by documents 8 and 9 first occurs in document 6 or 7.
        6: make_unique_words("j") + shadowed[:35],
        7: shadowed[15:] + make_unique_words("k"),
        8: make_unique_words("l") + shadowed + make_unique_words("m"),
        9: make_unique_words("n") + shadowed + make_unique_words("o"),
        10: ["spam"] * 50,
        11: make_unique_words("p") + ["spam"] * 333 + make_unique_words("q"),
        12: ["buy", "it", "now"] * 18,
        13: make_unique_words("r") + ["it", "now", "buy"] * 99 + make_unique_words("s"),
    }
    expected = rows | {
        2: make_unique_words("c") + make_unique_words("d"),
        3: make_unique_words("e") + make_unique_words("f"),
        5: make_unique_words("i"),
    }
    expected |= {
        9: make_unique_words("n") + make_unique_words("o"),
        11: make_unique_words("p") + make_unique_words("q"),
        13: make_unique_words("r") + make_unique_words("s"),
    }
    docs = texts.create_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in rows.items()]
    )
    actual = {row.doc_id: row for row in remove_repeated_passages(docs).collect()}
    assert {doc_id: row.text.split() for doc_id, row in actual.items()} == expected
    assert actual[3].passages == [(30, 149, 30, 150, levenshtein(edited, passage), 1)]


def test_removes_edited_passage_despite_many_earlier_partial_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "blotterflow.llm.passages.STRETCHES_PER_BLOCK", 4, raising=False
    )
    passage = make_unique_words("word", 60)
    # The edit is synthetic.
    edited = [*passage[:30], "changed", *passage[31:]]
    quotes = [
        make_unique_words(f"q{i}_") + (passage[25:] if i % 2 else passage[:35])
        for i in range(12)
    ]
    rows = [
        *quotes,
        make_unique_words("a") + passage + make_unique_words("b"),
        make_unique_words("c") + edited + make_unique_words("d"),
    ]
    docs = texts.create_documents_df(spark, list(enumerate(map(" ".join, rows))))
    actual = sorted(remove_repeated_passages(docs).collect())
    assert [row.text.split() for row in actual] == [
        *rows[:-1],
        make_unique_words("c") + make_unique_words("d"),
    ]
    assert actual[-1].passages == [(30, 90, 30, 90, 1, 12)]


def test_detects_passages_down_to_min_similarity_for_any_edit_spacing(spark):
    rng, rows = random.Random(0), []
    cases = [(60, range(3, 60, step)) for step in (5, 6, 10)] + [(100, range(4, 99, 6))]
    cases += [(60, rng.sample(range(1, 59), n_edits)) for n_edits in (9, 12) * 10]
    for i, (length, edit_positions) in enumerate(cases):
        passage = make_unique_words(f"w{i}_", length)
        # The edits are synthetic.
        edited = [
            word + "x" * (pos in edit_positions) for pos, word in enumerate(passage)
        ]
        rows += [
            make_unique_words(f"a{i}_") + passage,
            make_unique_words(f"b{i}_") + edited + make_unique_words(f"c{i}_"),
        ]
    docs = texts.create_documents_df(spark, list(enumerate(map(" ".join, rows))))
    actual = sorted(remove_repeated_passages(docs).collect())
    assert [row.n_removed >= 50 for row in actual] == [False, True] * len(cases)
    assert all(
        30 <= p.start < p.end <= row.n_words - 30
        for row in actual
        for p in row.passages
    )


def test_multi_pass_search_splits_work_and_matches_single_pass(spark, monkeypatch):
    rows = []
    for i in range(8):
        passage = make_unique_words(f"w{i}_", 60)
        # The edit is synthetic.
        edited = [*passage[:30], "changed", *passage[31:]]
        quotes = [passage[start : start + 8] for start in range(0, 56, 4)] * (i % 4 > 0)
        rows += [
            make_unique_words(f"t{i}_{n}_", 50) + suffix
            for n, suffix in enumerate([*quotes, passage, edited])
        ]
    docs = texts.create_documents_df(spark, list(enumerate(map(" ".join, rows))))
    pass_sizes = []
    original_search_pass = passages._search_pass

    def spy_search_pass(spans, *args):
        pass_sizes.append(spans.count())
        return original_search_pass(spans, *args)

    monkeypatch.setattr(passages, "_search_pass", spy_search_pass)
    single_pass_rows = sorted(remove_repeated_passages(docs).collect())
    monkeypatch.setattr("blotterflow.llm.workspace.WORDS_PER_PASS", 100)
    assert sorted(remove_repeated_passages(docs).collect()) == single_pass_rows
    assert [row.n_removed for row in single_pass_rows if row.passages] == [60] * 8
    single_pass_size, *multi_pass_sizes = pass_sizes
    assert sum(multi_pass_sizes) == single_pass_size > 1.5 * max(multi_pass_sizes)


def test_skips_search_when_documents_share_only_a_short_phrase(spark, monkeypatch):
    monkeypatch.setattr(passages, "STRETCHES_PER_BLOCK", 4)
    rows = [
        make_unique_words(f"a{i}_")
        + make_unique_words("phrase", 8)
        + make_unique_words(f"b{i}_")
        for i in range(40)
    ]
    docs = texts.create_documents_df(spark, list(enumerate(map(" ".join, rows))))
    pass_sizes = []
    original_search_pass = passages._search_pass

    def spy_search_pass(spans, *args):
        pass_sizes.append(spans.count())
        return original_search_pass(spans, *args)

    monkeypatch.setattr(passages, "_search_pass", spy_search_pass)
    assert [
        row.text.split() for row in sorted(remove_repeated_passages(docs).collect())
    ] == rows
    assert pass_sizes == [0]


@pytest.mark.parametrize(
    "likeness", [MatchCriteria(50, 0.8), MatchCriteria(18, 0.7), MatchCriteria(20, 0.9)]
)
def test_seed_count_filter_has_no_false_negatives(likeness):
    rng = random.Random(0)
    seed_length = likeness.seed_words

    def find_shared_seeds(words: list[int], other_words: list[int]) -> np.ndarray:
        seeds = {
            tuple(other_words[i : i + seed_length])
            for i in range(len(other_words) - seed_length + 1)
        }
        return np.array(
            [i for i in range(len(words)) if tuple(words[i : i + seed_length]) in seeds]
        )

    for _ in range(300):
        target = list(range(rng.choice(likeness.lengths)))
        # Worst case: edits spaced one seed length apart leave the fewest seeds intact.
        edit_candidates = target[
            rng.randrange(seed_length) :: rng.choice([1, seed_length])
        ]
        edit_positions = rng.sample(
            edit_candidates, int(likeness.allowed * len(target))
        )
        edits = (
            rng.choice([[], [-1], [-1, pos]]) if pos in edit_positions else [pos]
            for pos in target
        )
        source = [word for edit in edits for word in edit]
        positions = np.array(target[: 1 - seed_length])
        assert passage_search.is_candidate_target(
            find_shared_seeds(target, source), positions, positions, likeness
        ).all()
        assert passage_search.is_candidate_source(
            *[find_shared_seeds(source, target)] * 3, likeness
        ).all()


@pytest.mark.parametrize("seed", range(30))
def test_search_covers_same_seeds_as_brute_force(seed):
    rng = random.Random(seed)
    criteria = MatchCriteria(8, 0.75)
    source = rng.choices(range(5), k=16)
    seed_length = criteria.seed_words
    edits = (rng.choice([[word]] * 6 + [[], [9], [word, 9]]) for word in source)
    target = [word for edit in edits for word in edit][:16]
    seeds = {tuple(source[i : i + seed_length]) for i in range(len(source))}

    def find_seeds(start: int, end: int) -> set[int]:
        positions = range(start, end - seed_length + 1)
        return {
            pos for pos in positions if tuple(target[pos : pos + seed_length]) in seeds
        }

    def list_ranges(words: list[int], min_length: int) -> list[tuple[int, int]]:
        return [
            (a, b)
            for a in range(len(words))
            for b in range(a + min_length, len(words) + 1)
        ]

    expected = [
        find_seeds(a, b)
        for a, b in list_ranges(target, 8)
        for c, d in list_ranges(source, 2)
        if (target[a], target[b - 1]) == (source[c], source[d - 1])
        and levenshtein(target[a:b], source[c:d]) <= (b - a) / 4
    ]
    seed_mask = np.ones(len(target) - seed_length + 1, bool)
    matches = list(search(np.array(target), np.array(source), seed_mask, criteria))
    assert set().union(*(find_seeds(p.start, p.end) for p in matches)) == set().union(
        *expected
    )
    assert all(
        levenshtein(target[a:b], source[c:d]) == n <= (b - a) / 4
        for a, b, c, d, n in matches
    )


@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=12)] * 2)
def test_min_edit_distances_match_best_range_ending_in_same_word(target, source):
    def reference_min_distance(prefix: list[int]) -> float:
        ends = [end for end, word in enumerate(source) if word == prefix[-1]]
        ranges = (source[start:end] for end in ends for start in range(end + 1))
        return min(
            (levenshtein(prefix[:-1], words) for words in ranges), default=np.inf
        )

    actual = passage_search.min_edit_distances(np.equal.outer(target, source))
    assert actual.tolist() == [
        reference_min_distance(target[: end + 1]) for end in range(len(target))
    ]


def test_skips_alignment_for_boilerplate_just_below_min_length(monkeypatch):
    monkeypatch.setattr(
        passage_search, "_aligned_ranges", lambda *_: pytest.fail("aligned")
    )
    boilerplate = list(range(44))
    criteria = MatchCriteria(50, 0.8)
    # Boilerplate words recur later in the target, so the word-overlap filter prunes little.
    target = np.array([*boilerplate, *range(100, 105), *boilerplate[:9]])
    source = np.arange(70)
    seed_mask = np.ones(len(target) - criteria.seed_words + 1, bool)
    assert not list(search(target, source, seed_mask, criteria))


def make_excerpt_group(excerpts: list[list[int]], first: int, last: int) -> pa.Table:
    """Build a group of excerpts from distinct texts; the final one is searched from ``first`` to ``last``."""
    common_fields = {
        "group": 0,
        "side": 0,
        "begin": 0,
        "first": first,
        "last": last,
        "covered": [],
    }
    packed = (np.array(words, passage_search.WORD_TYPE).tobytes() for words in excerpts)
    return pa.Table.from_pylist(
        [
            common_fields
            | {"text_hash": i, "open": i == len(excerpts) - 1, "words": words}
            for i, words in enumerate(packed)
        ]
    )


def test_large_near_duplicate_group_is_searched_in_bounded_memory():
    group = make_excerpt_group(
        [[*range(249), 1_000 + i] for i in range(4_000)], 100, 110
    )
    tracemalloc.start()
    try:
        matches = list(passage_search.search_groups(group, MatchCriteria(50, 0.8)))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert matches == [(3_999, 0, (0, 249, 0, 249, 0))]
    assert peak_bytes < 18 * group["words"].nbytes


def test_skips_search_for_source_with_reordered_words(monkeypatch):
    monkeypatch.setattr(passage_search, "search", lambda *_: pytest.fail("searched"))
    source = [*range(30), *range(79, 29, -1)]
    target = [*range(30), *range(100, 104), *range(30, 80)]
    group = make_excerpt_group([source, target], 0, 20)
    assert not list(passage_search.search_groups(group, MatchCriteria(50, 0.8)))


def test_edge_case_rows_are_unchanged_except_for_later_duplicate(spark):
    cleaned_df = remove_repeated_passages(
        texts.create_documents_df(spark, texts.edge_case_texts())
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [*texts.edge_case_texts()[:-1], (2**62, "")],
    )


def test_job_covers_all_exact_repeats_without_false_positives(spark, sample_dir):
    words_by_doc = {
        n: texts.split_ascii_whitespace(text, lower=True)
        for n, text in texts.read_texts(sample_dir)
    }
    seen, n_repeats = set(), 0
    for row in sorted(jobs.repeated_passages(spark, sample_dir).collect()):
        words = words_by_doc[row.doc_id]
        covered = {
            pos for match in row.passages for pos in range(match.start, match.end)
        }
        windows = [
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        ]
        repeats = [start for start, window in enumerate(windows) if window in seen]
        assert all(covered.issuperset(range(start, start + 50)) for start in repeats)
        assert (row.n_removed, row.has_repeat) == (len(covered), bool(covered))
        remaining_words = [word for pos, word in enumerate(words) if pos not in covered]
        assert texts.split_ascii_whitespace(row.text, lower=True) == remaining_words
        for match in row.passages:
            passage = words[match.start : match.end]
            source = words_by_doc[match.source_id][
                match.source_start : match.source_end
            ]
            assert match.source_id < row.doc_id
            assert match.n_edits <= len(passage) / 5 >= 10
            assert len(passage) > 300 or levenshtein(passage, source) <= match.n_edits
        seen.update(windows)
        n_repeats += len(repeats)
    assert n_repeats
