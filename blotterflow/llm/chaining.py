"""Collinear chaining and alignment of seed matches between two texts.

Positions are word offsets. The target is the later text and the source is the earlier one.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

GAP_COST = 0.05
MAX_GAP = 100
FLANK_WORDS = 50


class Anchor(NamedTuple):
    """A seed match of ``length`` words at target ``start`` and source ``source_start``."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length

    @property
    def shift(self) -> int:
        return self.source_start - self.start


class Passage(NamedTuple):
    """Aligned half-open ranges in the target and source, with their word-level edit count."""

    start: int
    end: int
    source_start: int
    source_end: int
    n_edits: int


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries, with O(log n) updates and queries."""

    def __init__(self, size: int, min_value: tuple):
        self._least = min_value
        self._nodes = [min_value] * (size + 1)

    def raise_to(self, index: int, value: tuple) -> None:
        node = index + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], value)
            node += node & -node

    def greatest_before(self, index: int) -> tuple:
        prefix_max = self._least
        while index:
            prefix_max = max(prefix_max, self._nodes[index])
            index -= index & -index
        return prefix_max


def merge_on_diagonals(anchors: Iterable[Anchor]) -> list[Anchor]:
    """Merge overlapping or adjacent anchors on the same diagonal (equal ``shift``)."""
    merged = []
    for anchor in sorted(anchors, key=lambda a: (a.shift, a.start)):
        last = merged[-1] if merged else None
        if last and anchor.shift == last.shift and anchor.start <= last.end:
            merged[-1] = last._replace(length=max(last.length, anchor.end - last.start))
        else:
            merged.append(anchor)
    return sorted(merged)


def compute_chain_scores(anchors: list[Anchor]) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each anchor, and the anchor's predecessor index
    in that chain (-1 if none). ``anchors`` must be sorted by ``start``.

    A chain's score is its total anchor length minus ``GAP_COST`` per word skipped in either text.
    The gap penalty separates into one term per adjacent anchor, so the best predecessor is a prefix
    maximum, keyed by source end, over the anchors that have already ended in the target.
    """
    source_ends = sorted({anchor.source_end for anchor in anchors})
    tree = MaxFenwickTree(len(source_ends), (-np.inf, -1))
    pending = sorted(
        range(len(anchors)), key=lambda idx: anchors[idx].end, reverse=True
    )
    scores, predecessors = [], []
    for anchor in anchors:
        while anchors[pending[-1]].end <= anchor.start:
            candidate = anchors[idx := pending.pop()]
            adjusted_score = scores[idx] + GAP_COST * (
                candidate.end + candidate.source_end
            )
            tree.raise_to(
                bisect_left(source_ends, candidate.source_end), (adjusted_score, idx)
            )
        adjusted_score, best_idx = tree.greatest_before(
            bisect_right(source_ends, anchor.source_start)
        )
        prefix_score = adjusted_score - GAP_COST * (anchor.start + anchor.source_start)
        scores.append(anchor.length + max(prefix_score, 0))
        predecessors.append(best_idx if prefix_score > 0 else -1)
    return scores, predecessors


def build_chains(anchors: Iterable[Anchor]) -> Iterator[list[Anchor]]:
    """Group anchors into disjoint chains, best score first, breaking at gaps over ``MAX_GAP``."""
    anchors = merge_on_diagonals(anchors)
    scores, predecessors = compute_chain_scores(anchors)
    visited = {-1}
    for idx in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while idx not in visited and not (
            chain and _anchor_gap(anchors[idx], chain[-1]) > MAX_GAP
        ):
            visited.add(idx)
            chain.append(anchors[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def edit_distance_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the Levenshtein distance between all prefixes of ``left`` and ``right``."""
    # Store each distance minus its column index so that insertions reduce to a running minimum.
    matrix = np.zeros((len(left) + 1, len(right) + 1), np.int64)
    matrix[:, 0] = np.arange(len(left) + 1)
    for prev_row, row, is_match in zip(matrix, matrix[1:], left[:, None] == right):
        np.minimum(prev_row[:-1] - is_match, prev_row[1:] + 1, out=row[1:])
        np.minimum.accumulate(row, out=row)
    return matrix + np.arange(len(right) + 1)


def align_chain(
    chain: list[Anchor],
    target: np.ndarray,
    source: np.ndarray,
    min_words: int,
    min_similarity: float,
) -> Iterator[Passage]:
    """Yield the passages along a chain that meet both ``min_words`` and ``min_similarity``.

    Similarity is 1 minus the edits per target word. Gaps between exact matches are aligned by edit
    distance. A segment with too many edits is split at the gap with the most edits. Otherwise it is
    extended in both directions for as long as the alignment score improves.
    """
    max_edit_rate = 1 - min_similarity + 1e-9
    if not _has_enough_shared_words(min_words, target, source, max_edit_rate):
        return
    matches = [
        match
        for anchor in chain
        for match in _find_exact_matches(anchor, target, source)
    ]
    gap_edits = [
        int(
            edit_distance_matrix(
                target[a.end : b.start], source[a.source_end : b.source_start]
            )[-1, -1]
        )
        for a, b in pairwise(matches)
    ]
    segments = [(0, len(matches) - 1)] if matches else []
    while segments:
        first, last = segments.pop()
        head = matches[first]
        tail = matches[last]
        edits = gap_edits[first:last]
        if sum(edits) > max_edit_rate * (tail.end - head.start):
            split_idx = first + edits.index(max(edits))
            segments += [(split_idx + 1, last), (first, split_idx)]
            continue
        left_ext = _find_best_extension(
            target[: head.start][::-1], source[: head.source_start][::-1], max_edit_rate
        )
        right_ext = _find_best_extension(
            target[tail.end :], source[tail.source_end :], max_edit_rate
        )
        start = head.start - left_ext[0]
        end = tail.end + right_ext[0]
        if end - start >= min_words:
            source_range = (
                head.source_start - left_ext[1],
                tail.source_end + right_ext[1],
            )
            yield Passage(
                start, end, *source_range, sum(edits) + left_ext[2] + right_ext[2]
            )


def _anchor_gap(earlier: Anchor, later: Anchor) -> int:
    return max(later.start - earlier.end, later.source_start - earlier.source_end)


def _has_enough_shared_words(
    min_words: int, target: np.ndarray, source: np.ndarray, max_edit_rate: float
) -> bool:
    """Check whether any target span of at least ``min_words`` has enough words in the source."""
    sorted_source = np.sort(source)
    is_missing = (
        sorted_source.take(sorted_source.searchsorted(target), mode="clip") != target
    )
    edit_budget = np.zeros(len(target) + 1)
    (max_edit_rate - is_missing).cumsum(out=edit_budget[1:])
    return bool(
        (
            edit_budget[min_words:] >= np.minimum.accumulate(edit_budget[:-min_words])
        ).any()
    )


def _find_exact_matches(
    anchor: Anchor, target: np.ndarray, source: np.ndarray
) -> Iterator[Anchor]:
    is_match = (
        target[anchor.start : anchor.end]
        == source[anchor.source_start : anchor.source_end]
    )
    boundaries = np.flatnonzero(np.diff(is_match, prepend=False, append=False)).tolist()
    for start, end in zip(boundaries[::2], boundaries[1::2]):
        yield Anchor(anchor.start + start, anchor.source_start + start, end - start)


def _find_best_extension(
    target: np.ndarray, source: np.ndarray, max_edit_rate: float
) -> tuple[int, int, int]:
    """Return the target length, source length and edit count of the best-scoring extension."""
    n_words = n_source_words = n_edits = 0
    while True:
        target_flank = target[n_words:][:FLANK_WORDS]
        source_flank = source[n_source_words:][:FLANK_WORDS]
        prefix_len = _max_feasible_prefix(
            target_flank.tolist(), set(source_flank.tolist()), max_edit_rate
        )
        if not prefix_len:
            return n_words, n_source_words, n_edits
        distances = edit_distance_matrix(target_flank[:prefix_len], source_flank)
        gains = max_edit_rate * np.arange(len(distances))[:, None] - distances
        row, column = map(int, np.unravel_index(np.argmax(gains), gains.shape))
        n_words = n_words + row
        n_source_words = n_source_words + column
        n_edits += int(distances[row, column])
        if row < FLANK_WORDS // 2:
            return n_words, n_source_words, n_edits


def _max_feasible_prefix(
    words: list[int], source_words: set[int], max_edit_rate: float
) -> int:
    """Return the longest prefix length at which words missing from the source fit the edit rate."""
    max_length = n_missing = 0
    for length, word in enumerate(words, 1):
        n_missing += word not in source_words
        if n_missing <= max_edit_rate * length:
            max_length = length
        elif n_missing > max_edit_rate * len(words):
            break
    return max_length
