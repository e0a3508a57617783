"""Exhaustive search for near-duplicate passages around shared seeds, with lossless pruning.

The search considers every range of ``min_words`` to ``2 * min_words`` words whose first and last
words match in both texts. Longer passages are found in pieces. Pruning relies on three facts: every
n-gram missing from the source contains an edit, one edit affects at most n of a range's n-grams
(the q-gram lemma), and a range needs at least as many edits as its two halves combined.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from blotterflow.llm.blocks import (
    lengths_to_offsets,
    rolling_hashes,
    find_run_starts,
    mix64,
)
from blotterflow.llm.chaining import Passage

WORD_TYPE = np.dtype("<u4")

_MAX_SEED_WORDS = 6
_SOURCES_PER_BATCH = 128
_ROWS_PER_BATCH = 256
_HIGH_COVERAGE_RATIO = 0.9


@dataclass(frozen=True)
class MatchCriteria:
    """Minimum length and similarity for a range to count as a matching passage."""

    min_words: int
    similarity: float

    @property
    def allowed(self) -> float:
        """Maximum number of edits per word."""
        return 1 - self.similarity + 1e-9

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.arange(self.min_words, 2 * self.min_words + 1)

    @cached_property
    def budgets(self) -> np.ndarray:
        """Maximum number of edits for each value in ``lengths``."""
        return (self.allowed * self.lengths).astype(np.int64)

    @cached_property
    def seed_words(self) -> int:
        """Length of an exact match that every passage contains, wherever its edits fall."""
        return min(
            int((self.lengths // (self.budgets + 1)).min()) or 1, _MAX_SEED_WORDS
        )

    @property
    def reach(self) -> int:
        """Maximum distance from a seed that the search may need to scan in either text."""
        return int(self.lengths[-1] + self.budgets[-1]) - self.seed_words

    @cached_property
    def longest_by_seeds(self) -> dict[int, int]:
        """Map each required count of exact seeds to the longest of ``lengths`` requiring it."""
        min_seeds = self.lengths + 1 - self.seed_words * (self.budgets + 1)
        return dict(zip(np.maximum(min_seeds, 1).tolist(), self.lengths.tolist()))


def is_candidate_target(
    seeds: np.ndarray, firsts: np.ndarray, lasts: np.ndarray, criteria: MatchCriteria
) -> np.ndarray:
    """Return whether a passage can overlap each segment if earlier texts share only ``seeds``.

    ``seeds`` must be sorted in ascending order. The edit count is minimized by placing each edit as
    late as possible, so that it skips a full ``seed_words`` positions. A seed's successor is then
    the first seed that is ``1 + k * seed_words`` positions after it, for some integer ``k >= 0``.
    """
    width = criteria.seed_words
    next_idx = np.empty(len(seeds), np.int64)
    phases = seeds % width
    for phase in range(width):
        cur = np.flatnonzero(phases == phase)
        nxt = np.flatnonzero(phases == (phase + 1) % width)
        next_idx[cur] = np.append(nxt, len(seeds))[nxt.searchsorted(cur)]
    positions = np.append(seeds, 2**62)
    next_idx = np.append(next_idx, len(seeds))
    lows = seeds.copy()
    highs = np.full(len(seeds), -1)
    end_idx = np.arange(len(seeds))
    for n_seeds in range(1, max(criteria.longest_by_seeds) + 1):
        if n_seeds in criteria.longest_by_seeds:
            ends = positions.take(end_idx)
            max_span = criteria.longest_by_seeds[n_seeds] - width
            fits = ends - seeds <= max_span
            np.minimum(lows, ends - max_span, out=lows, where=fits)
            np.maximum(highs, seeds + max_span, out=highs, where=fits)
        end_idx = next_idx.take(end_idx)
    lows = np.sort(lows[highs >= 0])
    highs = np.sort(highs[highs >= 0])
    return lows.searchsorted(lasts, "right") > highs.searchsorted(firsts)


def is_candidate_source(
    seeds: np.ndarray, firsts: np.ndarray, lasts: np.ndarray, criteria: MatchCriteria
) -> np.ndarray:
    """Return whether enough shared ``seeds`` (sorted) cluster within ``reach`` of each segment."""
    nearest_ends = np.full(len(seeds) + 1, 2**62)
    for n_seeds, length in criteria.longest_by_seeds.items():
        ends = seeds[n_seeds - 1 :]
        max_span = length + int(criteria.allowed * length)
        fits = ends - seeds[: len(ends)] <= max_span - criteria.seed_words
        np.minimum(prefix := nearest_ends[: len(ends)], ends, out=prefix, where=fits)
    nearest_ends = np.minimum.accumulate(nearest_ends[::-1])[::-1]
    return (
        nearest_ends[seeds.searchsorted(firsts - criteria.reach)]
        <= lasts + criteria.reach
    )


def search_groups(
    segments: pa.Table, criteria: MatchCriteria
) -> Iterator[tuple[int, int, Passage]]:
    """Yield ``(target row, source row, passage)`` for matching ``words`` within each ``group``.

    Rows must be ordered by group, with earlier texts first. For each ``open`` row, the seeds from
    ``first`` to ``last`` are checked against successive sources until all are covered. If a group
    has two ``side`` values, only rows on opposite sides are compared.
    """
    excerpts = [
        np.frombuffer(words, WORD_TYPE) for words in segments["words"].to_pylist()
    ]
    begins, firsts, lasts = (
        segments[name].to_numpy() for name in ("begin", "first", "last")
    )
    for row, sources in _candidates(segments, excerpts, criteria):
        target, begin = excerpts[row], int(begins[row])
        wanted = np.zeros(len(target) - criteria.seed_words + 1, bool)
        wanted[firsts[row] - begin : lasts[row] - begin + 1] = True
        for start, end in segments["covered"][row].as_py():
            _mark_seeds_covered(wanted, start - begin, end - begin, criteria)
        if not wanted.any():
            continue
        for source in _filter_candidate_sources(
            target, wanted, excerpts, sources, criteria
        ):
            for passage in search(target, excerpts[source], wanted, criteria):
                _mark_seeds_covered(wanted, passage.start, passage.end, criteria)
                yield row, source, passage
            if not wanted.any():
                break


def search(
    target: np.ndarray, source: np.ndarray, wanted: np.ndarray, criteria: MatchCriteria
) -> Iterator[Passage]:
    """Yield passages covering each ``wanted`` target seed found in the source, where possible."""
    ngram_matches = [target[:, None] == source]
    for shift in range(1, criteria.seed_words):
        ngram_matches.append(
            ngram_matches[-1][:-1, :-1] & ngram_matches[0][shift:, shift:]
        )
    is_shared = ngram_matches[-1].any(axis=1)
    wanted = wanted & is_shared
    if not wanted.any():
        return
    matches = _find_approximate_passages(ngram_matches, wanted, criteria)
    if b"\1" * (criteria.min_words - criteria.seed_words + 1) in is_shared.tobytes():
        matches = chain(
            _find_exact_passages(mix64(target), mix64(source), wanted, criteria),
            matches,
        )
    for passage in matches:
        if _mark_seeds_covered(wanted, passage.start, passage.end, criteria):
            yield passage
            if not wanted.any():
                return


def _mark_seeds_covered(
    wanted: np.ndarray, start: int, end: int, criteria: MatchCriteria
) -> bool:
    """Clear the seeds within a range from ``wanted`` in place, and return whether any were set."""
    in_range = wanted[max(start, 0) : max(end - criteria.seed_words + 1, 0)]
    any_wanted = bool(in_range.any())
    in_range[:] = False
    return any_wanted


def _shared_ngram_mask(
    target: np.ndarray, source: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the target's n-grams of ``width`` words that also occur in the source."""
    hashes = rolling_hashes(target, width)
    source_hashes = np.sort(rolling_hashes(source, width))
    return source_hashes.take(source_hashes.searchsorted(hashes), mode="clip") == hashes


def _run_start_per_element(values: np.ndarray) -> np.ndarray:
    starts = find_run_starts(values)
    return np.repeat(starts, np.diff(starts, append=len(values)))


def _candidates(
    segments: pa.Table, excerpts: list[np.ndarray], criteria: MatchCriteria
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``open`` rows, each with the rows of earlier texts that share enough of its bigrams."""
    groups, texts, sides = (
        segments[name].to_numpy() for name in ("group", "text_hash", "side")
    )
    group_starts = _run_start_per_element(groups)
    text_starts = np.maximum(group_starts, _run_start_per_element(texts))
    bounds = lengths_to_offsets([len(excerpt) for excerpt in excerpts])
    bigrams = _encode_bigrams(excerpts, groups, bounds)
    n_words = np.diff(bounds)
    # Bigram IDs are assigned in order of first appearance, so those of earlier texts are lower.
    n_seen = np.append(
        0, np.maximum.accumulate(np.maximum.reduceat(bigrams, bounds[:-1])) + 1
    )
    is_known = bigrams < np.repeat(n_seen[text_starts].astype(bigrams.dtype), n_words)
    is_target = (
        _has_enough_known_bigrams(is_known, bounds, criteria)
        & segments["open"].to_numpy()
    )
    if not is_target.any():
        return

    is_queried = np.zeros(len(bigrams), bool)
    is_queried[bigrams[is_known & np.repeat(is_target, n_words)]] = True
    index = _build_bigram_index(bigrams, is_queried[bigrams], bounds)
    posting_rows = np.remainder(
        index, len(excerpts), out=np.empty(len(index), np.int32)
    )
    min_shared = (criteria.lengths - 1 - 2 * criteria.budgets).min()
    for row in np.flatnonzero(is_target).tolist():
        span = slice(*bounds[row : row + 2])
        begin = group_starts[row]
        end = text_starts[row]
        keys, counts = np.unique(bigrams[span][is_known[span]], return_counts=True)
        keys = keys.astype(np.int64) * len(excerpts)
        posting_starts = index.searchsorted(keys)
        sizes = index.searchsorted(keys + end) - posting_starts
        # Count a bigram found in nearly all rows as shared by all, to skip its long posting list.
        is_frequent = sizes > _HIGH_COVERAGE_RATIO * (end - begin)
        sizes[is_frequent] = 0
        hits = np.repeat(posting_starts - lengths_to_offsets(sizes)[:-1], sizes)
        hits += np.arange(len(hits))
        hits = posting_rows[hits]
        n_shared = np.bincount(hits, np.repeat(counts.astype(float), sizes), end)[
            begin:
        ]
        sources = begin + np.flatnonzero(
            n_shared >= min_shared - counts[is_frequent].sum()
        )
        if len(sources := sources[sides[sources] == -sides[row]]):
            yield row, sources


def _iter_row_batches(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, slice]]:
    """For each batch of rows, yield the row index of every word and the slice of those words."""
    for first in range(0, len(bounds) - 1, _ROWS_PER_BATCH):
        batch = bounds[first : first + _ROWS_PER_BATCH + 1]
        yield np.repeat(first + np.arange(len(batch) - 1), np.diff(batch)), slice(
            batch[0], batch[-1]
        )


def _encode_bigrams(
    excerpts: list[np.ndarray], groups: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return an integer ID for the (word, next word, group) combination at every position."""
    keys = np.empty(bounds[-1], np.uint64)
    salts = mix64(groups)
    words = np.concatenate([*excerpts, excerpts[0][:1]])
    for rows, span in _iter_row_batches(bounds):
        keys[span] = (
            words[span].astype(np.uint64) << np.uint64(32) | words[1:][span]
        ) + salts[rows]
    return pd.factorize(keys)[0].astype(np.int32)


def _has_enough_known_bigrams(
    is_known: np.ndarray, bounds: np.ndarray, criteria: MatchCriteria
) -> np.ndarray:
    """Flag rows that have a long enough range with at most two unknown bigrams per allowed edit."""
    has_enough = np.zeros(len(bounds) - 1, bool)
    min_bigrams = criteria.min_words - 1
    for rows, span in _iter_row_batches(bounds):
        deltas = 2 * criteria.allowed - ~is_known[span]
        deltas[bounds[rows[0] + 1 : rows[-1] + 2] - 1 - span.start] = -4 * len(deltas)
        slack = np.append(0, deltas.cumsum())
        threshold = (
            np.minimum.accumulate(slack[:-min_bigrams]) - 2 * criteria.allowed - 0.01
        )
        has_enough[rows[min_bigrams - 1 :][slack[min_bigrams:] >= threshold]] = True
    return has_enough


def _build_bigram_index(
    bigrams: np.ndarray, mask: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Build an inverted index of sorted, distinct ``bigram * n_rows + row`` where ``mask`` is set."""
    index = np.empty(mask.sum(), np.int64)
    n_filled = 0
    for rows, span in _iter_row_batches(bounds):
        entries = np.sort(
            (bigrams[span].astype(np.int64) * (len(bounds) - 1) + rows)[mask[span]]
        )
        entries = entries[find_run_starts(entries)]
        index[n_filled : n_filled + len(entries)] = entries
        n_filled += len(entries)
    index[:n_filled].sort()
    return index[:n_filled]


def _filter_candidate_sources(
    target: np.ndarray,
    wanted: np.ndarray,
    excerpts: list[np.ndarray],
    sources: np.ndarray,
    criteria: MatchCriteria,
) -> Iterator[int]:
    """Yield the sources that could match a long enough target range over a ``wanted`` seed.

    A source must contain the range's first and last words, and its lower bound on edits must be
    within budget. The bound counts one edit per missing word and one per disjoint missing bigram of
    the remaining words. Word IDs are truncated to 16 bits, which can only add false positives.
    """
    first, last = np.flatnonzero(wanted)[[0, -1]].tolist()
    begin = max(first + criteria.seed_words - criteria.lengths[-1], 0)
    target = target[begin : last + criteria.lengths[-1]].astype(np.uint16)
    n_words = len(target)
    n_starts = len(target) - criteria.min_words + 1
    word_ids = np.zeros(2**16, np.min_scalar_type(n_words))
    word_ids[target] = np.arange(1, n_words + 1)
    target_words = word_ids[target].astype(np.intp)
    target_bigrams = target_words[:-1] * (n_words + 1) + target_words[1:]
    bigram_ids = np.zeros((n_words + 1) ** 2, word_ids.dtype)
    bigram_ids[target_bigrams] = np.arange(1, n_words)
    budget = criteria.allowed * np.arange(1, n_words + 1, dtype=np.float32)
    inf = np.float32(1e9)
    for batch_start in range(0, len(sources), _SOURCES_PER_BATCH):
        batch = sources[batch_start : batch_start + _SOURCES_PER_BATCH]
        words = [excerpts[source] for source in batch.tolist()]
        offsets = np.repeat(
            np.arange(len(batch)) * (n_words + 1), list(map(len, words))
        )
        words = word_ids.take(np.concatenate(words).astype(np.uint16)).astype(np.intp)
        word_miss, bigram_miss = np.ones((2, len(batch), n_words + 1), bool)
        word_miss.ravel()[offsets + words] = False
        bigram_miss.ravel()[
            offsets[1:] + bigram_ids.take(words[:-1] * (n_words + 1) + words[1:])
        ] = False
        word_miss = word_miss.take(target_words, axis=1)
        bigram_miss = bigram_miss.take(bigram_ids[target_bigrams], axis=1)
        slack = budget - _mark_required_edits(word_miss, bigram_miss).cumsum(
            axis=1, dtype=word_ids.dtype
        )
        penalty = word_miss * inf
        start_slack = (slack + penalty)[:, :n_starts]
        end_slack = (slack - penalty)[:, -n_starts:]
        start_slack[:, last - begin + 1 :] = inf
        end_slack[
            :, : max(first - begin + criteria.seed_words - criteria.min_words, 0)
        ] = -inf
        max_slack = (end_slack - np.minimum.accumulate(start_slack, axis=1)).max(axis=1)
        yield from batch[max_slack >= -criteria.allowed - 0.01].tolist()


def _mark_required_edits(word_miss: np.ndarray, bigram_miss: np.ndarray) -> np.ndarray:
    """For each source, mark missing words and the second word of each disjoint missing bigram."""
    bigram_miss = bigram_miss & ~(word_miss[:, :-1] | word_miss[:, 1:])
    even = bigram_miss[:, ::2]
    odd = bigram_miss[:, 1::2]
    odd &= ~even[:, : odd.shape[1]]
    odd[:, : even.shape[1] - 1] &= ~even[:, 1:]
    edits = word_miss.copy()
    edits[:, 1:] |= bigram_miss
    return edits


def _find_exact_passages(
    target: np.ndarray, source: np.ndarray, wanted: np.ndarray, criteria: MatchCriteria
) -> Iterator[Passage]:
    """Extend each shared ``min_words`` window with a ``wanted`` seed to a maximal exact match."""
    width = criteria.min_words
    target_hashes = rolling_hashes(target, width)
    source_hashes = rolling_hashes(source, width)

    def common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
        return int(np.append(left[: len(right)] == right[: len(left)], False).argmin())

    starts = np.flatnonzero(_shared_ngram_mask(target, source, width))
    for seed in np.flatnonzero(wanted).tolist() if len(starts) else ():
        if not wanted[seed]:
            continue
        start = int(starts[starts.searchsorted(seed, side="right") - 1])
        if start <= seed <= start + width - criteria.seed_words:
            src_start = int((source_hashes == target_hashes[start]).argmax())
            n_left = common_prefix_length(
                target[:start][::-1], source[:src_start][::-1]
            )
            n_right = common_prefix_length(target[start:], source[src_start:])
            yield Passage(
                start - n_left,
                start + n_right,
                src_start - n_left,
                src_start + n_right,
                0,
            )


def _find_candidate_ranges(
    ngram_matches: list[np.ndarray], wanted: np.ndarray, criteria: MatchCriteria
) -> tuple[np.ndarray, np.ndarray]:
    """Return target start positions and, for each, a mask of ``lengths`` feasible within budget.

    A range extends furthest when each edit is on the last word of the next n-gram missing from the
    source.
    """
    n_words = len(ngram_matches[0])
    n_wanted = lengths_to_offsets(wanted)
    stops = np.full(n_words + 2, n_words)
    for width in range(len(ngram_matches), 0, -1):
        missing = np.flatnonzero(~ngram_matches[width - 1].any(axis=1))
        stops[missing] = missing + width - 1
    stops = np.minimum.accumulate(stops[::-1])[::-1]
    in_source = stops[:n_words] > np.arange(n_words)
    next_stop = stops[1:].copy()
    starts = np.flatnonzero(in_source[: max(n_words - criteria.min_words + 1, 0)])
    max_ends = [stops[starts]]
    for _ in range(criteria.budgets[-1]):
        max_ends.append(next_stop[max_ends[-1]])
    feasible = (np.array(max_ends) - starts)[criteria.budgets] >= criteria.lengths[
        :, None
    ]
    keep = feasible.any(axis=0)
    starts = starts[keep, None]
    feasible = feasible.T[keep]
    ends = np.minimum(starts + criteria.lengths, n_words)
    feasible &= in_source[ends - 1] & (
        n_wanted[ends - criteria.seed_words + 1] > n_wanted[starts]
    )
    keep = feasible.any(axis=1)
    return starts[keep, 0], feasible[keep]


def min_edit_distances(equal: np.ndarray) -> np.ndarray:
    """Return each target prefix's minimum edit distance to a source range ending in the same word.

    ``equal`` is the target-by-source word equality matrix. Each row of the Levenshtein table is
    stored as bit vectors of its positive and negative horizontal deltas (Myers, 1999).
    """
    packed = np.packbits(equal, axis=1, bitorder="little")
    mask = (1 << equal.shape[1]) - 1
    n_bytes = packed.shape[1]
    delta_bytes = []
    h_pos = 0
    h_neg = 0
    for row in np.frombuffer(packed.tobytes(), f"V{n_bytes}").tolist():
        delta_bytes += h_pos.to_bytes(n_bytes, "little"), h_neg.to_bytes(
            n_bytes, "little"
        )
        matches = int.from_bytes(row, "little")
        diag_zero = ((matches & h_pos) + h_pos) ^ h_pos | matches | h_neg
        v_pos = (h_neg | (diag_zero | h_pos) ^ mask) << 1 | 1
        v_neg = (h_pos & diag_zero) << 1
        h_pos = (v_neg | (diag_zero | v_pos) ^ mask) & mask
        h_neg = v_pos & diag_zero & mask
    bits = np.frombuffer(b"".join(delta_bytes), np.uint8).reshape(-1, n_bytes)
    bits = np.unpackbits(bits, axis=1, count=equal.shape[1], bitorder="little").view(
        np.int8
    )
    deltas = bits[::2] - bits[1::2]
    table = deltas.cumsum(axis=1, dtype=np.int32) - deltas
    min_edits = (table * equal).min(axis=1) + np.arange(len(equal))
    return np.where(packed.any(axis=1), min_edits, np.inf)


def _prune_by_edit_budget(
    equal: np.ndarray, starts: np.ndarray, feasible: np.ndarray, criteria: MatchCriteria
) -> tuple[np.ndarray, np.ndarray]:
    """Drop ranges whose two halves together already exceed the edit budget.

    Ranges with nearby starts are split at the same word, so one forward and one backward pass give
    a lower bound for all of them.
    """
    bucket_offsets = find_run_starts(
        (starts - starts[0]) // (3 * criteria.min_words // 4)
    )
    for bucket in map(slice, bucket_offsets, [*bucket_offsets[1:], None]):
        begins = starts[bucket]
        mid = (begins[-1] + begins[0] + criteria.min_words) // 2
        ends = begins[:, None] + criteria.lengths
        left_edits = min_edit_distances(equal[begins[0] : mid][::-1, ::-1])[
            mid - 1 - begins
        ]
        right_edits = min_edit_distances(equal[mid : ends[feasible[bucket]].max()])
        edits = left_edits[:, None] + right_edits.take(ends - 1 - mid, mode="clip")
        feasible[bucket] &= edits <= criteria.budgets
    keep = feasible.any(axis=1)
    return starts[keep], feasible[keep]


def _source_window(
    ngram_matches: list[np.ndarray], begin: int, end: int, max_edits: int
) -> slice:
    """Return the source slice that contains every passage matching within ``target[begin:end]``."""
    seeds = np.flatnonzero(
        ngram_matches[-1][begin : end - len(ngram_matches) + 1].any(axis=0)
    )
    n_missing = lengths_to_offsets(~ngram_matches[0][begin:end].any(axis=0))
    first = n_missing.searchsorted(n_missing[seeds[0]] - max_edits)
    return slice(
        first, n_missing.searchsorted(n_missing[seeds[-1]] + max_edits, "right") - 1
    )


def _find_approximate_passages(
    ngram_matches: list[np.ndarray], wanted: np.ndarray, criteria: MatchCriteria
) -> Iterator[Passage]:
    """Yield every passage with a ``wanted`` seed, ranked by matching words minus edits.

    ``ngram_matches`` holds a target-by-source equality matrix for each n-gram size up to
    ``seed_words``.
    """
    starts, feasible = _find_candidate_ranges(ngram_matches, wanted, criteria)
    if not len(starts):
        return
    rows, length_idx = feasible.nonzero()
    end = (starts[rows] + length_idx).max() + criteria.min_words
    window = _source_window(
        ngram_matches, starts[0], end, criteria.budgets[length_idx.max()]
    )
    equal = np.ascontiguousarray(ngram_matches[0][:, window])
    starts, feasible = _prune_by_edit_budget(equal, starts, feasible, criteria)
    if not len(starts):
        return
    ranges = _aligned_ranges(equal, starts, feasible, criteria)
    ranges[:, 2:4] += window.start
    ranges = ranges[
        np.argsort(2 * ranges[:, 4] - ranges[:, 1] + ranges[:, 0], kind="stable")
    ]
    while len(ranges):
        yield Passage(*ranges[0].tolist())
        ranges = ranges[1:]
        n_wanted = lengths_to_offsets(wanted)
        ranges = ranges[
            n_wanted[ranges[:, 1] - criteria.seed_words + 1] > n_wanted[ranges[:, 0]]
        ]


def _aligned_ranges(
    equal: np.ndarray, starts: np.ndarray, feasible: np.ndarray, criteria: MatchCriteria
) -> np.ndarray:
    """Return a row of ``Passage`` fields for each feasible range that aligns within its budget."""
    # Keep one Levenshtein row per start. Each cell encodes edits * unit + source start, minus
    # column * unit, so that insertions reduce to a running minimum.
    unit = equal.shape[1]
    col_costs, inf = np.arange(unit) * unit, (len(equal) + unit) * unit
    cells, bonuses = (
        np.where(equal[starts], np.arange(unit), inf) - col_costs,
        equal[:, 1:] * unit,
    )
    dtype = np.promote_types(np.int32, np.min_scalar_type(-2 * inf))
    col_costs, cells, bonuses = (
        values.astype(dtype) for values in (col_costs, cells, bonuses)
    )
    min_costs, source_ends = np.full((2, *feasible.shape), inf)
    has_candidates = feasible.any(axis=0)
    for length in range(2, criteria.lengths[has_candidates][-1] + 1):
        np.minimum.accumulate(cells, axis=1, out=cells)
        match_bonus = bonuses[length - 1 :].take(starts, axis=0, mode="clip")
        diagonal = cells[:, :-1] - match_bonus
        if (col := length - criteria.min_words) >= 0 and has_candidates[col]:
            active = np.flatnonzero(feasible[:, col])
            costs = np.where(match_bonus[active], diagonal[active] + col_costs[1:], inf)
            min_costs[active, col], source_ends[active, col] = costs.min(
                axis=1
            ), costs.argmin(axis=1)
        cells += unit
        np.minimum(diagonal, cells[:, 1:], out=cells[:, 1:])
    cols, rows = (feasible & (min_costs // unit <= criteria.budgets)).T.nonzero()
    edits, source_starts = np.divmod(min_costs[rows, cols], unit)
    ends = starts[rows] + criteria.lengths[cols]
    return np.column_stack(
        [starts[rows], ends, source_starts, source_ends[rows, cols] + 2, edits]
    )
