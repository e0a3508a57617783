"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from blotterflow.frames import create_local_df
from blotterflow.llm import jobs, simhash
from blotterflow.llm.workspace import scratch
from tests.compare import assert_same_rows
from tests.llm import texts


def reference_fingerprint(text: str | None) -> int:
    words = texts.split_ascii_whitespace(text, lower=True)
    shingles = [
        " ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(s.encode(), seed=42):064b}" for s in shingles if words
    ]
    majority_bits = (column.count("1") > len(bits) / 2 for column in zip(*bits))
    return sum(bit << 63 - i for i, bit in enumerate(majority_bits))


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = texts.find_connected_components(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    group_ids = (
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    )
    return [
        (row[0], *values)
        for row, *values in zip(rows, fingerprints, group_ids, strict=True)
    ]


def test_job_matches_reference_groups(spark, sample_dir):
    expected = reference_groups(texts.read_texts(sample_dir))
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
    assert_same_rows(jobs.simhash_groups(spark, sample_dir), expected_hex)


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    docs = texts.create_documents_df(spark, texts.edge_case_texts())
    groups = simhash.near_duplicate_groups(docs).collect()
    unsigned = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups
    ]
    assert_same_rows(unsigned, reference_groups(texts.edge_case_texts()))
    deduplicated_df = simhash.drop_near_duplicates(docs).select("doc_id")
    assert_same_rows(deduplicated_df, zip([1, 4, 5, -6, 7, 8, 9, 10, 10, None]))


def test_points_are_covered_and_replicated_to_all_anchors_within_radius():
    points = np.random.default_rng(0).integers(2**64, size=200, dtype=np.uint64)
    covering_anchors = simhash.find_covering_anchors(points)
    assert not simhash.compute_syndromes(covering_anchors).any()
    assert np.bitwise_count(covering_anchors ^ points).max() == simhash.COVERING_RADIUS

    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    hamming_ball = points[0] ^ np.array(flip_masks, np.uint64)
    [(anchors, _)] = simhash.AnchorMap(3, np.full(8, 255, np.uint8)).replicas(
        points[:1]
    )
    assert sorted(anchors) == sorted(
        hamming_ball[simhash.compute_syndromes(hamming_ball) == 0]
    )


@pytest.mark.parametrize(
    ("distance", "filter_bits"), [(0, 2**20), (2, 2**20), (2, 8), (3, 2**20)]
)
def test_hamming_pairs_match_brute_force(spark, monkeypatch, distance, filter_bits):
    monkeypatch.setattr(simhash, "_MOST_FILTER_BITS", filter_bits)
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < 400:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    pairs = combinations(sorted(set(signed)), 2)
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    with scratch(spark) as workspace:
        fingerprints_df = create_local_df(spark, zip(signed), "fingerprint long")
        assert_same_rows(
            simhash.find_hamming_pairs(fingerprints_df, distance, workspace), expected
        )
