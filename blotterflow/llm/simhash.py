"""Near-duplicate detection with SimHash, using the anchor points of a covering code as join keys.

The anchors are the codewords of the Hamming code of length 63, with the 64th bit unconstrained. Its
covering radius is 1, so every fingerprint has a covering anchor at most one bit away. Two
fingerprints within Hamming distance d therefore share a join key when each is replicated to all
anchors within 1 + d bits (Afrati et al., 2014). At most 64 distinct fingerprints share a covering
anchor, so no anchor can become a hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotterflow.errors import BadSetting
from blotterflow.llm.blocks import map_rows, mix64
from blotterflow.llm.components import union_find, with_root
from blotterflow.llm.corpus import DOC_KEY, Corpus, rank_to_doc_id
from blotterflow.llm.workspace import Workspace, broadcast, materialize_result, scratch

COVERING_RADIUS = 1
MAX_HAMMING_DISTANCE = 3

_SHINGLE_SEED = 42
_FILTER_BITS_PER_HOME = 256
_MOST_FILTER_BITS = 2**29
_REPLICAS_PER_STEP = 2**18

# Hamming code parity checks: check i covers the bit positions that have bit i set.
_PARITY_CHECK_MASKS = [
    sum(1 << pos for pos in range(64) if pos >> bit & 1) for bit in range(6)
]


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints are connected when at most ``max_distance`` bits differ. ``component_id`` is the
    smallest id in the connected component; it is null only if all of its ids are null. A text with
    no words has fingerprint 0 and is matched like any other. Duplicate rows are preserved.
    """
    groups = _assign_duplicate_groups(Corpus(docs), shingle_words, max_distance)
    return groups.select(
        "doc_id", "fingerprint", rank_to_doc_id("first.doc_rank").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each group's first document with all columns, once even if its row is duplicated."""
    corpus = Corpus(docs)
    groups = _assign_duplicate_groups(corpus, shingle_words, max_distance)
    first_keys = (
        groups.where(F.struct(*DOC_KEY) == F.col("first")).select(*DOC_KEY).distinct()
    )
    deduped_df = corpus.rows.dropDuplicates(list(DOC_KEY))
    return corpus.restore(deduped_df.join(first_keys, list(DOC_KEY), "left_semi"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 shingle hashes. The text is split on
    ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(
        xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SHINGLE_SEED)
    )
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def compute_syndromes(points: np.ndarray) -> np.ndarray:
    """Return the position of the bit to flip to make each point an anchor, or 0 for an anchor."""
    parities = (
        np.bitwise_count(points & np.uint64(mask)) & 1 for mask in _PARITY_CHECK_MASKS
    )
    return sum(parity << bit for bit, parity in enumerate(parities))


def find_covering_anchors(points: np.ndarray) -> np.ndarray:
    """Return the anchor that covers each point."""
    error_bit = compute_syndromes(points).astype(np.uint64)
    return points ^ ((error_bit > 0).astype(np.uint64) << error_bit)


@dataclass(frozen=True)
class AnchorMap:
    """Finds the anchors within ``reach`` bits of a point.

    ``occupied`` is a single-hash Bloom filter of the anchors that cover at least one fingerprint.
    Replicas for other anchors have no join match, so they can be dropped before the shuffle. A
    saturated filter lets more replicas through but does not affect the result.
    """

    reach: int
    occupied: np.ndarray

    def replicas(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield aligned arrays of anchors and the points replicated to them."""
        syndromes = compute_syndromes(points)
        for syndrome, flip_masks in enumerate(self._flips_by_syndrome):
            group = points[syndromes == syndrome]
            chunk_size = _REPLICAS_PER_STEP // len(flip_masks)
            for start in range(0, len(group), chunk_size):
                anchors = group[start : start + chunk_size, None] ^ flip_masks
                slots = _bloom_filter_slots(anchors, 8 * len(self.occupied))
                rows, columns = np.nonzero(
                    (self.occupied[slots >> 3] >> (slots & 7)) & 1
                )
                yield anchors[rows, columns], group[start + rows]

    @cached_property
    def _flips_by_syndrome(self) -> list[np.ndarray]:
        """XOR masks by syndrome. A mask maps a point to an anchor iff their syndromes match."""
        bits = [1 << pos for pos in range(64)]
        subsets = (
            subset for n in range(self.reach + 1) for subset in combinations(bits, n)
        )
        flip_masks = np.fromiter(map(sum, subsets), np.uint64)
        syndromes = compute_syndromes(flip_masks)
        return [flip_masks[syndromes == syndrome] for syndrome in range(64)]


def find_hamming_pairs(
    points: DataFrame, max_distance: int, workspace: Workspace
) -> DataFrame:
    """Return the distinct ``fingerprint`` pairs ``a`` < ``b`` within ``max_distance`` bits."""
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise BadSetting(
            f"the bit distance must lie between 0 and {MAX_HAMMING_DISTANCE}"
        )

    @F.arrow_udf("long")
    def anchor_udf(values: pa.Array) -> pa.Array:
        return pa.array(find_covering_anchors(_to_uint64(values)).view(np.int64))

    distinct_df = points.select(F.col("fingerprint").alias("a")).distinct()
    anchors_df, n_rows = workspace.counted_table(
        distinct_df.withColumn("anchor", anchor_udf("a"))
    )
    anchor_map = AnchorMap(
        COVERING_RADIUS + max_distance, _build_anchor_bloom_filter(anchors_df, n_rows)
    )
    anchor_map_bc = broadcast(points.sparkSession, anchor_map)

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchors, replicas in anchor_map_bc.value.replicas(
                _to_uint64(batch["a"])
            ):
                yield pa.record_batch(
                    {"anchor": anchors.view(np.int64), "b": replicas.view(np.int64)}
                )

    replicas_df = anchors_df.select("a").mapInArrow(replicate, "anchor long, b long")
    is_near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return (
        anchors_df.join(replicas_df, "anchor")
        .where(is_near & (F.col("a") < F.col("b")))
        .select("a", "b")
    )


def _assign_duplicate_groups(
    corpus: Corpus, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, key and fingerprint, plus its group's smallest key as ``first``."""
    signature = map_rows(
        partial(fingerprint, shingle_words=shingle_words), "long", corpus.text_bytes
    )
    fingerprints = materialize_result(
        corpus.rows.select(
            corpus.doc_id.alias("doc_id"), *DOC_KEY, signature.alias("fingerprint")
        )
    )
    with scratch(corpus.spark) as workspace:
        forest = materialize_result(
            union_find(
                find_hamming_pairs(fingerprints, max_distance, workspace), workspace
            )
        )
    members = with_root(fingerprints, forest, "fingerprint", "group")
    first_keys = members.groupBy("group").agg(F.min(F.struct(*DOC_KEY)).alias("first"))
    return members.join(materialize_result(first_keys), "group")


def _build_anchor_bloom_filter(anchors_df: DataFrame, n_rows: int) -> np.ndarray:
    """Build a Bloom filter of the covering anchors, capped at 64 MB regardless of corpus size."""
    n_bits = min(_FILTER_BITS_PER_HOME * max(n_rows, 1), _MOST_FILTER_BITS)

    @F.arrow_udf("long")
    def slot_udf(anchors: pa.Array) -> pa.Array:
        return pa.array(_bloom_filter_slots(_to_uint64(anchors), n_bits))

    position = slot_udf("anchor") + 1
    bitmaps_df = (
        anchors_df.select(position.alias("position"))
        .groupBy(F.bitmap_bucket_number("position"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("position")))
    )
    bloom_filter = np.zeros(n_bits // 8, np.uint8)
    for bucket_no, bitmap in bitmaps_df.collect():
        segment = bloom_filter[(bucket_no - 1) * len(bitmap) : bucket_no * len(bitmap)]
        segment[:] = np.frombuffer(bitmap, np.uint8, len(segment))
    return bloom_filter


def _bloom_filter_slots(anchors: np.ndarray, n_bits: int) -> np.ndarray:
    return ((mix64(anchors) >> np.uint64(32)).view(np.int64) * n_bits) >> 32


def _to_uint64(values: pa.Array) -> np.ndarray:
    return values.to_numpy().view(np.uint64)
