"""Exact and fuzzy line deduplication across a corpus, using MinHash LSH.

Each distinct line gets a MinHash signature over its character shingles. Lines that match on a band
of the signature share a bucket, and are linked if their exact Jaccard similarity meets the
threshold. Only the first occurrence in each connected component is kept.
"""

from dataclasses import dataclass
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotterflow.errors import BadSetting
from blotterflow.frames import with_columns_evaluated_once
from blotterflow.llm.blocks import map_blocks
from blotterflow.llm.components import union_find, with_root
from blotterflow.llm.corpus import DOC_KEY, Corpus
from blotterflow.llm.shingle_kernels import band_keys, similarities
from blotterflow.llm.workspace import (
    Workspace,
    materialize_result,
    use_large_agg_hash_map,
    scratch,
)

_BYTES_PER_CHARACTER = 4
_SIGN_BIT = -(2**63)
_SKETCH_WORDS = 16
_LINES_PER_BLOCK = 512
_MAX_BLOOM_FILTER_WORDS = 2**21

# Hashes and lines have high cardinality, so Parquet would build dictionaries only to discard them.
_scratch_without_dictionary = partial(scratch, **{"parquet.enable.dictionary": "false"})


@dataclass(frozen=True)
class LineDedupSettings:
    """MinHash LSH settings for line deduplication.

    Lines with Jaccard similarity J share a bucket with probability 1 - (1 - J**band_rows)**n_bands.
    With the defaults that is 0.995 at the threshold and 0.99998 at 0.9. Lines of about twenty
    characters have too few shingles to fill all rows, and reach about 0.93 at the threshold.

    If ``native`` is true, only built-in Spark functions are used, so executors do not need Python.
    Otherwise signatures and similarities are computed with NumPy, which uses less CPU.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    n_bands: int = 10
    band_rows: int = 4
    native: bool = True

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_chars, self.n_bands, self.band_rows) < 1
        ):
            raise BadSetting(
                "the threshold must lie in (0, 1] and all sizes must be positive"
            )


def remove_repeated_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add the columns ``n_lines`` and ``removed_lines``.

    Lines are split on ``\\n``, and ``removed_lines`` holds zero-based line numbers. The earliest
    occurrence in the first document is kept. Whitespace-only lines are always kept, and lines
    shorter than a shingle only match exactly. A text with no removed lines is unchanged, including
    null, and a text with every line removed becomes empty. Duplicate rows count as one document and
    keep the same lines.
    """
    corpus = Corpus(docs)
    all_lines = F.split(corpus.text, "\n")
    lines = (
        corpus.rows.select(
            *DOC_KEY, F.posexplode_outer(all_lines).alias("line_no", "line")
        )
        .where(has_word(F.col("line")))
        .withColumn("line_id", F.xxhash64("line"))
    )
    with _scratch_without_dictionary(corpus.spark) as workspace:
        removals = materialize_result(_find_duplicate_lines(lines, settings, workspace))

    removed_line_nos = F.coalesce("removed", F.array().cast("array<int>"))
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), removed_line_nos
    )
    deduped_text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    joined = corpus.rows.join(removals.hint("shuffle_hash"), list(DOC_KEY), "left")
    return corpus.restore(
        joined.withColumn("lines", all_lines),
        text=F.when(F.col("removed").isNull(), corpus.column("text")).otherwise(
            deduped_text
        ),
        n_lines=F.size("lines").cast("long"),
        removed_lines=removed_line_nos,
    )


def _find_duplicate_lines(
    lines: DataFrame, settings: LineDedupSettings, workspace: Workspace
) -> DataFrame:
    """Return one row per document with duplicate lines, listing their numbers in ``removed``."""
    with _scratch_without_dictionary(
        lines.sparkSession
    ) as temp_workspace, use_large_agg_hash_map(lines.sparkSession):
        signatures, n_exact_dups = temp_workspace.counted_table(
            _compute_lsh_buckets(lines, settings), F.col("is_copied")
        )
        members, n_members = _store_bucket_members(signatures, workspace)
        candidate_ids = members.select("line_id").union(
            signatures.where("is_copied").select("line_id")
        )
        flagged = _with_bloom_membership(
            lines, "line_id", candidate_ids, n_members + n_exact_dups
        )
        occurrences = workspace.table(
            flagged.where("may_be_member").drop("may_be_member")
        )
    position = F.struct(*DOC_KEY, "line_no")
    distinct_lines = occurrences.groupBy("line_id").agg(
        F.min(position).alias("first"),
        F.count("*").alias("n_copies"),
        F.first("line").alias("line"),
    )
    candidates = workspace.table(distinct_lines)
    forest = _find_connected_components(
        members, n_members, candidates.drop("first"), settings, workspace
    )
    line_roots = with_root(
        candidates.select("line_id", "first"), forest, "line_id", "root"
    )
    first_by_root = workspace.table(
        line_roots.groupBy("root").agg(F.min("first").alias("first"))
    )
    first_by_line = (
        line_roots.drop("first").join(first_by_root, "root").hint("shuffle_hash")
    )
    duplicates = occurrences.join(first_by_line, "line_id").where(
        position != F.col("first")
    )
    return duplicates.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set("line_no")).alias("removed")
    )


def _with_bloom_membership(
    df: DataFrame, key: str, members: DataFrame, n_members: int
) -> DataFrame:
    """Add ``may_be_member``, which is true for every row whose hash ``key`` is in ``members``.

    The flag comes from a size-bounded Bloom filter, so false positives are possible. It lets
    callers drop most non-members before an exact join.
    """
    word_no = F.pmod(
        F.shiftright(key, 6), min(n_members // 4 + 1, _MAX_BLOOM_FILTER_WORDS)
    )
    bit = F.expr(f"shiftleft(1L, int({key} & 63))")
    bloom_filter = members.groupBy(word_no.alias("word_no")).agg(
        F.bit_or(bit).alias("bits")
    )
    joined = df.withColumn("word_no", word_no).join(
        F.broadcast(bloom_filter), "word_no", "left"
    )
    is_set = F.coalesce("bits", F.lit(0)).bitwiseAND(bit) != 0
    return joined.select(*df.columns, is_set.alias("may_be_member"))


def _find_connected_components(
    members: DataFrame,
    n_members: int,
    texts: DataFrame,
    settings: LineDedupSettings,
    workspace: Workspace,
) -> DataFrame:
    """Build the union-find forest of similar lines that share a bucket.

    Each line is first compared with the leader (most frequent line) of each of its buckets, which
    merges a cluster of near duplicates in linear time. Pairs in a bucket that are still in
    different components are compared next, so the result matches an all-pairs comparison within
    each bucket.
    """
    most_frequent = F.max(F.struct("n_copies", "line_id"))["line_id"].alias("leader")
    leaders = workspace.table(
        members.join(texts, "line_id").groupBy("bucket").agg(most_frequent), n_members
    )
    members = members.join(leaders, "bucket")
    texts = texts.drop("n_copies")
    leader_pairs = (
        members.where("line_id != leader").select("line_id", "leader").toDF("a", "b")
    )
    forest = union_find(_filter_similar_pairs(leader_pairs, texts, settings), workspace)
    remaining_pairs = _find_cross_component_pairs(
        members, forest, texts, settings, workspace
    )
    return union_find(
        _filter_similar_pairs(remaining_pairs, texts, settings), workspace, forest
    )


def has_word(line: Column) -> Column:
    """Return whether the text contains any character other than ASCII whitespace."""
    return (F.ascii(line) > ord(" ")) | line.rlike(r"[^\x20\x09-\x0D]")


def _encode_utf32(line_col: str) -> Column:
    """Encode a line as UTF-32, which allows constant-time access to any character."""
    return F.encode(line_col, "UTF-32")


def _shingle_starts(utf32: Column, settings: LineDedupSettings) -> Column:
    last_start = F.greatest(
        F.length(utf32) - _BYTES_PER_CHARACTER * settings.shingle_chars + 1, F.lit(1)
    )
    return F.sequence(F.lit(1), last_start, F.lit(_BYTES_PER_CHARACTER))


def _shingle_hash(utf32: Column, start: Column, settings: LineDedupSettings) -> Column:
    return F.xxhash64(
        F.substring(utf32, start, _BYTES_PER_CHARACTER * settings.shingle_chars)
    )


def _shingle_hashes(line_col: str, settings: LineDedupSettings) -> Column:
    """Return the hashes of all shingles of a line, including duplicates."""

    def hash_shingles(utf32: Column) -> Column:
        starts = _shingle_starts(utf32, settings)
        return F.transform(starts, lambda start: _shingle_hash(utf32, start, settings))

    # Bind the value to a lambda argument, as Spark copies a binary column each time it is read.
    return F.transform(F.array(_encode_utf32(line_col)), hash_shingles)[0]


def _compute_lsh_buckets(lines: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return ``line_id``, ``is_copied`` and ``buckets`` (one per band) for each distinct line.

    ``is_copied`` flags lines that have exact duplicates. A shingle's hash assigns it to one band
    row, and each band permutes the hashes by XOR with its own mask. Masks that differ only in the
    sign bit give the same order for hashes of the same sign, so an even number of bands needs half
    as many minima per shingle. The input is already partitioned by line, so shingles are never
    shuffled.
    """
    distinct_lines = lines.groupBy("line_id").agg(
        (F.count("*") > 1).alias("is_copied"), F.first("line").alias("line")
    )
    key_cols = "line_id", "is_copied"
    if not settings.native:
        kernel_kwargs = {
            "shingle_chars": settings.shingle_chars,
            "band_rows": settings.band_rows,
        }
        compute_band_keys = partial(
            band_keys, n_bands=settings.n_bands, **kernel_kwargs
        )
        buckets = map_blocks(
            compute_band_keys, "array<long>", F.col("line").cast("binary")
        )
        return distinct_lines.select(*key_cols, buckets.alias("buckets"))
    bands = range(settings.n_bands)
    utf32 = F.col("wide")
    shingles = (
        distinct_lines.withColumn("wide", _encode_utf32("line"))
        .select("*", F.explode_outer(_shingle_starts(utf32, settings)).alias("start"))
        .select(*key_cols, _shingle_hash(utf32, F.col("start"), settings).alias("hash"))
    )
    masks = [divmod(2**64 * band // settings.n_bands, 2**63) for band in bands]
    n_rows, hashes = settings.band_rows, F.col("hash")
    band_row = (
        hashes.bitwiseAND(n_rows - 1)
        if n_rows.bit_count() == 1
        else F.pmod(hashes, n_rows)
    )
    # Every grouping key is hashed and compared for every shingle, so pack three into one long.
    packed_key = F.shiftleft(band_row, 1).bitwiseOR(F.col("is_copied").cast("long"))
    packed_key = packed_key.bitwiseOR(hashes.bitwiseAND(_SIGN_BIT)).alias("cell")
    min_hashes = shingles.groupBy("line_id", packed_key).agg(
        *(
            F.min(hashes.bitwiseXOR(low_bits)).alias(f"min_{low_bits}")
            for low_bits in {low_bits for _, low_bits in masks}
        )
    )

    def hash_band(band: int) -> Column:
        high_bit, low_bits = masks[band]
        min_expr = f"min(min_{low_bits} ^ {0 if high_bit else _SIGN_BIT}L)"
        row_minima = (
            F.expr(f"{min_expr} FILTER (WHERE cell << 1 >> 2 = {row_no})")
            for row_no in range(n_rows)
        )
        return F.xxhash64(F.lit(band), *row_minima)

    is_copied = F.expr("max(cell & 1) = 1").alias("is_copied")
    return min_hashes.groupBy("line_id").agg(
        is_copied, F.array(*map(hash_band, bands)).alias("buckets")
    )


def _store_bucket_members(
    signatures: DataFrame, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Store and count the ``bucket``, ``line_id`` rows of buckets with two or more distinct lines."""
    with _scratch_without_dictionary(signatures.sparkSession) as temp_workspace:
        entries = signatures.select(
            "line_id", F.explode_outer("buckets").alias("bucket")
        )
        bucket_sizes = entries.groupBy("bucket").count()
        shared_buckets, n_shared = temp_workspace.counted_table(
            bucket_sizes.where("count > 1").drop("count")
        )
        prefiltered = _with_bloom_membership(
            entries, "bucket", shared_buckets, n_shared
        ).where("may_be_member")
        return workspace.counted_table(
            prefiltered.join(shared_buckets, "bucket").drop("may_be_member")
        )


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return the line id pairs ``a``, ``b`` whose Jaccard similarity meets the threshold."""
    pairs = pairs.distinct()
    for side in "ab":
        pairs = pairs.join(texts.toDF(side, f"line_{side}"), side)
    if settings.native:
        shingle_cols = {
            f"set_{side}": _shingle_hashes(f"line_{side}", settings) for side in "ab"
        }
        pairs = with_columns_evaluated_once(pairs, **shingle_cols)
        # array_union preserves order, so a sentinel appended to set_a gives its distinct count.
        sentinel = F.lit(0).cast("long")
        union = F.array_union(F.concat("set_a", F.array(sentinel)), "set_b")
        pairs = with_columns_evaluated_once(pairs, either=union)
        n_a = F.array_position("either", sentinel) - 1
        n_union = F.size("either") - 1
        # Check an upper bound first, so most dissimilar pairs skip the exact intersection size.
        may_match = (n_a + F.size("set_b") - n_union) / n_union >= settings.threshold
        jaccard = F.when(
            may_match, (n_a + F.size(F.array_distinct("set_b")) - n_union) / n_union
        )
    else:
        compute_jaccard = partial(similarities, shingle_chars=settings.shingle_chars)
        jaccard = map_blocks(
            compute_jaccard,
            "double",
            *(F.col(f"line_{side}").cast("binary") for side in "ab"),
        )
    return pairs.where(jaccard >= settings.threshold).select("a", "b")


def _find_cross_component_pairs(
    members: DataFrame,
    forest: DataFrame,
    texts: DataFrame,
    settings: LineDedupSettings,
    workspace: Workspace,
) -> DataFrame:
    """Return candidate pairs that share a bucket but are still in different components.

    At least one line of each pair is outside the component of the bucket's leader. Large buckets
    are split into blocks, and those outside lines are replicated to every block. A pair that shares
    several buckets is emitted only for the lowest one.
    """
    member_roots = with_root(
        members.where("line_id != leader"), forest, "line_id", "root"
    )
    member_roots, n_members = workspace.counted_table(
        with_root(member_roots, forest, "leader", "leader_root").select(
            "bucket",
            "line_id",
            "root",
            (F.col("root") != F.col("leader_root")).alias("outside"),
        )
    )
    mixed_buckets = workspace.table(
        member_roots.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.bool_or("outside").alias("is_mixed"))
        .where("is_mixed AND size > 1")
        .select("bucket", F.ceil(F.col("size") / _LINES_PER_BLOCK).alias("n_blocks")),
        n_members,
    )
    mixed_members = member_roots.join(mixed_buckets, "bucket")
    buckets_by_line = mixed_members.groupBy("line_id").agg(
        F.collect_list("bucket").alias("buckets")
    )
    sketches = _compute_bitmap_sketches(
        texts.join(buckets_by_line, "line_id", "left_semi"), settings
    )
    sketches = workspace.table(sketches.join(buckets_by_line, "line_id"))
    member_sketches = mixed_members.join(sketches, "line_id")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    replicated = (
        member_sketches.where("outside").withColumn("block", all_blocks).alias("a")
    )
    blocks = member_sketches.withColumn("block", F.pmod("line_id", "n_blocks")).alias(
        "b"
    )

    hamming_distance = reduce(
        add,
        (
            F.expr(f"bit_count(a.parity_{i} ^ b.parity_{i})")
            for i in range(_SKETCH_WORDS)
        ),
    )
    size_a = F.col("a.n_shingles")
    size_b = F.col("b.n_shingles")
    max_distance = F.ceil(
        (size_a + size_b) * (1 - settings.threshold) / (1 + settings.threshold)
    )
    # Use a single predicate so Spark keeps the checks in order, from cheapest to most expensive.
    is_candidate = (
        F.expr("a.root != b.root AND (a.line_id < b.line_id OR NOT b.outside)")
        & (F.abs(size_a - size_b) <= max_distance)
        & (hamming_distance <= max_distance)
        & F.expr("bucket = array_min(array_intersect(a.buckets, b.buckets))")
    )
    return (
        replicated.join(blocks, ["bucket", "block"])
        .where(is_candidate)
        .select(F.col("a.line_id").alias("a"), F.col("b.line_id").alias("b"))
    )


def _compute_bitmap_sketches(
    texts: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Compute each line's distinct shingle count and a bitmap in which every shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the symmetric difference of their
    shingle sets (Sandes et al., 2020), so it prunes most dissimilar pairs with no false negatives.
    """
    distinct_hashes = F.array_distinct(_shingle_hashes("line", settings))
    shingles = texts.select("line_id", F.explode_outer(distinct_hashes).alias("hash"))
    word_no = F.pmod(F.shiftright("hash", 6), _SKETCH_WORDS).alias("word")
    bits = F.bit_xor(F.expr("shiftleft(1L, int(hash & 63))")).alias("bits")
    bitmap_words = shingles.groupBy("line_id", word_no).agg(
        F.count("*").alias("n"), bits
    )
    parities = (
        F.bit_xor(F.when(F.col("word") == i, F.col("bits")).otherwise(0)).alias(
            f"parity_{i}"
        )
        for i in range(_SKETCH_WORDS)
    )
    return bitmap_words.groupBy("line_id").agg(
        F.sum("n").alias("n_shingles"), *parities
    )
