"""Remove passages that are exact or near duplicates of a passage in an earlier document.

Every word k-mer is a seed, with k small enough that each passage contains an unedited one. A shared
seed is first matched to its first occurrence, which is linear work however many documents share it.
The matches between two texts are chained, and each long chain is aligned word by word.

Chaining misses passages with few seeds, and those whose seeds first occur in texts that overlap too
little with them. Every shared seed not yet covered by a passage is therefore compared with all its
earlier occurrences, by an exhaustive search of the surrounding words. Only regions with too few
shared seeds to contain a passage are skipped.

Seeds and their context are many times larger than the texts. Every step that shuffles them
therefore runs in passes over partitions of its keys, and only one pass is on disk at a time.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotterflow.errors import BadSetting
from blotterflow.frames import union_all
from blotterflow.llm import chaining, passage_search
from blotterflow.llm.blocks import (
    to_binary_array,
    iter_block_slices,
    lengths_to_offsets,
    dictionary_encode_words,
    rolling_hashes,
    hash_words,
    map_blocks,
    map_rows,
    find_run_starts,
    mix64,
    iter_text_blocks,
)
from blotterflow.llm.chaining import Anchor
from blotterflow.llm.corpus import DOC_KEY, Corpus, rank_to_doc_id
from blotterflow.llm.passage_search import WORD_TYPE, MatchCriteria
from blotterflow.llm.sieve import Sieve
from blotterflow.llm.spans import merge_spans
from blotterflow.llm.workspace import (
    BucketedTable,
    Workspace,
    broadcast,
    bucketed_scratch,
    materialize_result,
    use_large_agg_hash_map,
    compute_num_passes,
    scratch,
    use_small_batches,
)
from blotterflow.operators.ordering import number_rows

MIN_WORDS_LOWER_BOUND = 18
STRETCH_WORDS = 64
STRETCHES_PER_BLOCK = 4096

_WORD_PATTERN = re.compile(rb"\S+")
_SEED_DDL = "text_no long, start int, seed long"
_RANGES_DDL = "start: int, end: int, source_start: int, source_end: int, n_edits: int"
_PASSAGES_DDL = f"array<struct<{_RANGES_DDL}, source_id: long>>"
_PASSAGE_ROW_DDL = f"text_hash: long, {_RANGES_DDL}, source_rank: long"
_STRETCH_DDL = "home long, text_no long, open boolean, first int, last int"
_TEXT_PAIR_KEY = ("text_no", "source_no")
_START_BITS = 30
_ROWS_PER_READ = 1024
_COUNTING_PASSES = 2
_MATCHING_PASSES = 3
_TEXT_PASSES = 2
_SEEDS_PER_RANGE, _LEAST_RANGES = 250_000, 256

_zstd_scratch = partial(scratch, compression="zstd")


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, similarity: float = 0.8
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``n_words``, ``n_removed`` and ``passages``.

    Words are split on ASCII whitespace and compared with A to Z lowercased. A passage has at least
    ``min_words`` words, and its word edit distance is at most ``1 - similarity`` of its length.
    Each is reported with its half-open word range and its range in the earlier document
    ``source_id``, which retains it. Repeats within one text are not removed. A text with nothing
    to remove is unchanged, including null, and duplicate rows count as one document.
    """
    if min_words < MIN_WORDS_LOWER_BOUND or not 0 < similarity <= 1:
        raise BadSetting(
            f"passages need {MIN_WORDS_LOWER_BOUND} words and a similarity to 1"
        )
    corpus = Corpus(docs)
    # With one bucket per shuffle partition, the texts can be written without a second shuffle.
    n_buckets = int(corpus.spark.conf.get("spark.sql.shuffle.partitions"))
    with (
        _zstd_scratch(corpus.spark) as workspace,
        bucketed_scratch(corpus.spark, "text_hash", n_buckets) as bucketed_table,
        use_large_agg_hash_map(corpus.spark),
        use_small_batches(corpus.spark, _ROWS_PER_READ),
    ):
        texts = _store_distinct_texts(corpus, bucketed_table, workspace)
        criteria = MatchCriteria(min_words, similarity)
        passages = _group_passages_by_text(
            _find_passages(
                texts.where(F.col("n_words") >= min_words), criteria, workspace
            )
        )
        by_text = materialize_result(
            texts.select(
                "text_hash", F.col("doc_rank").alias("first_rank"), "n_words"
            ).join(workspace.table(passages), "text_hash", "left")
        )

    n_words = F.col("n_words").cast("int")
    zero = F.lit(0)
    full_text_passage = F.array(
        F.struct(zero, n_words, zero, n_words, zero, rank_to_doc_id("first_rank"))
    )
    is_duplicate = (F.col("doc_rank") > F.col("first_rank")) & (n_words >= min_words)
    matched_passages = F.coalesce("passages", F.array().cast(_PASSAGES_DDL))
    rows = corpus.rows.join(by_text, "text_hash", "left").withColumn(
        "passages",
        F.when(is_duplicate, full_text_passage.cast(_PASSAGES_DDL)).otherwise(
            matched_passages
        ),
    )
    stripped = map_rows(
        _strip_passages,
        "n_removed long, text binary",
        corpus.text_bytes,
        F.col("passages"),
    )
    return corpus.restore(
        rows.withColumn("cut", stripped),
        text=F.coalesce(F.col("cut.text").cast("string"), corpus.column("text")),
        n_words=F.col("n_words"),
        n_removed=F.col("cut.n_removed"),
        passages=F.col("passages"),
    )


def _find_passages(
    texts: DataFrame, likeness: MatchCriteria, workspace: Workspace
) -> DataFrame:
    """Return a ``_PASSAGE_ROW_DDL`` row for each passage found by chaining or exhaustive search."""
    n_words = texts.agg(F.sum("n_words")).first()[0] or 0
    with _zstd_scratch(texts.sparkSession) as temp_workspace:
        matches = _store_seed_matches(
            texts, n_words, likeness.seed_words, temp_workspace
        )
        parts = _split_by_key(
            matches, "text_no", compute_num_passes(n_words, _TEXT_PASSES)
        )
        chains = union_all(
            _store_chains(part, likeness, temp_workspace) for part in parts
        )
        aligned = workspace.table(
            _align_chains(chains, texts, likeness, temp_workspace)
        )
        stretches = (
            temp_workspace.table(_stretches(part, texts, aligned, likeness))
            for part in parts
        )
        stretches = workspace.table(
            _filter_to_open_buckets(union_all(stretches), temp_workspace)
        )
    return aligned.unionByName(
        _search_open_stretches(stretches, texts, n_words, likeness, workspace)
    )


def _split_by_key(df: DataFrame, key: str, n_parts: int) -> list[DataFrame]:
    """Split the rows into ``n_parts`` DataFrames, keeping rows with the same ``key`` together."""
    return [
        df.where(F.pmod(key, F.lit(n_parts)) == part_index)
        for part_index in range(n_parts)
    ]


def _store_distinct_texts(
    corpus: Corpus, bucketed_table: BucketedTable, workspace: Workspace
) -> DataFrame:
    """Store each distinct text as 32-bit word hashes, with the key of its earliest document.

    ``text_no`` is a sequential surrogate key that replaces the document key in the large
    intermediate tables.
    """
    by_text = corpus.rows.groupBy("text_hash")
    first_rank = F.min("doc_rank").alias("doc_rank")
    distinct_texts = by_text.agg(F.first(corpus.text_bytes).alias("text"))
    words = map_blocks(_encode_word_hashes, "binary", F.col("text"))
    n_words = (F.length("words") / WORD_TYPE.itemsize).cast("long")
    with number_rows(workspace.table(by_text.agg(first_rank)), [], DOC_KEY) as keys:
        numbered = distinct_texts.join(
            keys.withColumnRenamed("row_index", "text_no"), "text_hash"
        )
        hashed = numbered.select(*DOC_KEY, "text_no", words.alias("words"))
        return bucketed_table.fill([hashed.withColumn("n_words", n_words)])


def _encode_word_hashes(texts: list[bytes]) -> pa.Array:
    words, word_indices, n_words = dictionary_encode_words(
        [text.lower() for text in texts]
    )
    hashes = hash_words(words.to_numpy(zero_copy_only=False)).astype(WORD_TYPE)
    return to_binary_array(hashes[word_indices], lengths_to_offsets(n_words))


def _thin_repeated_seeds(
    starts: np.ndarray, seeds: np.ndarray, window_size: int
) -> np.ndarray:
    """Return only the first and last start of each seed in every window of ``window_size`` words.

    Periodic text repeats the same seeds many times, and each occurrence would start its own chain.
    The exhaustive search still tries all seeds between the two that are kept.
    """
    order = np.argsort(seeds, kind="stable")
    starts, seeds = starts[order], seeds[order]
    continues_run = (seeds[1:] == seeds[:-1]) & (
        starts[1:] // window_size == starts[:-1] // window_size
    )
    keep_mask = np.ones(len(seeds), bool)
    keep_mask[1:-1] = ~(continues_run[1:] & continues_run[:-1])
    return starts[keep_mask]


def _iter_word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[block_slice]
        for batch in batches
        for block_slice in iter_block_slices(batch["words"])
    )


def _hash_kmers(words: bytes, seed_words: int) -> np.ndarray:
    return rolling_hashes(mix64(np.frombuffer(words, WORD_TYPE)), seed_words).view(
        np.int64
    )


def _build_repeated_seed_filter(
    texts: DataFrame, n_words: int, seed_words: int
) -> Sieve:
    """Build a Bloom filter of the seeds that occur more than once.

    Counting is the cheapest way to discard unique seeds. There is one seed per word, so seeds are
    shuffled as arrays, one per hash range.
    """
    n_passes = compute_num_passes(n_words, _COUNTING_PASSES)
    n_ranges = max(n_words // n_passes // _SEEDS_PER_RANGE, _LEAST_RANGES)

    def find_duplicates(seed_lists: pa.Table) -> pa.Table:
        seeds, counts = np.unique(
            pc.list_flatten(seed_lists["seeds"]).to_numpy(), return_counts=True
        )
        return pa.table({"seed": seeds[counts > 1]})

    def find_repeated_seeds(pass_index: int) -> DataFrame:
        def group_by_range(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches):
                kmers = _hash_kmers(b"".join(block), seed_words)
                seeds = np.sort(kmers[kmers % n_passes == pass_index])
                # Emit each seed at most twice per block, so frequent seeds do not skew their range.
                seeds = np.append(seeds[:2], seeds[2:][seeds[2:] != seeds[:-2]])
                range_ids = (seeds >> 32) * n_ranges >> 32
                offsets = np.append(find_run_starts(range_ids), len(seeds)).astype(
                    np.int32
                )
                seed_lists = pa.ListArray.from_arrays(offsets, seeds)
                yield pa.record_batch(
                    {"range": range_ids[offsets[:-1]], "seeds": seed_lists}
                )

        seed_lists = texts.select("words").mapInArrow(
            group_by_range, "range long, seeds array<long>"
        )
        return seed_lists.groupBy("range").applyInArrow(find_duplicates, "seed long")

    with scratch(texts.sparkSession) as temp_workspace:
        parts, row_counts = zip(
            *(
                temp_workspace.counted_table(find_repeated_seeds(i))
                for i in range(n_passes)
            )
        )
        return Sieve.of(union_all(parts), sum(row_counts))


def _extract_seeds(texts: DataFrame, seed_words: int, seed_filter: Sieve) -> DataFrame:
    """Return a row for each seed occurrence that passes the Bloom filter."""
    broadcast_filter = broadcast(texts.sparkSession, seed_filter)

    def select_seeds(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        kmers = _hash_kmers(b"".join(texts), seed_words)
        offsets = lengths_to_offsets(
            [len(words) // WORD_TYPE.itemsize for words in texts]
        )
        candidates = np.flatnonzero(broadcast_filter.value.passes(kmers))
        text_indices = offsets.searchsorted(candidates, "right") - 1
        is_within_text = candidates + seed_words <= offsets[text_indices + 1]
        positions = (text_indices << _START_BITS) + candidates - offsets[text_indices]
        positions = _thin_repeated_seeds(
            positions[is_within_text], kmers[candidates[is_within_text]], STRETCH_WORDS
        )
        text_indices, starts = np.divmod(np.sort(positions), 2**_START_BITS)
        return (
            text_indices,
            starts.astype(np.int32),
            kmers[offsets[text_indices] + starts],
        )

    def explode_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_word_blocks(batches):
            text_indices, starts, seeds = select_seeds(block["words"].to_pylist())
            text_nos = block["text_no"].take(text_indices)
            yield pa.record_batch({"text_no": text_nos, "start": starts, "seed": seeds})

    return texts.mapInArrow(explode_seeds, _SEED_DDL)


def _with_first_occurrence(seeds: DataFrame, workspace: Workspace) -> DataFrame:
    """Join materialized seeds to their first occurrence, dropping those found in only one text."""
    position = F.shiftleft("text_no", _START_BITS) + F.col("start")
    first_position = F.col("first")
    source_no = F.shiftright(first_position, _START_BITS)
    source_start = (first_position % 2**_START_BITS).cast("int")
    first_occurrences = workspace.table(
        seeds.groupBy("seed")
        .agg(F.min(position).alias("first"), F.max("text_no").alias("last_no"))
        .where(source_no != F.col("last_no"))
        .select(
            "seed", source_no.alias("source_no"), source_start.alias("source_start")
        )
    )
    return seeds.join(first_occurrences.hint("shuffle_hash"), "seed").drop("seed")


def _merge_into_anchors(matches: DataFrame, seed_words: int) -> DataFrame:
    """Merge nearby matches with an earlier text that lie on the same diagonal into anchors.

    ``anchor`` is an array of the ``Anchor`` fields. Multiple anchors are stored as one flat array.
    """
    diagonal = (F.col("source_start") - F.col("start")).alias("shift")
    min_start = F.min("start")
    max_start = F.max("start")
    anchor = F.array(
        min_start, min_start + F.col("shift"), max_start - min_start + seed_words
    )
    return (
        matches.where("text_no != source_no")
        .groupBy(*_TEXT_PAIR_KEY, diagonal, F.floor(F.col("start") / STRETCH_WORDS))
        .agg(anchor.alias("anchor"))
        .select(*_TEXT_PAIR_KEY, "anchor")
    )


def _store_seed_matches(
    texts: DataFrame, n_words: int, seed_words: int, workspace: Workspace
) -> DataFrame:
    """Store each occurrence of a seed shared between texts, with the seed's first occurrence."""
    seed_filter = _build_repeated_seed_filter(texts, n_words, seed_words)

    def store_matches(seeds: DataFrame) -> DataFrame:
        with _zstd_scratch(texts.sparkSession) as pass_workspace:
            return workspace.table(_with_first_occurrence(seeds, pass_workspace))

    with _zstd_scratch(texts.sparkSession) as temp_workspace:
        seeds = temp_workspace.table(_extract_seeds(texts, seed_words, seed_filter))
        return union_all(
            map(
                store_matches,
                _split_by_key(
                    seeds, "seed", compute_num_passes(n_words, _MATCHING_PASSES)
                ),
            )
        )


def _store_chains(
    matches: DataFrame, likeness: MatchCriteria, workspace: Workspace
) -> DataFrame:
    """Store each ``chain`` that spans at least half the minimum passage length.

    All other seeds are left to the exhaustive search.
    """
    min_span = likeness.min_words // 2
    anchor = F.col("anchor")
    span = F.max(anchor[0] + anchor[2]) - F.min(anchor[0])
    text_pairs = (
        _merge_into_anchors(matches, likeness.seed_words)
        .groupBy(*_TEXT_PAIR_KEY)
        .agg(F.flatten(F.collect_list("anchor")).alias("anchors"), span.alias("span"))
        .where(F.col("span") >= min_span)
    )

    @F.arrow_udf("array<array<int>>")
    def chain_anchors(anchors: pa.Array) -> pa.Array:
        chains = (
            _find_long_chains(pair_anchors, min_span)
            for pair_anchors in anchors.to_numpy(zero_copy_only=False)
        )
        return pa.array(chains, pa.list_(pa.list_(pa.int32())))

    return workspace.table(
        text_pairs.select(
            *_TEXT_PAIR_KEY, F.explode(chain_anchors("anchors")).alias("chain")
        )
    )


def _decode_anchors(fields: np.ndarray) -> list[Anchor]:
    return list(map(Anchor._make, fields.reshape(-1, len(Anchor._fields)).tolist()))


def _find_long_chains(anchors: np.ndarray, min_span: int) -> list[list[int]]:
    """Return the chains that span at least ``min_span`` words, each as a flat list of fields."""
    return [
        [field for anchor in chain for field in anchor]
        for chain in chaining.build_chains(_decode_anchors(anchors))
        if chain[-1].end - chain[0].start >= min_span
    ]


def _align_chains(
    chains: DataFrame, texts: DataFrame, likeness: MatchCriteria, workspace: Workspace
) -> DataFrame:
    """Align each chain and return a ``_PASSAGE_ROW_DDL`` row for every passage found along it."""

    def with_excerpt(
        df: DataFrame, key: str, field_index: int, output_col: str, extra_col: Column
    ) -> DataFrame:
        """Add the words around each chain, to avoid shuffling a frequently copied text in full."""
        last_anchor = F.slice("chain", -len(Anchor._fields), len(Anchor._fields))
        begin = F.greatest(
            F.col("chain")[field_index] - 2 * chaining.FLANK_WORDS, F.lit(0)
        )
        length = (
            last_anchor[field_index] + last_anchor[2] + 2 * chaining.FLANK_WORDS - begin
        )
        words = F.substring(
            "words", begin * WORD_TYPE.itemsize + 1, length * WORD_TYPE.itemsize
        )
        hash_lookup = texts.select("text_no", "text_hash").toDF(key, "owner")
        text_lookup = texts.select(
            F.col("text_hash").alias("owner"), "words", extra_col
        )
        joined = df.join(hash_lookup, key).join(text_lookup, "owner")
        return joined.withColumns(
            {output_col: words, f"{output_col}_begin": begin}
        ).drop("owner", "words")

    def align(
        target: bytes, source: bytes, target_begin: int, source_begin: int, chain: list
    ) -> list:
        anchors = _decode_anchors(
            np.reshape(chain, (-1, 3)) - (target_begin, source_begin, 0)
        )
        excerpts = (np.frombuffer(words, WORD_TYPE) for words in (target, source))
        offsets = (target_begin, target_begin, source_begin, source_begin, 0)
        passages = chaining.align_chain(
            anchors, *excerpts, likeness.min_words, likeness.similarity
        )
        return [tuple(map(sum, zip(passage, offsets))) for passage in passages]

    source_rank = F.col("doc_rank").alias("source_rank")
    excerpts = with_excerpt(chains, "source_no", 1, "source", source_rank)
    excerpts = with_excerpt(
        workspace.table(excerpts), "text_no", 0, "target", F.col("text_hash")
    )
    input_cols = map(
        F.col, ("target", "source", "target_begin", "source_begin", "chain")
    )
    passage_cols = F.inline(
        map_rows(align, f"array<struct<{_RANGES_DDL}>>", *input_cols)
    )
    return excerpts.select("text_hash", passage_cols, "source_rank")


def _stretches(
    matches: DataFrame,
    texts: DataFrame,
    aligned_passages: DataFrame,
    likeness: MatchCriteria,
) -> DataFrame:
    """Return the ``open`` (unresolved) stretches of shared seeds and their candidate sources.

    ``home`` is a bucket key derived from where a stretch's seeds first occur, so all occurrences of
    a seed share a bucket. A stretch is open unless one of ``aligned_passages`` covers it or no
    passage could overlap it.
    """
    bucket_key = F.shiftleft("source_no", _START_BITS) + F.floor(
        F.col("source_start") / STRETCH_WORDS
    )
    is_later = (F.col("text_no") != F.col("source_no")).alias("open")
    spans = aligned_passages.groupBy("text_hash").agg(
        F.collect_set(F.array("start", "end")).alias("covered")
    )
    covered_spans = F.coalesce("covered", F.array().cast("array<array<int>>"))
    start = F.col("first")
    end = F.col("last") + likeness.seed_words
    is_covered = F.exists(
        covered_spans, lambda span: (span[0] <= start) & (end <= span[1])
    )
    overlapping_spans = F.filter(
        covered_spans, lambda span: (span[0] < end) & (start < span[1])
    )
    cell = F.floor(F.col("start") / STRETCH_WORDS).alias("cell")
    text_coverage = texts.select("text_no", *DOC_KEY).join(spans, "text_hash", "left")

    def position_bitmask(col_name: str) -> Column:
        return F.bit_or(F.expr(f"shiftleft(1L, {col_name} % {STRETCH_WORDS})"))

    # If a seed occurs twice, occurrences in between may have been thinned out, so set every bit.
    seed_mask = F.when(
        F.count("*") > F.bit_count(position_bitmask("source_start")), -1
    ).otherwise(position_bitmask("start"))
    stretches = matches.groupBy(
        bucket_key.alias("home"), "text_no", is_later, cell
    ).agg(
        F.min("start").alias("first"),
        F.max("start").alias("last"),
        seed_mask.alias("places"),
    )
    return (
        _prune_by_shared_seeds(stretches.drop("cell"), likeness)
        .join(text_coverage, "text_no")
        .withColumns(
            {"open": F.col("open") & ~is_covered, "covered": overlapping_spans}
        )
        .drop("text_no")
    )


def _prune_by_shared_seeds(stretches: DataFrame, likeness: MatchCriteria) -> DataFrame:
    """Close or drop stretches with too few shared seeds nearby to be part of a passage.

    ``places`` is a bitmask of the positions in a stretch's cell where one of its seeds may start.
    """

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, "text_no"):
            offsets = (
                np.unique(table["text_no"].to_numpy(), return_inverse=True)[1] << 32
            )
            first_starts, last_starts = (
                offsets + table[name].to_numpy() for name in ("first", "last")
            )
            bits = np.unpackbits(
                table["places"].to_numpy().view(np.uint8), bitorder="little"
            )
            row_indices, seeds = np.divmod(np.flatnonzero(bits.view(bool)), 64)
            seeds += (first_starts - first_starts % STRETCH_WORDS)[row_indices]
            is_later = table["open"].to_numpy()
            later_seeds = np.sort(seeds[is_later[row_indices]])
            later_seeds = later_seeds[find_run_starts(later_seeds)]
            is_open = is_later & passage_search.is_candidate_target(
                later_seeds, first_starts, last_starts, likeness
            )
            keep_mask = is_open | passage_search.is_candidate_source(
                np.sort(seeds), first_starts, last_starts, likeness
            )
            table = table.select(["home", "text_no", "first", "last"])
            yield from table.add_column(2, "open", [is_open]).filter(
                keep_mask
            ).to_batches()

    by_text = stretches.repartition("text_no").sortWithinPartitions("text_no")
    return by_text.mapInArrow(prune, _STRETCH_DDL)


def _filter_to_open_buckets(stretches: DataFrame, workspace: Workspace) -> DataFrame:
    """Keep each ``home`` bucket's stretches up to its last open one, and add its ``n_blocks``."""
    bucket_stats = stretches.groupBy("home").agg(
        F.max(F.when(F.col("open"), F.col("doc_rank"))).alias("last_open"),
        F.ceil(F.count("*") / STRETCHES_PER_BLOCK).alias("n_blocks"),
    )
    bucket_stats = workspace.table(bucket_stats.where("last_open IS NOT NULL"))
    return stretches.join(bucket_stats.hint("shuffle_hash"), "home").where(
        "doc_rank <= last_open"
    )


def _search_open_stretches(
    stretches: DataFrame,
    texts: DataFrame,
    n_words: int,
    likeness: MatchCriteria,
    workspace: Workspace,
) -> DataFrame:
    """Return a ``_PASSAGE_ROW_DDL`` row per passage over open stretches, with its earliest source.

    A skewed bucket is hash-partitioned into blocks, and each pair of blocks forms a group. The
    number of passes is chosen so that none shuffles more than about twice the texts' ``n_words``.
    """
    begin = F.greatest(F.col("first") - likeness.reach, F.lit(0))
    length = F.col("last") + likeness.seed_words + likeness.reach - begin
    block = F.pmod("text_hash", "n_blocks")
    other_block = F.col("other")
    grouped = workspace.table(
        stretches.withColumns({"begin": begin, "length": length})
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn(
            "group",
            F.xxhash64(
                "home", F.least(block, other_block), F.greatest(block, other_block)
            ),
        )
        .withColumn("side", F.signum(block - other_block).cast("int"))
        .drop("home", "other", "n_blocks", "last_open")
    )
    n_shuffled_words = grouped.agg(F.sum("length")).first()[0] or 0
    parts = _split_by_key(
        grouped,
        "group",
        compute_num_passes(
            n_shuffled_words, n_shuffled_words // max(2 * n_words, 1) + 1
        ),
    )
    texts = texts.select("text_hash", "words")
    passages = union_all(
        workspace.table(_search_pass(part, texts, likeness)) for part in parts
    )
    source = F.struct("source_rank", "n_edits", "source_start", "source_end")
    return (
        passages.groupBy("text_hash", "start", "end")
        .agg(F.min(source).alias("source"))
        .select("text_hash", "start", "end", "source.*")
    )


def _search_pass(
    stretches: DataFrame, texts: DataFrame, likeness: MatchCriteria
) -> DataFrame:
    """Search complete groups of stretches and return a ``_PASSAGE_ROW_DDL`` row per passage."""
    byte_offset, byte_length = (
        F.col(name) * WORD_TYPE.itemsize for name in ("begin", "length")
    )
    grouped = (
        stretches.join(texts, "text_hash")
        .withColumn("words", F.substring("words", byte_offset + 1, byte_length))
        .drop("length")
        .repartition("group")
        .sortWithinPartitions("group", *DOC_KEY, "first")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(_iter_word_blocks(batches), "group"):
            if matches := list(passage_search.search_groups(table, likeness)):
                targets, sources, ranges = map(np.array, zip(*matches))
                ranks, hashes, offsets = (
                    table[name].to_numpy() for name in (*DOC_KEY, "begin")
                )
                ranges[:, :4] += offsets[
                    np.column_stack([targets, targets, sources, sources])
                ]
                fields = dict(zip(chaining.Passage._fields, ranges.T.astype(np.int32)))
                yield pa.record_batch(
                    {
                        "text_hash": hashes[targets],
                        **fields,
                        "source_rank": ranks[sources],
                    }
                )

    return grouped.mapInArrow(search_partition, _PASSAGE_ROW_DDL)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` into small tables without splitting any group."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = int(find_run_starts(batch[key].to_numpy())[-1])
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _group_passages_by_text(passage_rows: DataFrame) -> DataFrame:
    """Collect passage rows into a sorted, deduplicated ``passages`` array per ``text_hash``."""
    passage = F.struct(
        *chaining.Passage._fields, rank_to_doc_id("source_rank").alias("source_id")
    )
    return passage_rows.groupBy("text_hash").agg(
        F.sort_array(F.collect_set(passage)).alias("passages")
    )


def _strip_passages(text: bytes, passages: list[dict]) -> tuple[int, bytes | None]:
    """Remove the passages and the whitespace after them; return the words removed and the text.

    The first value is a count. The text is ``None`` if there are no passages.
    """
    if not passages:
        return 0, None
    spans = merge_spans((passage["start"], passage["end"]) for passage in passages)
    word_starts = [*(word.start() for word in _WORD_PATTERN.finditer(text)), len(text)]
    boundaries = [
        0,
        *(word_starts[word_index] for span in spans for word_index in span),
        len(text),
    ]
    remaining_segments = (
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return sum(end - start for start, end in spans), b"".join(remaining_segments)
