"""Predefined jobs that run each operator with production settings on a directory of tables.

All jobs read ``documents.parquet``. Two also read ``benchmark.parquet`` or ``labels.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterflow.llm import token_files
from blotterflow.llm.class_model import fit_class_model, score_documents
from blotterflow.llm.corpus import assign_fold
from blotterflow.llm.decontamination import find_benchmark_overlap
from blotterflow.llm.fuzzy_lines import LineDedupSettings, remove_repeated_lines
from blotterflow.llm.kd_shards import assign_shards, fit_kd_tree
from blotterflow.llm.packing import pack_mixture
from blotterflow.llm.passages import remove_repeated_passages
from blotterflow.llm.quality import assess_quality
from blotterflow.llm.simhash import near_duplicate_groups
from blotterflow.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from blotterflow.llm.toxicity import fit_toxicity, score_toxicity
from blotterflow.sinks.paths import resolve_output_folder

N_SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_packing_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the byte-level BPE encoder for sequence packing. Id 0 is the end-of-document token."""
    return TextEncoder.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )


def arrow_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to Arrow token files, then read them back and checksum each document."""
    tokens_dir = str(resolve_output_folder(spark, output_dir) / "tokens")
    encoder = TextEncoder.from_file(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), tokens_dir, encoder
    )
    stored_docs = token_files.read_documents(spark, tokens_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the heuristic and perplexity filters."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passages each document duplicates from earlier ones, and the deduplicated text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    has_repeat = (F.col("n_removed") > 0).alias("has_repeat")
    return cleaned.select(
        "doc_id", has_repeat, "n_words", "n_removed", "passages", "text"
    )


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the documents by language, source and length into 24 shards of equal byte size."""
    docs = read_table(spark, data_dir, "documents")
    tree = fit_kd_tree(docs, SHARD_DIMENSIONS, N_SHARDS)
    checksummed = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return assign_shards(checksummed, tree).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class bigram model on six of seven folds and score all documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(F.col("doc_id"), 7) == 2
    scores = score_documents(docs, fit_class_model(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and list the matching items and spans."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "item_ids",
        "spans",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels of four of five folds and score all documents."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = assign_fold(F.col("doc_id"), 5) == 0
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "log_ratio"
    )


def fuzzy_line_dedup(
    spark: SparkSession, data_dir: str, native: bool = True
) -> DataFrame:
    """Return the duplicate lines removed from each document, and the deduplicated text."""
    docs = read_table(spark, data_dir, "documents")
    cleaned = remove_repeated_lines(docs, LineDedupSettings(native=native))
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return cleaned.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def mixture_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1024-token sequences that preserve the corpus's source mixture."""
    pieces = pack_mixture(
        read_table(spark, data_dir, "documents"), load_packing_encoder(tokenizer_dir)
    )
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with a CRC-32 checksum of their token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    passthrough_cols = ("doc_tokens", "sequence_id", "offset", "source", "ids")
    return pieces.select("doc_id", "start", "length", checksum, *passthrough_cols)
