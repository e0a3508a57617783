"""Turn raw documents into packed training sequences, using five stages from ``blotterflow.llm``.

Every stage but the last preserves its input columns and is materialized before the next reads it.
See the operators' docstrings for how each handles nulls, empty texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterflow.llm.corpus import Corpus
from blotterflow.llm.decontamination import drop_contaminated
from blotterflow.llm.fuzzy_lines import has_word, remove_repeated_lines
from blotterflow.llm.jobs import load_packing_encoder, read_table, with_checksums
from blotterflow.llm.packing import pack_mixture
from blotterflow.llm.quality import drop_low_quality
from blotterflow.llm.simhash import drop_near_duplicates
from blotterflow.llm.workspace import materialize_result, scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or outside its perplexity band."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update ``n_chars``, and drop documents that lose all their words."""
    corpus = Corpus(docs)
    deduped = remove_repeated_lines(corpus.named)
    is_unchanged = F.size("removed_lines") == 0
    updated_cols = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_cols["n_chars"] = F.when(
            is_unchanged, corpus.column("n_chars")
        ).otherwise(length)
    return corpus.restore(
        deduped.where(is_unchanged | has_word(F.col("text"))), **updated_cols
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the lowest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a whole shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and pack them into 1024-token windows, mixing sources evenly."""
    return with_checksums(pack_mixture(docs, load_packing_encoder()))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch(spark) as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return materialize_result(STAGES[-1][1](spark, docs, sf_dir))
