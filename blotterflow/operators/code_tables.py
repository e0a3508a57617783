"""Operators for code tables of any size, with ``vocabulary``, ``term`` and ``code`` columns."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotterflow.frames import broadcast_if_small, join_summary
from blotterflow.operators.ordering import number_rows
from blotterflow.schema import CODED_FIELDS


def encode_terms(
    records: DataFrame, code_table: DataFrame, fields: Sequence[str] = CODED_FIELDS
) -> DataFrame:
    """Replace known terms with their codes as strings, and count unknown terms in ``n_unknown``.

    Unknown values pass through unchanged. Nulls are preserved and not counted.
    """
    codes_df = broadcast_if_small(code_table)
    encoded_df = records
    for field in fields:
        lookup_df = codes_df.where(F.col("vocabulary") == field).select(
            F.col("term").alias(field), F.col("code").cast("string").alias(f"_{field}")
        )
        encoded_df = encoded_df.join(lookup_df, field, "left")
    n_unknown = sum(
        (F.isnotnull(field) & F.isnull(f"_{field}")).cast("int") for field in fields
    )
    return (
        encoded_df.withColumn("n_unknown", n_unknown)
        .withColumns({field: F.coalesce(f"_{field}", field) for field in fields})
        .select(*records.columns, "n_unknown")
    )


def count_terms(records: DataFrame) -> DataFrame:
    """Return the row count and first and last batch id of each non-null categorical value."""
    fields = [field for field in CODED_FIELDS if field in records.columns]
    return (
        records.unpivot("batch_id", fields, "vocabulary", "term")
        .where("term IS NOT NULL")
        .groupBy("vocabulary", "term")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
    )


def find_missing_terms(counts: DataFrame, code_table: DataFrame) -> DataFrame:
    """Return the :func:`count_terms` rows with no code. Both sides are unique on the join key."""
    return counts.join(code_table, ["vocabulary", "term"], "left_anti")


@contextmanager
def fit_codes(records: DataFrame) -> Iterator[DataFrame]:
    """Assign zero-based codes to each field's values in code point order, regardless of batch."""
    with number_rows(count_terms(records), ["vocabulary"], ["term"]) as numbered_df:
        yield numbered_df.selectExpr(
            "vocabulary", "term", "int(row_index) AS code", "n_rows"
        )


@contextmanager
def new_codes(counts: DataFrame, code_table: DataFrame) -> Iterator[DataFrame]:
    """Assign the next free codes to new :func:`count_terms` terms, ordered by first batch and term."""
    first_batch = F.min("first_batch_id").alias("first_batch_id")
    terms_df = counts.groupBy("vocabulary", "term").agg(first_batch)
    next_code_df = code_table.groupBy("vocabulary").agg(
        (F.max("code") + 1).alias("next_free")
    )
    code = F.coalesce("next_free", F.lit(0)) + F.col("row_index")
    missing_df = find_missing_terms(terms_df, code_table)
    with number_rows(
        missing_df, ["vocabulary"], ["first_batch_id", "term"]
    ) as numbered_df:
        yield join_summary(numbered_df, next_code_df, "vocabulary").select(
            "vocabulary", "term", code.cast("int").alias("code"), "first_batch_id"
        )
