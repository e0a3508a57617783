"""Compute running totals within arbitrarily large groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotterflow.llm.corpus import DOC_KEY

_ROWS_PER_BUCKET = 2**14
_MIN_BUCKET_BITS = 8


def with_offsets(
    docs: DataFrame, group_col: str, weight: Column, n_docs: int
) -> DataFrame:
    """Add ``offset``, the total weight of the preceding documents in the same group.

    Documents are ordered by a hash of their ``DOC_KEY``. The leading hash bits split each group
    into small buckets, so a single task only processes a group's bucket totals, never all its rows.
    ``n_docs`` sizes the buckets and does not affect the result. ``group_col`` must not contain nulls.
    """
    bucket_bits = max((n_docs // _ROWS_PER_BUCKET).bit_length(), _MIN_BUCKET_BITS)
    doc_hash = F.xxhash64(*DOC_KEY)
    bucketed = docs.withColumn("cell", F.shiftright(doc_hash, 64 - bucket_bits))

    def exclusive_prefix_sum(value: Column, window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(value).over(running_window) - value

    bucket_offset = exclusive_prefix_sum(
        F.col("total"), Window.partitionBy(group_col).orderBy("cell")
    )
    bucket_offsets_df = (
        bucketed.groupBy(group_col, "cell")
        .agg(F.sum(weight).alias("total"))
        .select(group_col, "cell", bucket_offset.alias("cell_offset"))
    )
    offset_in_bucket = exclusive_prefix_sum(
        weight, Window.partitionBy(group_col, "cell").orderBy(doc_hash, *DOC_KEY)
    )
    return (
        bucketed.join(bucket_offsets_df.hint("shuffle_hash"), [group_col, "cell"])
        .withColumn("offset", F.col("cell_offset") + offset_in_bucket)
        .drop("cell", "cell_offset")
    )
