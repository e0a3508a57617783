"""Deterministic holdout splits and sampling, independent of how the input is partitioned."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotterflow.errors import BadSetting
from blotterflow.frames import join_summary
from blotterflow.functions.hashing import percent_bucket, seeded_hash

HOLDOUT_PERCENT = 20

_BINS_PER_LOG_UNIT = 32


def mark_keyed_holdout(
    df: DataFrame, key: str = "record_id", seed: int = 0, percent: int = HOLDOUT_PERCENT
) -> DataFrame:
    """Add ``bucket`` and ``is_holdout`` from a hash of each row's key, without a shuffle."""
    bucket = percent_bucket(key, seed)
    return df.withColumns({"bucket": bucket, "is_holdout": bucket < percent})


def split_by_key(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and holdout rows of the split shared by all experiments."""
    marked_df = mark_keyed_holdout(df).drop("bucket")
    train_df = marked_df.where("NOT is_holdout")
    holdout_df = marked_df.where("is_holdout")
    return train_df.drop("is_holdout"), holdout_df.drop("is_holdout")


def mark_exact_holdout(
    df: DataFrame, key: Sequence[str], seed: int = 0, percent: int = HOLDOUT_PERCENT
) -> DataFrame:
    """Add ``is_holdout``, true for exactly ``percent`` of each batch (rounded up), at random.

    Rows are ranked by a seeded hash, with ``key`` as the tiebreaker, and the lowest in each batch
    are held out. Finding the cutoffs takes two scans of ``df`` and avoids sorting whole batches.
    """
    if not 0 < percent < 100:
        raise BadSetting("the holdout must be between 1 and 99 percent")
    sort_key = F.struct(seeded_hash(key, seed, "holdout").alias("draw"), *key)
    cutoffs_df = _compute_holdout_cutoffs(
        df.select("batch_id", sort_key.alias("ticket")), percent
    )
    joined_df = join_summary(df, cutoffs_df, "batch_id")
    return joined_df.select(
        *df.columns, (sort_key <= F.col("last_ticket")).alias("is_holdout")
    )


def _compute_holdout_cutoffs(sort_keys_df: DataFrame, percent: int) -> DataFrame:
    """Return ``last_ticket``, the largest sort key in the lowest ``percent`` of each batch.

    Hashes are counted in histogram bins that narrow geometrically towards the expected cutoff.
    Each batch has fewer than 3,000 bins. For a batch of n rows, the bin containing the cutoff
    holds about sqrt(n) / 100 rows, and only those are shuffled and sorted.
    """
    offset = F.col("ticket.draw") - float(_hash_threshold(percent, 100))
    bin_index = F.signum(offset) * F.log1p(F.abs(offset)) * _BINS_PER_LOG_UNIT
    binned_df = sort_keys_df.withColumn("band", bin_index.cast("int"))

    batch_window = Window.partitionBy("batch_id")
    bin_count = F.col("count")
    n_holdout = F.ceil(F.sum(bin_count).over(batch_window) * percent / 100)
    n_remaining = (
        n_holdout - F.sum(bin_count).over(batch_window.orderBy("band")) + bin_count
    )
    cutoff_bins_df = (
        binned_df.groupBy("batch_id", "band")
        .count()
        .withColumn("still_wanted", n_remaining)
        .where("still_wanted BETWEEN 1 AND count")
        .selectExpr("batch_id", "band AS cut_band", "still_wanted")
    )
    return (
        join_summary(binned_df, cutoff_bins_df, "batch_id")
        .where("band = cut_band")
        .withColumn("place", F.row_number().over(batch_window.orderBy("ticket")))
        .where("place = still_wanted")
        .selectExpr("batch_id", "ticket AS last_ticket")
    )


def sample_approx(
    df: DataFrame, key: Sequence[str], sample_size: int, n_rows: int, seed: int = 0
) -> DataFrame:
    """Sample about ``sample_size`` rows uniformly, or return all if ``n_rows <= sample_size``."""
    if n_rows <= sample_size:
        return df
    return df.where(
        seeded_hash(key, seed, "sample") < _hash_threshold(sample_size, n_rows)
    )


def _hash_threshold(numerator: int, denominator: int) -> int:
    """Return the value below which ``numerator / denominator`` of signed 64-bit hashes fall."""
    return 2**64 * numerator // denominator - 2**63
