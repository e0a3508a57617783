"""Feature statistics. All use map-side aggregation, so large groups do not cause shuffle skew."""

from collections.abc import Iterable, Iterator, Mapping
from functools import cache
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from blotterflow.frames import OrderedRows, collect_small
from blotterflow.models.moments import Moments
from blotterflow.schema import FEATURES

# The relative rank error of the quantile sketch is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 4_000


def summarize_features(df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_rows`` and the ``means``, ``variances``, ``minima``, ``maxima`` arrays per group.

    A feature that is constant in a group has exactly that mean and a variance of exactly 0.
    """
    return df.groupBy(*keys).agg(*_summary_columns())


@cache
def _summary_columns() -> tuple[Column, ...]:
    minima = [F.min(name) for name in FEATURES]
    maxima = [F.max(name) for name in FEATURES]
    means, variances = [], []
    for feature, min_value, max_value in zip(FEATURES, minima, maxima, strict=True):
        is_constant = min_value == max_value
        means.append(F.coalesce(F.when(is_constant, min_value), F.avg(feature)))
        variances.append(F.coalesce(F.when(is_constant, 0.0), F.var_pop(feature)))
    stats = {"means": means, "variances": variances, "minima": minima, "maxima": maxima}
    columns = (F.array(exprs).alias(name) for name, exprs in stats.items())
    return F.count("*").alias("n_rows"), *columns


def _as_moments(summaries: Iterable[Row], n_classes: int) -> Moments:
    moments = Moments.empty(n_classes)
    for summary in summaries:
        moments.counts[summary.label] = summary.n_rows
        moments.means[summary.label] = summary.means
        moments.variances[summary.label] = summary.variances
    return moments


def compute_class_moments(df: DataFrame, n_classes: int) -> Moments:
    """Compute the per-class moments of labelled rows, including classes with no rows."""
    summaries = collect_small(summarize_features(df, "label"), "the list of classes")
    return _as_moments(summaries, n_classes)


class BatchSummary(NamedTuple):
    batch_id: int
    moments: Moments
    n_holdout: int


class BatchSummaries:
    """Class moments of each batch's training rows, in ``batch_id`` order, from one aggregation.

    Rows marked ``is_holdout`` are counted but excluded from the moments.
    """

    def __init__(self, df: DataFrame, n_classes: int):
        if "is_holdout" in df.columns:
            df = df.withColumn("label", F.when(~F.col("is_holdout"), F.col("label")))
        summary_df = summarize_features(df, "batch_id", "label").drop(
            "minima", "maxima"
        )
        self._summaries = OrderedRows(summary_df, "batch_id")
        self._n_classes = n_classes

    def __iter__(self) -> Iterator[BatchSummary]:
        for batch_id, group in groupby(
            self._summaries, lambda summary: summary.batch_id
        ):
            by_label = {summary.label: summary for summary in group}
            n_holdout = by_label.pop(None).n_rows if None in by_label else 0
            yield BatchSummary(
                batch_id, _as_moments(by_label.values(), self._n_classes), n_holdout
            )

    def total(self) -> Moments:
        return sum(
            (summary.moments for summary in self), Moments.empty(self._n_classes)
        )


def feature_quantiles(
    df: DataFrame, key: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the exact count, min and max, and approximate quantiles, per ``key`` and feature."""
    feature_stats = (
        F.struct(
            F.lit(feature).alias("feature"),
            F.min(feature).alias("minimum"),
            F.percentile_approx(
                feature, list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("at"),
            F.max(feature).alias("maximum"),
        )
        for feature in FEATURES
    )
    quantile_cols = (F.get("at", i).alias(name) for i, name in enumerate(quantiles))
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("n_rows"), F.array(*feature_stats).alias("sketches"))
        .select(key, "n_rows", F.inline("sketches"))
        .select(key, "feature", "n_rows", "minimum", *quantile_cols, "maximum")
    )
