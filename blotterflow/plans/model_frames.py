"""Helpers that convert models to small DataFrames, for jobs that return a model."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from blotterflow.frames import create_local_df
from blotterflow.models.bayes import GaussianBayes
from blotterflow.models.clusters import Clusters
from blotterflow.models.linear import LinearModel
from blotterflow.schema import FEATURES, FEATURES_DDL, WEIGHTS_DDL


def arrays_to_rows(*arrays: np.ndarray) -> Iterator[tuple]:
    """Zip arrays into row tuples, expanding each 2-D array into multiple columns."""
    for parts in zip(*arrays, strict=True):
        yield tuple(value for part in parts for value in np.ravel(part).tolist())


def bayes_to_df(spark: SparkSession, model: GaussianBayes) -> DataFrame:
    """Return one row per observed class and feature. Variances include the smoothing term."""
    moments = model.moments
    class_stats = zip(
        model.codes, moments.counts, moments.means, model.variances, strict=True
    )
    rows = (
        (code, feature, n_rows, n_rows / moments.n_rows, mean, variance)
        for code, n_rows, means, variances in class_stats
        for feature, mean, variance in zip(FEATURES, means, variances, strict=True)
        if n_rows
    )
    ddl = "class_code int, feature string, n_rows bigint"
    return create_local_df(
        spark, rows, f"{ddl}, prior double, mean double, variance double"
    )


def linear_to_df(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return one row per class with its weights and intercept."""
    rows = arrays_to_rows(model.codes, model.weights, model.intercepts)
    return create_local_df(spark, rows, f"class_code int, {WEIGHTS_DDL}")


def clusters_to_df(spark: SparkSession, model: Clusters | None) -> DataFrame:
    """Return one row per cluster with its centre and the number of training rows assigned to it."""
    rows = (
        []
        if model is None
        else arrays_to_rows(model.codes, model.counts, model.centres)
    )
    return create_local_df(
        spark, rows, f"cluster_no int, n_rows bigint, {FEATURES_DDL}"
    )
