"""Add prediction columns. Model parameters are serialised with the tasks, so no join or shuffle runs.

A single Arrow UDF scores all models. As Catalyst expressions, the thousand terms per row would
generate methods too large for the JVM to compile and run many times slower.
"""

from collections.abc import Callable, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotterflow.functions.codes import decode
from blotterflow.kernels.scores import (
    Scorer,
    likeliest,
    predictions,
    predictions_by_key,
)
from blotterflow.models.snapshot import Snapshot
from blotterflow.models.vocabularies import Vocabularies
from blotterflow.schema import FEATURES, MODELS


def predict(
    df: DataFrame, scorers: Mapping[str, Scorer | None], with_scores: bool = False
) -> DataFrame:
    """Add a column of predicted codes per scorer, plus ``<name>_score`` if ``with_scores`` is set.

    Predictions are null where a scorer is None or a feature is missing.
    """
    field_template = "{0} int, {0}_score double" if with_scores else "{0} int"
    ddl = ", ".join(map(field_template.format, scorers))
    return _with_struct_fields(
        df, _apply_feature_udf(partial(predictions, scorers, with_scores), ddl)
    )


def predict_by_key(
    df: DataFrame, key: str, scorers: Mapping[str, Mapping[int, Scorer | None]]
) -> DataFrame:
    """Like :func:`predict`, but select each row's scorer by column: ``scorers[name][row[key]]``."""
    ddl = ", ".join(f"{name} int" for name in scorers)
    return _with_struct_fields(
        df, _apply_feature_udf(partial(predictions_by_key, scorers), ddl, key)
    )


def decode_categories(
    df: DataFrame, vocabularies: Vocabularies, *columns: str
) -> DataFrame:
    """Replace the category codes in ``columns`` with their category names."""
    return df.withColumns(
        {column: decode(column, vocabularies.category) for column in columns}
    )


def predict_categories(df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add the category predicted by each of the four models.

    The k-means cluster number is interpreted as a category code.
    """
    scored_df = predict(df, snapshot.scorers(MODELS))
    return decode_categories(scored_df, snapshot.vocabularies, *MODELS)


def rank_classes(df: DataFrame, scorer: Scorer | None, n_places: int) -> DataFrame:
    """Explode each row into its top classes, adding ``place``, ``class_code``, ``probability``."""
    ddl = "array<struct<class_code: int, probability: double>>"
    if scorer is None:
        ranking = F.lit(None).cast(ddl)
    else:
        ranking = _apply_feature_udf(partial(likeliest, scorer, n_places), ddl)
    ranked_df = df.select("*", F.posexplode(ranking).alias("_index", "_entry"))
    return ranked_df.select(
        *df.columns, (F.col("_index") + 1).alias("place"), "_entry.*"
    )


def _apply_feature_udf(func: Callable, ddl: str, *leading_cols: str) -> Column:
    @F.arrow_udf(ddl)
    def score(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return score(*leading_cols, *FEATURES)


def _with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    return df.withColumn("_scored", struct_col).select(*df.columns, "_scored.*")
