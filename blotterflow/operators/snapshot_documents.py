"""Convert between model parameter tables and JSON snapshot documents in Spark.

The documents use the ``Snapshot.to_json`` format. Any number of versions can be converted at once.
"""

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotterflow.functions.codes import constant
from blotterflow.models.vocabularies import Vocabularies
from blotterflow.schema import CODED_FIELDS, FEATURES, MODELS
from blotterflow.sinks.paths import SharedPath

_LIST = "array<double>"
_MATRIX = "array<array<double>>"
_MOMENTS_DDL = f"struct<counts: {_LIST}, means: {_MATRIX}, variances: {_MATRIX}>"
_MODEL_DDL = (
    f"struct<codes: array<int>, moments: {_MOMENTS_DDL}, smoothing: {_LIST}, weights: {_MATRIX},"
    f" intercepts: {_LIST}, centres: {_MATRIX}, counts: {_LIST}>"
)


def build_snapshot_documents(
    read_table: Callable[[str], DataFrame], vocabularies: Vocabularies
) -> DataFrame:
    """Return ``version_id``, ``is_committed``, ``is_complete`` and ``document`` per version."""
    rows, codes = F.col("rows"), F.col("rows.code")
    moments = _typed_struct(
        "Moments",
        counts=rows["n_rows"],
        means=rows["means"],
        variances=rows["variances"],
    )
    bayes = _typed_struct(
        "GaussianBayes", codes=codes, moments=moments, smoothing=rows["smoothing"]
    )
    linear = _typed_struct(
        "LinearModel",
        codes=codes,
        weights=rows["weights"],
        intercepts=rows["intercept"],
    )
    clusters = _typed_struct(
        "Clusters", codes=codes, centres=rows["centre"], counts=rows["n_rows"]
    )
    sources = {
        "nb": (read_table("saved_bayes"), "class_code", bayes),
        "sgd": (
            read_table("saved_linear").where("model_name = 'sgd'"),
            "class_code",
            linear,
        ),
        "pac": (
            read_table("saved_linear").where("model_name = 'pac'"),
            "class_code",
            linear,
        ),
        "mbk": (read_table("saved_centres"), "cluster_no", clusters),
    }
    versions_df = read_table("model_versions")
    for name, (df, code_col, model) in sources.items():
        by_code = F.array_sort(
            F.collect_list(F.struct(F.col(code_col).alias("code"), *df.columns))
        )
        model_df = (
            df.groupBy("version_id").agg(by_code.alias("rows")).withColumn(name, model)
        )
        versions_df = versions_df.join(model_df.drop("rows"), "version_id", "left")
    vocabularies_ddl = ", ".join(f"{field} array<string>" for field in CODED_FIELDS)
    document = F.struct(
        F.col("version_id").alias("version"),
        F.lit(list(FEATURES)).alias("features"),
        constant(asdict(vocabularies), vocabularies_ddl).alias("vocabularies"),
        F.struct(*MODELS).alias("models"),
    )
    return versions_df.select(
        "version_id",
        "is_committed",
        F.expr(" AND ".join(f"{name} IS NOT NULL" for name in MODELS)).alias(
            "is_complete"
        ),
        F.to_json(document).alias("document"),
    )


def explode_parameters(path: SharedPath) -> DataFrame:
    """Read a snapshot file as one row per saved parameter. Scalars use the feature name "all"."""

    def param_struct(
        parameter: str, field_path: str, per_feature: bool = False
    ) -> Column:
        value = F.get(F.col(f"model.{field_path}"), "place")
        if per_feature:
            value_map = F.map_from_arrays("features", value)
        else:
            value_map = F.when(value.isNotNull(), F.create_map(F.lit("all"), value))
        return F.struct(F.lit(parameter).alias("parameter"), value_map.alias("amounts"))

    param_structs = F.array(
        param_struct("n_rows", "moments.counts"),
        param_struct("mean", "moments.means", per_feature=True),
        param_struct("variance", "moments.variances", per_feature=True),
        param_struct("smoothing", "smoothing"),
        param_struct("weight", "weights", per_feature=True),
        param_struct("intercept", "intercepts"),
        param_struct("n_rows", "counts"),
        param_struct("centre", "centres", per_feature=True),
    )
    ddl = f"version bigint, features array<string>, models map<string, {_MODEL_DDL}>"
    key_cols = (F.col("version").alias("version_id"), "model_name", "code", "parameter")
    return (
        path.spark.read.json(str(path), ddl, mode="FAILFAST")
        .select("*", F.explode("models").alias("model_name", "model"))
        .select("*", F.posexplode("model.codes").alias("place", "code"))
        .select("*", F.inline(param_structs))
        .select(*key_cols, F.explode("amounts").alias("feature", "amount"))
    )


def _typed_struct(kind: str, **fields: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"), *(col.alias(name) for name, col in fields.items())
    )
