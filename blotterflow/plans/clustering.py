"""Jobs that fit, apply and evaluate the k-means model. All use unscaled features."""

from collections.abc import Iterator
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterflow.frames import create_local_df, repartition_if_needed, join_summary
from blotterflow.models.clusters import ClusterStats, Clusters
from blotterflow.operators.batches import Batches
from blotterflow.operators.blocks import cache_blocks
from blotterflow.operators.clustering import (
    profile_clusters,
    run_lloyd_iterations,
    init_centres,
)
from blotterflow.operators.learners import ClusterLearner, train_on_batches
from blotterflow.operators.scoring import decode_categories, predict
from blotterflow.plans.model_frames import clusters_to_df, arrays_to_rows
from blotterflow.schema import FEATURES, FEATURES_DDL, LABELLED
from blotterflow.sinks.paths import resolve_output_folder
from blotterflow.sinks.tables import VersionedTable
from blotterflow.sources.dataset import Dataset
from blotterflow.streaming.trainer import StreamLearner

_LLOYD_ITERATIONS = 10
_CLUSTER_COUNTS = (10, 20, 39, 78)
_CONVERGENCE_TOLERANCE = 0.01
_FIT_DDL = f"cluster_no int, n_rows bigint, inertia double, {FEATURES_DDL}"


def _cache_feature_blocks(data: Dataset) -> AbstractContextManager[DataFrame]:
    features_df = data.labelled().selectExpr("record_id AS row_key", "label", *FEATURES)
    return cache_blocks(repartition_if_needed(features_df))


def _cluster_fit_rows(model: Clusters, stats: ClusterStats) -> Iterator[tuple]:
    return arrays_to_rows(model.codes, stats.counts, stats.inertia, model.centres)


def kmeans_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise well-separated centres from all labelled records, with k = the category count."""
    data = Dataset(spark, data_dir)
    k = data.vocabularies.n_classes
    with _cache_feature_blocks(data) as blocks:
        centres = init_centres(blocks, [k])[k]
    return clusters_to_df(spark, Clusters.starting_at(centres)).drop("n_rows")


def minibatch_kmeans_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Update the latest k-means model with the stored batches and save a new version."""
    data = Dataset(spark, data_dir, model_dir)
    snapshot = data.snapshot("mbk")
    batches = Batches(data.labelled(), data.vocabularies.n_classes, F.col("record_id"))
    model = train_on_batches({"mbk": ClusterLearner()}, batches, snapshot.models)["mbk"]
    data.save_revision(snapshot, output_dir, mbk=model)
    return clusters_to_df(spark, model)


def stream_minibatch_kmeans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train mini-batch k-means from scratch in a single pass over the labelled stream.

    Training starts at the first batch with at least as many distinct points as categories.
    """
    data = Dataset(spark, data_dir)
    learner = StreamLearner(
        resolve_output_folder(spark, output_dir), data.vocabularies, ["mbk"]
    )
    learner.run(data.line_source(LABELLED))
    return clusters_to_df(spark, learner.models()["mbk"])


def kmeans_refine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Refine the saved centres with ten Lloyd iterations and save a new version.

    Each iteration is a full pass over the data, which counteracts the effect of batch order.
    """
    data = Dataset(spark, data_dir, model_dir)
    snapshot = data.snapshot("mbk")
    n_classes = data.vocabularies.n_classes
    with _cache_feature_blocks(data) as blocks:
        [(model, stats)] = run_lloyd_iterations(
            blocks, [snapshot.models["mbk"]], _LLOYD_ITERATIONS, n_classes=n_classes
        )
    data.save_revision(snapshot, output_dir, mbk=model)
    return create_local_df(spark, _cluster_fit_rows(model, stats), _FIT_DDL)


def cluster_count_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for several values of k in shared passes, to help choose the cluster count.

    Values of k greater than the number of distinct points are skipped.
    """
    with _cache_feature_blocks(Dataset(spark, data_dir)) as blocks:
        seeds = init_centres(blocks, _CLUSTER_COUNTS)
        initial_models = [
            Clusters.starting_at(centres)
            for k, centres in seeds.items()
            if len(centres) == k
        ]
        fits = run_lloyd_iterations(
            blocks, initial_models, _LLOYD_ITERATIONS, _CONVERGENCE_TOLERANCE
        )
    results = (
        (len(model.codes), *row)
        for model, stats in fits
        for row in _cluster_fit_rows(model, stats)
    )
    return create_local_df(spark, results, f"k int, {_FIT_DDL}")


def kmeans_assign(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the nearest saved cluster and its distance for each valid unlabelled record."""
    data = Dataset(spark, data_dir, model_dir)
    assignments_df = predict(
        data.unlabelled(), data.snapshot("mbk").scorers(), with_scores=True
    )
    return assignments_df.selectExpr(
        "id", "batch_id", "mbk AS cluster_no", "sqrt(abs(mbk_score)) AS distance"
    )


def cluster_profile(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Profile each saved cluster on labelled records: size, cohesion, top category and purity."""
    data = Dataset(spark, data_dir, model_dir)
    profile_df = profile_clusters(data.labelled(), data.snapshot("mbk").models["mbk"])
    decoded_df = decode_categories(profile_df, data.vocabularies, "top_label")
    return decoded_df.withColumnRenamed("top_label", "top_category")


def cluster_majority_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify unlabelled records by the majority category of their cluster.

    Also saves the cluster-to-category mapping. Clusters with no labelled rows predict null.
    """
    data = Dataset(spark, data_dir, model_dir)
    model = data.snapshot("mbk").models["mbk"]
    majority_df = profile_clusters(data.labelled(), model).selectExpr(
        "cluster_no", "top_label AS category"
    )
    mapping_df = VersionedTable(
        resolve_output_folder(spark, output_dir) / "cluster_categories"
    ).replace(decode_categories(majority_df, data.vocabularies, "category"))
    assignments_df = predict(data.unlabelled(), {"cluster_no": model.scorer()})
    predictions_df = join_summary(assignments_df, mapping_df, "cluster_no")
    return predictions_df.select("id", "batch_id", "cluster_no", "category")
