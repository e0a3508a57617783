"""Jobs that train the one-vs-rest linear classifiers."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterflow.frames import create_local_df
from blotterflow.kernels.sweeps import HingeSGD, PassiveAggressive, UpdateRule
from blotterflow.models.linear import LinearModel
from blotterflow.operators.batches import Batches
from blotterflow.operators.learners import train_on_batches
from blotterflow.operators.mixing import LinearLearner
from blotterflow.operators.svm import fit_svm
from blotterflow.plans.model_frames import linear_to_df, arrays_to_rows
from blotterflow.schema import LABELLED, WEIGHTS_DDL
from blotterflow.sinks.model_store import ModelStore
from blotterflow.sinks.paths import resolve_output_folder
from blotterflow.sources.dataset import Dataset
from blotterflow.streaming.trainer import StreamLearner

_ROWS_PER_ID_SHARD = 1_000


def _train_by_record_id(
    data: Dataset, name: str, rule: UpdateRule, output_dir: str | None
) -> DataFrame:
    n_classes = data.vocabularies.n_classes
    batches = Batches(
        data.labelled(), n_classes, F.col("record_id"), _ROWS_PER_ID_SHARD
    )
    global_scaling = batches.summaries.total().as_scale()
    learner = LinearLearner(rule, averaged=False, fixed_scaling=global_scaling)
    models = train_on_batches(
        {name: learner}, batches, {name: LinearModel.zero(n_classes, global_scaling)}
    )
    store = ModelStore(resolve_output_folder(data.spark, output_dir) / "models", [name])
    store.publish_next(data.vocabularies, models, **asdict(rule))
    return linear_to_df(data.spark, models[name])


def sgd_hinge_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train hinge-loss SGD deterministically, batch by batch, so the weights are reproducible.

    Each batch is split into shards of about 1,000 rows by ``record_id`` modulo the shard count,
    and each shard is processed in ascending id order. The weights apply to features standardised
    over all rows.
    """
    return _train_by_record_id(Dataset(spark, data_dir), "sgd", HingeSGD(), output_dir)


def passive_aggressive_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a passive-aggressive model deterministically, batched as in ``sgd_hinge_update``."""
    return _train_by_record_id(
        Dataset(spark, data_dir), "pac", PassiveAggressive(), output_dir
    )


def _train_from_stream(data: Dataset, name: str, output_dir: str | None) -> DataFrame:
    learner = StreamLearner(
        resolve_output_folder(data.spark, output_dir), data.vocabularies, [name]
    )
    learner.run(data.line_source(LABELLED))
    model = learner.models()[name] or LinearModel.zero(data.vocabularies.n_classes)
    return linear_to_df(data.spark, model.unscaled())


def stream_sgd_hinge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a linear SVM in a single pass over the labelled stream.

    The returned weights apply to unscaled features.
    """
    return _train_from_stream(Dataset(spark, data_dir), "sgd", output_dir)


def stream_passive_aggressive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a passive-aggressive model in a single pass over the labelled stream.

    The returned weights apply to unscaled features.
    """
    return _train_from_stream(Dataset(spark, data_dir), "pac", output_dir)


def linear_svm_converge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the linear SVM on stored records until convergence, which takes multiple passes.

    The weights apply to standardised features, and ``objective`` is each class's regularised loss.
    """
    data = Dataset(spark, data_dir)
    model, objectives, lower_bounds = fit_svm(
        data.labelled(), data.vocabularies.n_classes
    )
    store = ModelStore(resolve_output_folder(spark, output_dir) / "models", ["sgd"])
    store.publish_next(
        data.vocabularies,
        {"sgd": model},
        objective=objectives.sum(),
        floor=lower_bounds.sum(),
    )
    rows = arrays_to_rows(model.codes, model.weights, model.intercepts, objectives)
    return create_local_df(
        spark, rows, f"class_code int, {WEIGHTS_DDL}, objective double"
    )
