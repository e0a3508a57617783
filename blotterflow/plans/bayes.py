"""Jobs that train Gaussian naive Bayes and track its accuracy."""

from pyspark.sql import DataFrame, SparkSession

from blotterflow.frames import create_local_df
from blotterflow.models.bayes import GaussianBayes
from blotterflow.models.moments import Moments
from blotterflow.operators.holdout import split_by_key, mark_keyed_holdout
from blotterflow.operators.learning_curve import compute_bayes_curve
from blotterflow.operators.metrics import class_report, confusion_counts
from blotterflow.operators.scoring import predict
from blotterflow.operators.statistics import BatchSummaries, compute_class_moments
from blotterflow.plans.model_frames import bayes_to_df
from blotterflow.schema import LABELLED
from blotterflow.sinks.model_store import ModelStore
from blotterflow.sinks.paths import resolve_output_folder
from blotterflow.sources.dataset import Dataset
from blotterflow.streaming.bayes import BayesUpdater, PrequentialBayes


def gaussian_nb_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit naive Bayes on all stored labelled records in one aggregation and save the model."""
    data = Dataset(spark, data_dir)
    model = GaussianBayes.fit(
        compute_class_moments(data.labelled(), data.vocabularies.n_classes)
    )
    store = ModelStore(resolve_output_folder(spark, output_dir) / "models", ["nb"])
    store.publish_next(data.vocabularies, {"nb": model})
    return bayes_to_df(spark, model)


def gaussian_nb_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Update the latest naive Bayes model with the stored labelled records and save a new version.

    The saved moments summarise the previous training data, so it does not need to be reread.
    """
    data = Dataset(spark, data_dir, model_dir)
    snapshot = data.snapshot("nb")
    new_moments = compute_class_moments(data.labelled(), data.vocabularies.n_classes)
    model = GaussianBayes.fit(snapshot.models["nb"].moments + new_moments)
    data.save_revision(snapshot, output_dir, nb=model)
    return bayes_to_df(spark, model)


def stream_gaussian_nb(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train naive Bayes incrementally on the labelled stream and return the final model."""
    data = Dataset(spark, data_dir)
    updater = BayesUpdater(resolve_output_folder(spark, output_dir), data.vocabularies)
    updater.run(data.line_source(LABELLED))
    return bayes_to_df(spark, updater.model())


def nb_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-category metrics for naive Bayes on the shared holdout set."""
    data = Dataset(spark, data_dir)
    train_df, holdout_df = split_by_key(data.labelled())
    model = GaussianBayes.fit(
        compute_class_moments(train_df, data.vocabularies.n_classes)
    )
    confusion_df = confusion_counts(predict(holdout_df, {"nb": model.scorer()}), ["nb"])
    return class_report(confusion_df, data.vocabularies)


def nb_holdout_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the naive Bayes learning curve: each batch's holdout accuracy after its update."""
    data = Dataset(spark, data_dir)
    labelled_df = mark_keyed_holdout(data.labelled())
    n_classes = data.vocabularies.n_classes
    curve = compute_bayes_curve(
        BatchSummaries(labelled_df, n_classes),
        labelled_df.where("is_holdout"),
        GaussianBayes.fit(Moments.empty(n_classes)),
        test_first=False,
    )
    points = ((p.batch_id, p.n_learned, p.n_tested, p.accuracy) for p in curve)
    return create_local_df(
        spark,
        points,
        "batch_id bigint, n_learned bigint, n_holdout bigint, accuracy double",
    )


def stream_nb_test_then_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure prequential naive Bayes accuracy by scoring each batch before training on it."""
    data = Dataset(spark, data_dir)
    learner = PrequentialBayes(
        resolve_output_folder(spark, output_dir), data.vocabularies
    )
    learner.run(data.line_source(LABELLED))
    return learner.history.read()
