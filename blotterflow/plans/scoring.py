"""Jobs that score unlabelled records with the saved models."""

from pyspark.sql import DataFrame, SparkSession

from blotterflow.operators.scoring import (
    decode_categories,
    predict,
    predict_categories,
    rank_classes,
)
from blotterflow.operators.snapshot_documents import (
    explode_parameters,
    build_snapshot_documents,
)
from blotterflow.schema import FEATURES, MODELS, UNLABELLED
from blotterflow.sinks.model_store import ModelStore
from blotterflow.sinks.paths import resolve_output_folder
from blotterflow.sinks.tables import VersionedTable
from blotterflow.sources.dataset import Dataset
from blotterflow.sources.lines import Source
from blotterflow.streaming.scorer import (
    PredictionUpserter,
    StreamScorer,
    PointInTimeScorer,
    make_latest_model_scorer,
)

_TOP_K = 3


def gaussian_nb_predict(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each record's predicted category and joint log-likelihood under naive Bayes."""
    data = Dataset(spark, data_dir, model_dir)
    scored_df = predict(
        data.unlabelled(), data.snapshot("nb").scorers(), with_scores=True
    ).selectExpr(
        "id", "batch_id", "nb AS class_code", "nb AS category", "nb_score AS score"
    )
    return decode_categories(scored_df, data.vocabularies, "category")


def gaussian_nb_top_categories(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each record's top three naive Bayes categories with their posterior probabilities."""
    data = Dataset(spark, data_dir, model_dir)
    ranked_df = rank_classes(
        data.unlabelled(), data.snapshot("nb").scorers()["nb"], _TOP_K
    )
    encoded_df = ranked_df.selectExpr(
        "id", "batch_id", "place", "class_code AS category", "probability"
    )
    return decode_categories(encoded_df, data.vocabularies, "category")


def linear_predict(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each record's predicted class code and its score for both saved linear models."""
    data = Dataset(spark, data_dir, model_dir)
    scored_df = predict(
        data.unlabelled(), data.snapshot("sgd", "pac").scorers(), with_scores=True
    )
    return scored_df.selectExpr(
        "id", "batch_id", "sgd AS sgd_code", "sgd_score", "pac AS pac_code", "pac_score"
    )


def prediction_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write all four models' predictions for the stored unlabelled records; a rerun replaces them.

    Invalid records are written to the ``outcome=rejected`` partition with a rejection reason.
    """
    data = Dataset(spark, data_dir, model_dir)
    predictions_df = predict_categories(data.checked(UNLABELLED), data.snapshot()).drop(
        *FEATURES
    )
    table = VersionedTable(resolve_output_folder(spark, output_dir) / "predictions")
    return table.replace_checked(predictions_df)


def rescore_changes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the predictions that differ between the two latest committed snapshots.

    Both versions are scored on the same row, which avoids using the unreliable ids as a join key.
    """
    data = Dataset(spark, data_dir, model_dir)
    model_source = data.saved_models()
    snapshots = list(model_source.load_all(model_source.committed()[-2:]))
    scorers = {
        f"{version_label}_{name}": scorer
        for version_label, snapshot in (("old", snapshots[0]), ("new", snapshots[-1]))
        for name, scorer in snapshot.scorers(MODELS).items()
    }
    stack_args = ", ".join(f"'{name}', old_{name}, new_{name}" for name in MODELS)
    changes_df = (
        predict(data.unlabelled(), scorers)
        .selectExpr(
            "id",
            "batch_id",
            f"stack({len(MODELS)}, {stack_args}) AS (model_name, old_category, new_category)",
        )
        .where("old_category != new_category")
    )
    return decode_categories(
        changes_df, data.vocabularies, "old_category", "new_category"
    )


def stream_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the unlabelled stream with the latest saved models and write the predicted categories.

    ``python -m blotterflow score`` runs the same scorer on a live socket or folder.
    """
    data = Dataset(spark, data_dir, model_dir)
    scorer = StreamScorer(
        resolve_output_folder(spark, output_dir),
        make_latest_model_scorer(data.saved_models()),
    )
    scorer.run(data.line_source(UNLABELLED))
    return scorer.predictions().select("batch_id", "id", *MODELS)


def stream_score_newest_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each streamed batch with the latest model version committed as of its arrival."""
    data = Dataset(spark, data_dir)
    scorer = PointInTimeScorer(
        resolve_output_folder(spark, output_dir), data.model_tables()
    )
    scorer.run(data.line_source(UNLABELLED))
    return scorer.predictions().drop("batch_id")


def prediction_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Upsert predictions by id, keeping the latest when records are resent or corrected."""
    data = Dataset(spark, data_dir, model_dir)
    upserter = PredictionUpserter(
        resolve_output_folder(spark, output_dir), data.saved_models()
    )
    upserter.run(Source(data.stream("unlabelled_records").drop("address")))
    return upserter.predictions()


def model_snapshot_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the stored versions to a model store and return the latest snapshot's parameters.

    Uncommitted versions remain drafts, which are not visible to scorers.
    """
    data = Dataset(spark, data_dir)
    store = ModelStore(resolve_output_folder(spark, output_dir) / "models")
    store.publish_documents(build_snapshot_documents(data.read, data.vocabularies))
    return explode_parameters(store.file_of(store.committed()[-1]))
