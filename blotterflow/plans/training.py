"""Jobs that train all four models."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterflow.frames import create_local_df, union_all
from blotterflow.models.snapshot import as_classifiers
from blotterflow.operators.holdout import split_by_key, mark_exact_holdout
from blotterflow.operators.learners import Recipe, train_on_batches
from blotterflow.operators.ordering import equal_width_bucket
from blotterflow.operators.scorecards import count_correct
from blotterflow.operators.scoring import predict
from blotterflow.schema import LABELLED, MODELS, STREAM_KEY, TABLE_KEY, UNLABELLED
from blotterflow.sinks.model_store import ModelStore
from blotterflow.sinks.paths import resolve_output_folder
from blotterflow.sinks.tables import VersionedTable
from blotterflow.sources.archive import read_archive
from blotterflow.sources.dataset import Dataset
from blotterflow.streaming.intake import REJECT_COUNTS
from blotterflow.streaming.scorer import StreamScorer, make_latest_model_scorer
from blotterflow.streaming.trainer import StreamTrainer


def _run_trainer_on_backlog(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> StreamTrainer:
    data = Dataset(spark, data_dir)
    trainer = StreamTrainer(resolve_output_folder(spark, output_dir), data.vocabularies)
    trainer.run(data.line_source(LABELLED))
    return trainer


def stream_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate, log and save the four models on each batch of the labelled stream.

    Returns the accuracy history. ``python -m blotterflow train`` runs the same trainer on a live
    socket or folder.
    """
    return _run_trainer_on_backlog(spark, data_dir, output_dir).history.read()


def stream_train_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each model's classification report and averages on every trained batch's holdout set.

    These are the reports that ``stream_train`` writes. Given the ``output_dir`` of a previous run,
    training resumes and processes only the new batches.
    """
    return _run_trainer_on_backlog(spark, data_dir, output_dir).reports.read()


def stream_train_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the labelled stream and summarize each batch's rejects, preview and F1 scores.

    Batches with no valid records also get a row, which makes an incorrect vocabulary easy to spot.
    """
    trainer = _run_trainer_on_backlog(spark, data_dir, output_dir)
    averages_df = trainer.reports.read().where(
        "class_code IS NULL AND name = 'weighted'"
    )
    logs = [trainer.intake.counts, trainer.intake.previews, trainer.history]
    count_cols = (*REJECT_COUNTS, "n_train", "n_holdout")
    f1_by_model = {
        model: F.when(F.col("model_name") == model, F.col("f1")) for model in MODELS
    }
    return (
        union_all([averages_df, *(log.read() for log in logs)])
        .groupBy("batch_id")
        .agg(
            *(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in count_cols),
            F.count("n_unknown").cast("int").alias("n_shown"),
            F.count_if(F.col("n_unknown") > 0).cast("int").alias("n_shown_unknown"),
            *(
                F.max(f1_col).alias(f"{model}_f1")
                for model, f1_col in f1_by_model.items()
            ),
        )
    )


def table_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the four models from stored records, save them, and predict on the holdout set.

    The source is parsed once into ``records``; rejects go to its ``outcome=rejected`` partition.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    config = Recipe()
    valid_df = VersionedTable(folder / "records").replace_checked(
        data.checked(LABELLED), "batch_id"
    )
    split_df = mark_exact_holdout(valid_df, TABLE_KEY)
    batches = config.batches(split_df, TABLE_KEY, data.vocabularies.n_classes)
    models = train_on_batches(config.learners(), batches)
    ModelStore(folder / "models").publish_next(
        data.vocabularies, models, **asdict(config)
    )
    predictions_df = predict(split_df.where("is_holdout"), as_classifiers(models))
    return predictions_df.select("record_id", "batch_id", "label", *MODELS)


def snapshot_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train the four saved models further as a new version, and compare holdout accuracy."""
    data = Dataset(spark, data_dir, model_dir)
    config = Recipe()
    old_snapshot, (train_df, holdout_df) = data.snapshot(), split_by_key(
        data.labelled()
    )
    batches = config.batches(train_df, TABLE_KEY, data.vocabularies.n_classes)
    models = train_on_batches(config.learners(), batches, old_snapshot.models)
    snapshots = {
        "old": old_snapshot,
        "new": data.save_revision(old_snapshot, output_dir, **models),
    }
    scorers = {
        (version_label, name): scorer
        for version_label, snapshot in snapshots.items()
        for name, scorer in snapshot.scorers(MODELS).items()
    }
    metrics = count_correct(holdout_df, scorers)
    rows = (
        (
            name,
            metrics.n_rows,
            *(metrics.accuracy((version_label, name)) for version_label in snapshots),
        )
        for name in MODELS
    )
    ddl = (
        "model_name string, n_holdout bigint, old_accuracy double, new_accuracy double"
    )
    return create_local_df(spark, rows, ddl)


def archive_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 8,
) -> DataFrame:
    """Run the trainer directly on the labelled CSV archive, without a stream producer.

    Lines are split into ``n_batches`` equal-width id ranges. Returns the accuracy history. Training
    resumes from any models in ``output_dir``, so several archives can be processed in sequence.
    """
    data = Dataset(spark, data_dir)
    trainer = StreamTrainer(resolve_output_folder(spark, output_dir), data.vocabularies)
    trainer.require_own_numbering()
    lines_df = data.read("archive_lines")
    first_batch_id = trainer.first_trigger_no()
    batch_id = first_batch_id + equal_width_bucket(lines_df, "line_id", n_batches)
    records_df = read_archive(lines_df).withColumns(
        {"batch_id": batch_id, "record_no": F.lit(0)}
    )
    trainer.stage_records(records_df, trigger_no=first_batch_id)
    trainer.settle()
    return trainer.history.read()


def train_then_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the labelled stream, then score the unlabelled stream using only the saved models.

    The scorer and trainer share only the model store, which also holds the vocabularies, the
    feature order and the scaling parameters.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    trainer = StreamTrainer(
        folder / "trainer", data.vocabularies, model_folder=folder / "models"
    )
    trainer.run(data.line_source(LABELLED))

    scorer = StreamScorer(
        folder / "scorer", make_latest_model_scorer(ModelStore(folder / "models"))
    )
    scorer.run(data.line_source(UNLABELLED))
    return scorer.predictions().select(*STREAM_KEY, "id", *MODELS)
