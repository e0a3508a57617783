"""Jobs that ingest raw text into typed tables and track rejected records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterflow.frames import repartition_if_needed, union_by_source
from blotterflow.operators.envelopes import (
    explode_envelopes,
    profile_fields,
    read_records,
)
from blotterflow.operators.features import featurize, filter_rejected
from blotterflow.schema import LABELLED, MODELS, STREAM_KEY, UNLABELLED, Layout
from blotterflow.sinks.paths import resolve_output_folder
from blotterflow.sinks.tables import ACCEPTED, AppendTable, VersionedTable, with_outcome
from blotterflow.sources.accuracy_logs import LOG_DDL, LOG_KEY, read_accuracy_lines
from blotterflow.sources.archive import read_archive
from blotterflow.sources.dataset import Dataset
from blotterflow.streaming.monitors import IntervalAudit
from blotterflow.streaming.runner import write_stream
from blotterflow.threads import run_in_parallel

_LAYOUTS = {layout.source: layout for layout in (LABELLED, UNLABELLED)}


def _line_stream(data: Dataset, layout: Layout) -> DataFrame:
    return data.line_source(layout).stream


def envelope_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode both streams' envelopes into one raw row per member, without applying a schema."""
    data = Dataset(spark, data_dir)

    def explode_source(layout: Layout) -> DataFrame:
        return explode_envelopes(
            repartition_if_needed(data.lines(layout).select("line_id", "payload"))
        )

    return union_by_source(
        {source: explode_source(layout) for source, layout in _LAYOUTS.items()}
    )


def _ingest_records(data: Dataset, layout: Layout, output_dir: str | None) -> DataFrame:
    columns = (*STREAM_KEY, "batch_id", *layout.fields)
    records_df = read_records(_line_stream(data, layout), layout).select(
        *columns,
        "reason",
        F.when(F.isnotnull("reason"), F.col("raw_text")).alias("raw_text"),
    )
    folder = resolve_output_folder(data.spark, output_dir)
    stored_df = write_stream(with_outcome(records_df), folder, "outcome", "batch_id")
    return stored_df.where(ACCEPTED).select(*columns)


def labelled_record_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the labelled stream into a batch-partitioned typed table and return accepted rows.

    Corrupt lines and malformed records are written to the ``outcome=rejected`` partition with
    their raw text. Timestamps and vocabulary terms are not validated at this stage.
    """
    return _ingest_records(Dataset(spark, data_dir), LABELLED, output_dir)


def unlabelled_record_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the unlabelled stream into a batch-partitioned typed table; return accepted rows."""
    return _ingest_records(Dataset(spark, data_dir), UNLABELLED, output_dir)


def stream_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid lines and records from both streams, with the rejection reason.

    Corrupt lines have a ``record_no`` of -1. The stored table also includes the raw text.
    """
    data = Dataset(spark, data_dir)

    def read_rejected(layout: Layout) -> DataFrame:
        lines_df = _line_stream(data, layout)
        pruned_layout = layout.without_free_text()
        validated_df = featurize(
            read_records(lines_df, pruned_layout, verbatim=True),
            data.vocabularies,
            pruned_layout,
        )
        return filter_rejected(validated_df).select(
            *STREAM_KEY, "batch_id", "reason", "raw_text"
        )

    rejected_df = union_by_source(
        {source: read_rejected(layout) for source, layout in _LAYOUTS.items()}
    )
    return write_stream(
        rejected_df, resolve_output_folder(spark, output_dir), "source"
    ).drop("raw_text")


def micro_batch_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count both streams' lines and records per 3-second interval and flag skipped intervals."""
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)

    def run_audit(layout: Layout) -> tuple[str, DataFrame]:
        audit = IntervalAudit(folder / layout.source, data.vocabularies, layout)
        audit.run(data.line_source(layout))
        return layout.source, audit.totals()

    tasks = (partial(run_audit, layout) for layout in _LAYOUTS.values())
    return union_by_source(dict(run_in_parallel(spark, *tasks)))


def wire_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types in the payloads and check them against the schemas."""
    data = Dataset(spark, data_dir)

    def profile_source(layout: Layout) -> DataFrame:
        return profile_fields(
            repartition_if_needed(data.lines(layout).select("payload")), layout
        )

    return union_by_source(
        {source: profile_source(layout) for source, layout in _LAYOUTS.items()}
    )


def csv_archive_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the labelled CSV archive, quarantining malformed lines with their raw text."""
    validated_df = read_archive(Dataset(spark, data_dir).read("archive_lines"))
    table = VersionedTable(resolve_output_folder(spark, output_dir) / "archive")
    stored_df = table.replace(with_outcome(validated_df), "outcome")
    return stored_df.selectExpr("line_id", f"{ACCEPTED} AS is_valid", *LABELLED.fields)


def accuracy_log_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append past runs' accuracy logs to a typed history table, skipping lines already loaded."""
    history = AppendTable(
        resolve_output_folder(spark, output_dir) / "accuracy_history", LOG_DDL
    )
    lines_df = read_accuracy_lines(Dataset(spark, data_dir).read("accuracy_lines"))
    history.append(
        lines_df.join(history.read(), list(LOG_KEY), "left_anti"), history.next_part()
    )
    return history.read()


def accuracy_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare batch sizes and models by the mean, best and final accuracy of past runs."""
    lines_df = (
        Dataset(spark, data_dir).read("accuracy_lines").where("batch_size IS NOT NULL")
    )
    run_stats_df = (
        read_accuracy_lines(lines_df)
        .where("is_valid")
        .unpivot([*LOG_KEY, "batch_size"], list(MODELS), "model_name", "accuracy")
        .groupBy("batch_size", "model_name", "run_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("accuracy").alias("total"),
            F.max("accuracy").alias("best"),
            F.max_by("accuracy", "line_no").alias("final"),
        )
    )
    return run_stats_df.groupBy("batch_size", "model_name").agg(
        F.count("*").alias("n_runs"),
        F.sum("n_lines").alias("n_lines"),
        (F.sum("total") / F.sum("n_lines")).alias("mean_accuracy"),
        F.max("best").alias("best_accuracy"),
        F.avg("final").alias("mean_final"),
    )
