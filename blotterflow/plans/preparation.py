"""Jobs that build and profile features, vocabularies and holdout splits from stored records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotterflow.frames import create_local_df, union_by_source
from blotterflow.functions.times import CALENDAR_PARTS
from blotterflow.operators import code_tables, statistics
from blotterflow.operators.features import standardize, with_date_parts
from blotterflow.operators.holdout import mark_exact_holdout, mark_keyed_holdout
from blotterflow.operators.metrics import fill_missing_classes
from blotterflow.operators.ordering import top_n_per_group
from blotterflow.operators.scoring import decode_categories
from blotterflow.schema import (
    CODED_FIELDS,
    COORDINATES,
    FEATURES,
    LABELLED,
    TABLE_KEY,
    UNLABELLED,
)
from blotterflow.sinks.paths import resolve_output_folder
from blotterflow.sinks.tables import VersionedTable
from blotterflow.sources.dataset import Dataset
from blotterflow.sources.lines import Source
from blotterflow.streaming.monitors import FeatureMonitor, VocabularyUpdater
from blotterflow.streaming.previews import NUM_PREVIEW_ROWS

_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode category, district and weekday with fixed codes; unknown values pass through."""
    data = Dataset(spark, data_dir)
    terms_df = data.read("labelled_records").select(
        "record_id", "category", "district", "weekday"
    )
    return code_tables.encode_terms(terms_df, data.read("vocabularies"))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's local time, hour, month and year, regardless of session time zone."""
    parsed_df = with_date_parts(Dataset(spark, data_dir).read("labelled_records"))
    return parsed_df.select("record_id", "occurred_ts", *CALENDAR_PARTS)


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 encoded records of each batch, valid or not, for manual inspection."""
    data = Dataset(spark, data_dir)
    preview_df = top_n_per_group(
        data.read("labelled_records"), NUM_PREVIEW_ROWS, "batch_id", TABLE_KEY
    )
    encoded_df = code_tables.encode_terms(
        with_date_parts(preview_df), data.read("vocabularies")
    )
    return encoded_df.select(
        "batch_id", "row_no", "record_id", *CODED_FIELDS, *COORDINATES, *CALENDAR_PARTS
    )


def labelled_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write training labels and features partitioned by batch, quarantining invalid rows."""
    validated_df = Dataset(spark, data_dir).checked(LABELLED)
    table = VersionedTable(
        resolve_output_folder(spark, output_dir) / "labelled_features"
    )
    return table.replace_checked(validated_df, "batch_id")


def unlabelled_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ids and features for scoring, partitioned by batch, quarantining invalid rows."""
    validated_df = Dataset(spark, data_dir).checked(UNLABELLED)
    table = VersionedTable(
        resolve_output_folder(spark, output_dir) / "unlabelled_features"
    )
    return table.replace_checked(validated_df, "batch_id")


def unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-vocabulary values with the number of rows and batches each one affects."""
    data = Dataset(spark, data_dir)
    tables = {
        source: data.read(f"{source}_records") for source in ("labelled", "unlabelled")
    }
    counts_df = union_by_source(
        {name: code_tables.count_terms(df) for name, df in tables.items()}
    )
    return code_tables.find_missing_terms(counts_df, data.read("vocabularies")).select(
        *counts_df.columns
    )


def fit_vocabularies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save vocabularies on all labelled records, so codes are consistent across batches."""
    with code_tables.fit_codes(
        Dataset(spark, data_dir).read("labelled_records")
    ) as codes_df:
        return VersionedTable(
            resolve_output_folder(spark, output_dir) / "vocabularies"
        ).replace(codes_df)


def stream_extend_vocabularies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign the next available codes to new terms in the stream; existing codes never change."""
    data = Dataset(spark, data_dir)
    updater = VocabularyUpdater(
        resolve_output_folder(spark, output_dir), data.read("vocabularies")
    )
    terms_df = data.stream("labelled_records").select("batch_id", *CODED_FIELDS)
    updater.run(Source(terms_df, is_stored=True))
    return updater.table.read()


def batch_encoding_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the code conflicts that alphabetical per-batch category encoding would cause.

    A rare category missing from a batch shifts the codes of all later categories, so a model would
    learn different categories under one label. This is why the vocabularies are fixed.
    """
    data = Dataset(spark, data_dir)
    counts_df = (
        data.labelled().groupBy("batch_id", F.col("label").alias("category")).count()
    )
    per_batch_code = (
        F.row_number().over(Window.partitionBy("batch_id").orderBy("category")) - 1
    )
    return (
        decode_categories(counts_df, data.vocabularies, "category")
        .withColumn("code", per_batch_code)
        .groupBy("category", "code")
        .agg(F.count("*").alias("n_batches"), F.sum("count").alias("n_rows"))
        .withColumn(
            "n_codes_of_category", F.count("*").over(Window.partitionBy("category"))
        )
        .withColumn(
            "n_categories_of_code", F.count("*").over(Window.partitionBy("code"))
        )
    )


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale features to zero mean and unit variance, and save the parameters for scoring."""
    data = Dataset(spark, data_dir)
    labelled_df = data.labelled().drop("batch_id")
    moments = statistics.compute_class_moments(
        labelled_df, data.vocabularies.n_classes
    ).pooled()
    scaling_rows = zip(
        FEATURES, moments.means[0], moments.variances[0] ** 0.5, strict=True
    )
    VersionedTable(resolve_output_folder(spark, output_dir) / "scaling").replace(
        create_local_df(
            spark, scaling_rows, "feature string, mean double, deviation double"
        ).coalesce(1)
    )
    return standardize(labelled_df, moments)


def stream_feature_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each feature's running mean, stddev and range per batch of the labelled stream."""
    data = Dataset(spark, data_dir)
    monitor = FeatureMonitor(
        resolve_output_folder(spark, output_dir), data.vocabularies
    )
    monitor.run(data.line_source(LABELLED))
    return monitor.statistics()


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate feature quantiles for both tables, for outlier-robust scaling."""
    data = Dataset(spark, data_dir)
    combined_df = union_by_source(
        {"labelled": data.labelled(), "unlabelled": data.unlabelled()}
    )
    return statistics.feature_quantiles(combined_df, "source", _QUANTILES)


def class_balance_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and cumulative count of every declared category per batch."""
    data = Dataset(spark, data_dir)
    counts_df = (
        data.labelled()
        .groupBy("batch_id", F.col("label").alias("class_code"))
        .agg(F.count("*").alias("n_rows"))
    )
    batch_total = F.sum("n_rows").over(Window.partitionBy("batch_id"))
    running_total = F.sum("n_rows").over(
        Window.partitionBy("class_code").orderBy("batch_id")
    )
    filled_df = fill_missing_classes(counts_df, data.vocabularies, ["batch_id"])
    return filled_df.withColumns(
        {"share": F.col("n_rows") / batch_total, "n_so_far": running_total}
    )


def holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomly hold out exactly 20% of each batch, and write the splits to separate partitions."""
    split_df = mark_exact_holdout(Dataset(spark, data_dir).labelled(), TABLE_KEY)
    table = VersionedTable(resolve_output_folder(spark, output_dir) / "split")
    return table.replace(split_df, "is_holdout").select(
        "record_id", "batch_id", "is_holdout"
    )


def holdout_split_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the holdout set shared by all experiments, determined solely by the record id."""
    split_df = mark_keyed_holdout(Dataset(spark, data_dir).labelled())
    return split_df.select("record_id", "batch_id", "bucket", "is_holdout")
