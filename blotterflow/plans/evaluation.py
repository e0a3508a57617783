"""Jobs that evaluate the saved models. K-means cluster numbers are treated as category codes."""

from itertools import batched, combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotterflow.frames import create_local_df, union_all
from blotterflow.functions.codes import decode
from blotterflow.operators import metrics
from blotterflow.operators.holdout import sample_approx
from blotterflow.operators.scorecards import count_correct
from blotterflow.operators.scoring import predict, rank_classes
from blotterflow.schema import CLASSIFIERS, LABELLED, MODELS, TABLE_KEY
from blotterflow.sinks.paths import resolve_output_folder
from blotterflow.sources.dataset import Dataset
from blotterflow.sources.saved_models import VERSIONS_PER_SCAN
from blotterflow.streaming.monitors import AccuracyMonitor, ConfusionMonitor

_REPORT_KEYS = ("batch_id", "model_name")
_SEGMENTS = ("district", "weekday", "hour", "month", "year")


def class_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report precision, recall, F1 and support for each category, per batch and saved model."""
    data = Dataset(spark, data_dir, model_dir)
    scored_df = predict(data.labelled(), data.snapshot().scorers())
    confusion_df = metrics.confusion_counts(scored_df, MODELS, "batch_id")
    return metrics.class_report(confusion_df, data.vocabularies, _REPORT_KEYS)


def class_report_averages(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Aggregate each batch's class report into micro, macro and support-weighted averages."""
    return metrics.report_averages(
        class_report(spark, data_dir, model_dir=model_dir), _REPORT_KEYS
    )


def accuracy_by_segment(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report classifier accuracy by district and time segment, with a majority-class baseline."""
    data = Dataset(spark, data_dir, model_dir)
    label_counts_df = (
        predict(data.labelled(), data.snapshot(*CLASSIFIERS).scorers())
        .unpivot(["label", *CLASSIFIERS], list(_SEGMENTS), "feature", "value")
        .groupBy("feature", F.col("value").cast("int").alias("value"), "label")
        .agg(
            F.count("*").alias("n"),
            *(F.count_if(metrics.is_correct(name)).alias(name) for name in CLASSIFIERS),
        )
    )
    segment = (
        F.when(
            F.col("feature") == "district", decode("value", data.vocabularies.district)
        )
        .when(F.col("feature") == "weekday", decode("value", data.vocabularies.weekday))
        .otherwise(F.col("value").cast("string"))
    )
    n_rows = F.sum("n")
    return label_counts_df.groupBy("feature", segment.alias("segment")).agg(
        n_rows.alias("n_rows"),
        *((F.sum(name) / n_rows).alias(name) for name in CLASSIFIERS),
        (F.max("n") / n_rows).alias("baseline"),
    )


def nb_calibration(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure naive Bayes calibration by comparing probability with accuracy in 10% bins.

    The posteriors are overconfident wherever ``mean_probability`` exceeds ``accuracy``.
    """
    data = Dataset(spark, data_dir, model_dir)
    top_class_df = rank_classes(
        data.labelled(), data.snapshot("nb").scorers()["nb"], n_places=1
    )
    bin_index = F.least(F.floor(10 * F.col("probability")), F.lit(9))
    return top_class_df.groupBy((10 * bin_index).cast("int").alias("from_percent")).agg(
        F.count("*").alias("n_rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(metrics.is_correct("class_code").cast("int")).alias("accuracy"),
    )


def snapshot_backtest(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank the classifiers of every committed version on the same labelled records.

    Each scan evaluates multiple versions. Ties are broken in favour of the newer version.
    """
    data = Dataset(spark, data_dir, model_dir)
    saved_models, labelled_df, results = (
        data.saved_models(*CLASSIFIERS),
        data.labelled(),
        [],
    )
    for snapshots in batched(
        saved_models.load_all(saved_models.versions()), VERSIONS_PER_SCAN
    ):
        scorers = {
            (snapshot.version, name): scorer
            for snapshot in snapshots
            for name, scorer in snapshot.scorers(CLASSIFIERS).items()
        }
        scores = count_correct(labelled_df, scorers)
        results += [
            (*key, scores.n_rows, scores.n_correct(key), scores.accuracy(key))
            for key in scorers
        ]

    def sort_key(result: tuple) -> tuple:
        version, name, _, n_correct, _ = result
        return -n_correct, -version, name

    return create_local_df(
        spark,
        (
            (*result, rank)
            for rank, result in enumerate(sorted(results, key=sort_key), 1)
        ),
        "version_id bigint, model_name string,"
        " n_rows bigint, n_correct bigint, accuracy double, place int",
    )


def sampled_accuracy(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    sample_size: int = 50_000,
) -> DataFrame:
    """Estimate classifier accuracy from a uniform sample, by default about one batch in size."""
    data = Dataset(spark, data_dir, model_dir)
    scorers = data.snapshot(*CLASSIFIERS).scorers()
    labelled_df = data.labelled()
    n_rows = labelled_df.count()
    scores = count_correct(
        sample_approx(labelled_df, TABLE_KEY, sample_size, n_rows), scorers
    )
    return create_local_df(
        spark,
        ((name, n_rows, scores.n_rows, scores.accuracy(name)) for name in CLASSIFIERS),
        "model_name string, n_rows bigint, n_sampled bigint, accuracy double",
    )


def model_agreement(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count how often the classifiers agree on unlabelled records, per batch."""
    data = Dataset(spark, data_dir, model_dir)
    pair_matches = {
        f"n_{a}_{b}": F.col(a) == F.col(b) for a, b in combinations(CLASSIFIERS, 2)
    }
    n_matches = sum(is_match.cast("int") for is_match in pair_matches.values())
    conditions = {
        **pair_matches,
        "n_all": n_matches == len(pair_matches),
        "n_none": n_matches == 0,
    }
    return (
        predict(data.unlabelled(), data.snapshot(*CLASSIFIERS).scorers())
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )


def prediction_class_mix(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare each classifier's predicted class distribution with the label distribution.

    This reveals models that predict only the most frequent classes, without needing labels for
    the scored records.
    """
    data = Dataset(spark, data_dir, model_dir)
    distributions = ["labelled", *CLASSIFIERS]
    scored_df = predict(data.unlabelled(), data.snapshot(*CLASSIFIERS).scorers())
    class_codes_df = union_all(
        [
            data.labelled().selectExpr("'labelled' AS mix", "label AS class_code"),
            scored_df.unpivot([], list(CLASSIFIERS), "mix", "class_code"),
        ]
    )
    shares_df = (
        class_codes_df.groupBy("mix", "class_code")
        .count()
        .withColumn(
            "share", F.col("count") / F.sum("count").over(Window.partitionBy("mix"))
        )
        .groupBy("class_code")
        .pivot("mix", distributions)
        .sum("share")
        .withColumnsRenamed({name: f"{name}_share" for name in distributions})
    )
    return metrics.fill_missing_classes(shares_df, data.vocabularies)


def stream_accuracy_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Monitor the saved models on the labelled stream, logging their accuracy once per batch."""
    data = Dataset(spark, data_dir, model_dir)
    monitor = AccuracyMonitor(resolve_output_folder(spark, output_dir), data.snapshot())
    monitor.run(data.line_source(LABELLED))
    return monitor.history.read()


def stream_confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Maintain a running confusion matrix for each classifier over the labelled stream."""
    data = Dataset(spark, data_dir, model_dir)
    monitor = ConfusionMonitor(
        resolve_output_folder(spark, output_dir), data.snapshot(*CLASSIFIERS)
    )
    monitor.run(monitor.source(data.stream("labelled_records")))
    return monitor.matrix()
