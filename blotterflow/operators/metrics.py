"""Accuracy, confusion counts and classification reports for scored rows with a ``label`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotterflow.functions.codes import constant
from blotterflow.functions.numbers import ratio_or_zero
from blotterflow.models.vocabularies import Vocabularies

METRIC_NAMES = ("precision", "recall", "f1")


def is_correct(prediction_col: str) -> Column:
    """Return whether the prediction in ``prediction_col`` equals the label."""
    return F.col(prediction_col) == F.col("label")


def compute_accuracies(
    scored_df: DataFrame, model_cols: Sequence[str], *keys: str
) -> DataFrame:
    """Compute ``n_rows`` and the accuracy of each column in ``model_cols`` per group."""
    accuracies = (
        F.avg(is_correct(model).cast("int")).alias(model) for model in model_cols
    )
    return scored_df.groupBy(*keys).agg(F.count("*").alias("n_rows"), *accuracies)


def confusion_counts(
    scored_df: DataFrame, model_cols: Sequence[str], *keys: str
) -> DataFrame:
    """Count rows as ``n_rows`` by ``keys``, ``model_name``, ``label`` and ``prediction``."""
    long_df = scored_df.unpivot(
        [*keys, "label"], list(model_cols), "model_name", "prediction"
    )
    return long_df.groupBy(*long_df.columns).agg(F.count("*").alias("n_rows"))


def fill_missing_classes(
    counts_df: DataFrame, vocabularies: Vocabularies, keys: Sequence[str] = ()
) -> DataFrame:
    """Add zero-count rows for the classes missing from each group, and a ``category`` column.

    A group has at most one row per ``class_code``, so it is aggregated into a small map, which is
    then looked up for every class in the vocabulary.
    """
    count_cols = counts_df.drop(*keys, "class_code").columns
    by_class = F.map_from_entries(
        F.collect_list(F.struct("class_code", F.struct(*count_cols)))
    )
    categories = constant(vocabularies.category, "array<string>")
    class_counts = F.try_element_at("by_class", "class_code")
    return (
        counts_df.where("class_code IS NOT NULL")
        .groupBy(*keys)
        .agg(by_class.alias("by_class"))
        .select("*", F.posexplode(categories).alias("class_code", "category"))
        .withColumns(
            {name: F.coalesce(class_counts[name], F.lit(0)) for name in count_cols}
        )
        .drop("by_class")
    )


def class_report(
    confusion_df: DataFrame, vocabularies: Vocabularies, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute support, precision, recall and F1 for every class from :func:`confusion_counts`."""
    class_code = F.col("class_code")
    n_rows = F.col("n_rows")
    conditions = {
        "support": F.col("label") == class_code,
        "n_predicted": F.col("prediction") == class_code,
        "n_correct": is_correct("prediction"),
    }
    classes_involved = F.array_distinct(F.array("label", "prediction"))
    totals_df = (
        confusion_df.withColumn("class_code", F.explode(classes_involved))
        .groupBy(*keys, "class_code")
        .agg(
            *(
                F.sum(F.when(cond, n_rows)).alias(name)
                for name, cond in conditions.items()
            )
        )
    )
    support, n_predicted, n_correct = map(F.col, conditions)
    metrics = {
        "precision": ratio_or_zero(n_correct, n_predicted),
        "recall": ratio_or_zero(n_correct, support),
        "f1": ratio_or_zero(2 * n_correct, n_predicted + support),
    }
    return (
        fill_missing_classes(totals_df, vocabularies, keys)
        .withColumns(metrics)
        .drop("n_correct")
    )


def report_averages(report_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the micro, macro and support-weighted averages of a :func:`class_report`."""

    def weighted_avg(metric: str) -> Column:
        return ratio_or_zero(F.sum(F.col(metric) * F.col("support")), F.sum("support"))

    # With one prediction per row, every micro average equals accuracy, i.e. the weighted recall.
    averages = {
        "micro": lambda _: weighted_avg("recall"),
        "macro": F.avg,
        "weighted": weighted_avg,
    }
    average_structs = (
        F.struct(
            F.lit(name).alias("average"), *(agg_fn(m).alias(m) for m in METRIC_NAMES)
        )
        for name, agg_fn in averages.items()
    )
    return (
        report_df.groupBy(*keys)
        .agg(
            F.array(*average_structs).alias("averages"),
            F.sum("support").alias("support"),
        )
        .select(*keys, F.inline("averages"), "support")
    )
