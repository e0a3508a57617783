"""Jobs that compare models and hyperparameters on a shared holdout set."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterflow.frames import create_local_df
from blotterflow.kernels.sweeps import HingeSGD, PassiveAggressive
from blotterflow.models.bayes import GaussianBayes
from blotterflow.models.linear import LinearModel
from blotterflow.models.moments import Moments
from blotterflow.models.snapshot import as_classifiers
from blotterflow.models.vocabularies import Vocabularies
from blotterflow.operators.batches import Batches
from blotterflow.operators.features import standardize, featurize_valid_records
from blotterflow.operators.holdout import split_by_key, mark_keyed_holdout
from blotterflow.operators.learners import Recipe, train_on_batch, train_on_batches
from blotterflow.operators.metrics import compute_accuracies
from blotterflow.operators.mixing import LinearLearner
from blotterflow.operators.scorecards import compute_confusion_matrices, count_correct
from blotterflow.operators.scoring import predict
from blotterflow.operators.statistics import compute_class_moments
from blotterflow.schema import (
    CLASSIFIERS,
    CLASSIFIERS_DDL,
    FEATURES,
    LABELLED,
    MODELS,
    TABLE_KEY,
)
from blotterflow.sinks.model_store import ModelStore
from blotterflow.sinks.paths import resolve_output_folder
from blotterflow.sources.dataset import Dataset
from blotterflow.threads import run_in_parallel

_TRAINING_CONFIG = Recipe()
_UPDATE_RULES = {"sgd": HingeSGD, "pac": PassiveAggressive}
_LINEAR_EXPONENTS = {"sgd": (-5, -4, -3), "pac": (-2, -1, 0)}
_SMOOTHING_EXPONENTS = (-9, -6, -4, -2)


class _ExperimentData:
    """A dataset's valid labelled records, split into the shared training and holdout sets."""

    def __init__(self, data: Dataset, vocabularies: Vocabularies | None = None):
        self.vocabularies = vocabularies or data.vocabularies
        valid_df = featurize_valid_records(
            data.read("labelled_records"), self.vocabularies, LABELLED
        )
        self.training, self.holdout = split_by_key(valid_df)

    def moments(self) -> Moments:
        return compute_class_moments(self.training, self.vocabularies.n_classes)

    def batches(self) -> Batches:
        return _TRAINING_CONFIG.batches(
            self.training, TABLE_KEY, self.vocabularies.n_classes
        )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the four models on the same rows and rank them against a majority-class baseline."""
    experiment = _ExperimentData(Dataset(spark, data_dir))
    batches = experiment.batches()
    models = train_on_batches(_TRAINING_CONFIG.learners(), batches)
    class_counts = batches.summaries.total().counts
    models["baseline"] = (
        LinearModel.constant(class_counts) if class_counts.any() else None
    )

    scores = count_correct(experiment.holdout, as_classifiers(models))
    return create_local_df(
        spark,
        (
            (name, scores.n_rows, scores.accuracy(name), scores.place(name))
            for name in models
        ),
        "model_name string, n_holdout bigint, accuracy double, place int",
    )


def model_forgetting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model on every batch's holdout, after that batch and after the final batch.

    A negative ``change`` indicates forgetting: later training reduced accuracy on that batch.
    """
    data = Dataset(spark, data_dir)
    labelled_df = mark_keyed_holdout(data.labelled())
    n_classes = data.vocabularies.n_classes
    models = dict.fromkeys(MODELS)
    initial_results = []
    for batch in _TRAINING_CONFIG.batches(labelled_df, TABLE_KEY, n_classes):
        models = train_on_batch(_TRAINING_CONFIG.learners(), models, batch)
        matrices = compute_confusion_matrices(
            batch.holdout, as_classifiers(models), n_classes
        )
        initial_results += [
            (batch.batch_id, name, matrix.trace()) for name, matrix in matrices.items()
        ]

    initial_df = create_local_df(
        spark, initial_results, "batch_id bigint, model_name string, n_first bigint"
    )
    scored_df = predict(labelled_df.where("is_holdout"), as_classifiers(models))
    first_accuracy = F.col("n_first") / F.col("n_rows")
    return (
        compute_accuracies(scored_df, MODELS, "batch_id")
        .unpivot(["batch_id", "n_rows"], list(MODELS), "model_name", "final_accuracy")
        .join(initial_df, ["batch_id", "model_name"], "left")
        .select(
            "batch_id",
            "model_name",
            F.col("n_rows").alias("n_holdout"),
            first_accuracy.alias("first_accuracy"),
            "final_accuracy",
            (F.col("final_accuracy") - first_accuracy).alias("change"),
        )
    )


def scaling_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of classifiers trained on raw and on standardised features."""
    experiment = _ExperimentData(Dataset(spark, data_dir))
    batches = experiment.batches()
    moments = batches.summaries.total()
    learners = {}
    for name, rule in _UPDATE_RULES.items():
        learners["raw", name] = LinearLearner(rule(), standardize=False)
        learners["standard", name] = LinearLearner(
            rule(), fixed_scaling=moments.as_scale()
        )
    scorers = as_classifiers(train_on_batches(learners, batches))
    scorers["raw", "nb"] = GaussianBayes.fit(moments).scorer()
    scaled_scorers = {
        ("standard", "nb"): GaussianBayes.fit(moments.standardized()).scorer()
    }

    scores, scaled_scores = run_in_parallel(
        spark,
        lambda: count_correct(experiment.holdout, scorers),
        lambda: count_correct(standardize(experiment.holdout, moments), scaled_scorers),
    )
    scores = replace(scores, correct=scores.correct | scaled_scores.correct)
    rows = (
        (
            scaling,
            scores.n_rows,
            *(scores.accuracy((scaling, name)) for name in CLASSIFIERS),
        )
        for scaling in ("raw", "standard")
    )
    return create_local_df(
        spark, rows, f"scaling string, n_holdout bigint, {CLASSIFIERS_DDL}"
    )


def encoding_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare naive Bayes accuracy with fixed and alphabetical weekday and district encodings."""
    data = Dataset(spark, data_dir)
    fixed_vocabs = data.vocabularies
    sorted_terms = {
        field: tuple(sorted(fixed_vocabs.terms(field)))
        for field in ("weekday", "district")
    }
    encodings = {"fixed": fixed_vocabs, "sorted": replace(fixed_vocabs, **sorted_terms)}

    def evaluate_encoding(encoding: str) -> tuple:
        experiment = _ExperimentData(data, encodings[encoding])
        scores = count_correct(
            experiment.holdout, {"nb": GaussianBayes.fit(experiment.moments()).scorer()}
        )
        return encoding, scores.n_rows, scores.n_correct("nb")

    rows = run_in_parallel(
        spark, *(partial(evaluate_encoding, encoding) for encoding in encodings)
    )
    counts_df = create_local_df(
        spark, rows, "encoding string, n_holdout bigint, n_correct bigint"
    )
    return counts_df.withColumn("accuracy", F.try_divide("n_correct", "n_holdout"))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature importance as the drop in naive Bayes accuracy without each feature."""
    experiment = _ExperimentData(Dataset(spark, data_dir))
    model = GaussianBayes.fit(experiment.moments())
    scorers = {feature: model.scorer(ignoring=feature) for feature in FEATURES}
    scores = count_correct(experiment.holdout, scorers | {"all": model.scorer()})
    rows = (
        (name, scores.n_rows, scores.accuracy("all"), scores.accuracy(name))
        for name in FEATURES
    )
    ddl = "feature string, n_holdout bigint, accuracy_with double, accuracy_without double"
    gain = F.col("accuracy_with") - F.col("accuracy_without")
    return create_local_df(spark, rows, ddl).withColumn("gain", gain)


def nb_hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search naive Bayes smoothing and priors, reporting accuracy and balanced accuracy.

    All candidates are fitted from one aggregation and evaluated in one pass.
    """
    experiment = _ExperimentData(Dataset(spark, data_dir))
    moments = experiment.moments()
    scorers = {
        (exponent, priors): GaussianBayes.fit(moments, 10.0**exponent).scorer(
            priors == "uniform"
        )
        for exponent in _SMOOTHING_EXPONENTS
        for priors in ("empirical", "uniform")
    }
    scores = count_correct(experiment.holdout, scorers)
    best_params = scores.best(scorers)
    rows = (
        (
            *params,
            scores.n_rows,
            scores.accuracy(params),
            scores.mean_recall(params),
            params == best_params,
        )
        for params in scorers
    )
    ddl = "exponent int, priors string, n_holdout bigint, accuracy double, balanced_accuracy double"
    return create_local_df(spark, rows, f"{ddl}, is_best boolean")


def linear_hyperparameter_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the SGD penalty and passive-aggressive step limit, and save the best model of each.

    Each hyperparameter value is ``10 ** exponent``. All candidates are trained in the same passes.
    """
    experiment = _ExperimentData(Dataset(spark, data_dir))
    learners = {
        (name, exponent): _TRAINING_CONFIG.linear_learner(
            _UPDATE_RULES[name](10.0**exponent)
        )
        for name, exponents in _LINEAR_EXPONENTS.items()
        for exponent in exponents
    }
    models = train_on_batches(learners, experiment.batches())
    scores = count_correct(experiment.holdout, as_classifiers(models))

    best_exponents = dict(
        scores.best(key for key in learners if key[0] == name) for name in _UPDATE_RULES
    )
    ModelStore(
        resolve_output_folder(spark, output_dir) / "models", list(best_exponents)
    ).publish_next(
        experiment.vocabularies,
        {name: models[name, exponent] for name, exponent in best_exponents.items()},
        sgd_penalty=10.0 ** best_exponents["sgd"],
        pac_limit=10.0 ** best_exponents["pac"],
    )
    rows = (
        (*key, scores.n_rows, scores.accuracy(key), key in best_exponents.items())
        for key in learners
    )
    ddl = "model_name string, exponent int, n_holdout bigint, accuracy double, is_best boolean"
    return create_local_df(spark, rows, ddl)
