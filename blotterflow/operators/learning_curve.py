"""Per-batch learning curve for naive Bayes."""

from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame

from blotterflow.frames import collect_small
from blotterflow.models.bayes import GaussianBayes
from blotterflow.operators.metrics import compute_accuracies
from blotterflow.operators.scoring import predict_by_key
from blotterflow.operators.statistics import BatchSummary

BATCHES_PER_PASS = 128


class CurvePoint(NamedTuple):
    """One batch's evaluation result. ``n_learned`` is the evaluated model's training row count."""

    batch_id: int
    n_learned: int
    n_tested: int
    accuracy: float | None
    model_after: GaussianBayes


def compute_bayes_curve(
    batches: Iterable[BatchSummary],
    test_df: DataFrame,
    initial: GaussianBayes,
    test_first: bool,
) -> Iterator[CurvePoint]:
    """Evaluate each batch's test rows before (``test_first``) or after training on that batch.

    Models are fitted from batch moments alone, so one pass over ``test_df`` evaluates many of them.
    """
    model = initial
    for chunk in batched(batches, BATCHES_PER_PASS):
        models_before, models_after = {}, {}
        for batch in chunk:
            models_before[batch.batch_id] = model
            models_after[batch.batch_id] = model = GaussianBayes.fit(
                model.moments + batch.moments
            )
        eval_models = models_before if test_first else models_after

        df = test_df.where(
            f"batch_id BETWEEN {min(eval_models)} AND {max(eval_models)}"
        )
        scorers = {
            "nb": {batch_id: nb.scorer() for batch_id, nb in eval_models.items()}
        }
        acc_df = compute_accuracies(
            predict_by_key(df, "batch_id", scorers), ["nb"], "batch_id"
        )
        metrics = {
            row[0]: row[1:]
            for row in collect_small(acc_df, "the accuracies of one pass")
        }
        for batch_id, nb in eval_models.items():
            n_tested, accuracy = metrics.get(batch_id, (0, None))
            yield CurvePoint(
                batch_id, nb.moments.n_rows, n_tested, accuracy, models_after[batch_id]
            )
