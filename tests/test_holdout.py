"""Tests for the size, uniformity and reproducibility of holdout splits and samples."""

import math

import pytest

from blotterflow.operators.holdout import mark_exact_holdout
from blotterflow.plans.evaluation import sampled_accuracy, snapshot_backtest
from blotterflow.plans.preparation import holdout_split
from tests import brute_force
from tests.compare import assert_same_rows


@pytest.fixture
def uneven_batches(spark):
    """Return skewed batches of 1, 2, 4, ... rows, where the last batch holds half of all rows."""
    return spark.range(1, 2**17).selectExpr("id", "bigint(length(bin(id))) AS batch_id")


def held_out(df, **options) -> set[int]:
    marked_df = mark_exact_holdout(df, ["id"], **options)
    return set(marked_df.where("is_holdout").toPandas().id)


def test_holdout_is_uniform_20_percent_of_each_batch(spark, data_dir, tmp_path):
    valid_rows = brute_force.usable(data_dir).sort_values("record_id")
    split = holdout_split(spark, data_dir, str(tmp_path)).toPandas()
    rows = valid_rows.merge(split, on=["record_id", "batch_id"], validate="1:1")
    assert len(rows) == len(split) == len(valid_rows)

    for _, batch in rows.groupby("batch_id"):
        assert batch.is_holdout.sum() == math.ceil(len(batch) / 5)
    is_first_half = rows.groupby("batch_id").record_id.rank(pct=True) <= 0.5
    for group_keys in (["label"], ["district"], ["batch_id", is_first_half]):
        for _, group in rows.groupby(group_keys):
            if len(group) >= 500:
                assert abs(group.is_holdout.sum() - len(group) / 5) <= 2 * math.sqrt(
                    len(group)
                )
    partitions = {path.name for path in tmp_path.glob("split/version=1/is_holdout=*")}
    assert partitions == {"is_holdout=false", "is_holdout=true"}


@pytest.mark.parametrize("percent", [1, 20, 99])
def test_holdout_size_is_exact_for_any_batch_size(uneven_batches, percent):
    marked_df = mark_exact_holdout(uneven_batches, ["id"], percent=percent)
    assert_same_rows(
        marked_df.where("is_holdout").groupBy("batch_id").count(),
        [(bits, math.ceil(2 ** (bits - 1) * percent / 100)) for bits in range(1, 18)],
    )


def test_holdout_depends_only_on_seed(uneven_batches, monkeypatch):
    holdout_ids = held_out(uneven_batches)
    assert held_out(uneven_batches, seed=1) != holdout_ids
    monkeypatch.setattr("blotterflow.frames.SMALL_ROWS", 2)
    assert held_out(uneven_batches.repartition(5)) == holdout_ids


def test_rejects_100_percent_holdout(uneven_batches):
    with pytest.raises(ValueError, match="percent"):
        mark_exact_holdout(uneven_batches, ["id"], percent=100)


def test_sampled_accuracy_is_approximate_for_sample_and_exact_for_full_table(
    spark, data_dir
):
    n_rows = len(brute_force.usable(data_dir))
    results_by_version = sorted(snapshot_backtest(spark, data_dir).collect())
    exact_accuracy = {row.model_name: row.accuracy for row in results_by_version}
    assert_same_rows(
        sampled_accuracy(spark, data_dir, sample_size=n_rows),
        [(name, n_rows, n_rows, accuracy) for name, accuracy in exact_accuracy.items()],
    )
    for row in sampled_accuracy(spark, data_dir, sample_size=10_000).collect():
        assert row.n_rows == n_rows
        assert row.n_sampled == pytest.approx(min(10_000, n_rows), rel=0.05)
        assert row.accuracy == pytest.approx(exact_accuracy[row.model_name], abs=0.02)
