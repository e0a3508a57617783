"""Test that DataFrame helpers select a strategy by input size without changing the results."""

import pytest
from pyspark.sql import functions as F

from blotterflow.errors import TooManyRowsError
from blotterflow.frames import (
    OrderedRows,
    collect_as_ndarray,
    collect_small,
    repartition_if_needed,
    join_summary,
)
from tests.compare import assert_same_rows


def test_large_summary_can_be_iterated_but_not_collected(spark, monkeypatch):
    monkeypatch.setattr("blotterflow.frames.SMALL_ROWS", 5)
    summary_df = spark.range(20).selectExpr("19 - id AS n")
    assert [row.n for row in OrderedRows(summary_df, "n")] == list(range(20))
    with pytest.raises(TooManyRowsError, match="the summary"):
        collect_small(summary_df, "the summary")
    assert_same_rows(
        collect_small(summary_df.where("n < 5"), "the summary"), zip(range(5))
    )


@pytest.mark.parametrize(
    ("n_keys", "join"),
    [(0, None), (3, None), (6, "BroadcastHashJoin"), (9, "SortMergeJoin")],
)
def test_join_summary_selects_join_strategy_by_size(
    spark, settings, monkeypatch, capsys, n_keys, join
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("blotterflow.frames.INLINE_ROWS", 3)
    monkeypatch.setattr("blotterflow.frames.SMALL_ROWS", 6)
    summary_df = spark.range(n_keys).selectExpr(
        "id", f"struct({2**62} + id AS large) AS found"
    )
    joined_df = join_summary(spark.range(12), summary_df, "id")

    expected = [(n, 2**62 + n if n < n_keys else None) for n in range(12)]
    assert_same_rows(joined_df.select("id", "found.large"), expected)
    joined_df.explain()
    plan = capsys.readouterr().out
    assert join in plan if join else "Join" not in plan


def test_collect_as_ndarray_fills_missing_cells_with_zero(spark):
    totals_df = spark.range(2).selectExpr(
        "id AS row", "10 * id + 5 AS amount", "2 * id AS column"
    )
    array = collect_as_ndarray(totals_df, {"row": 2, "column": 3})
    assert array[..., 0].tolist() == [[5, 0, 0], [0, 0, 15]]


def test_repartitions_only_when_input_has_too_few_partitions(spark, monkeypatch):
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 8)
    multi_partition_df, single_partition_df = (
        spark.range(0, 1_000, numPartitions=count) for count in (8, 1)
    )
    assert repartition_if_needed(multi_partition_df) is multi_partition_df
    repartitioned_df = repartition_if_needed(
        single_partition_df, F.expr("id DIV 10")
    ).select("id", F.spark_partition_id())
    assert_same_rows(repartitioned_df, [(n, n // 10 % 8) for n in range(1_000)])
