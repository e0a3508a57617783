"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from blotterflow.operators.features import featurize_lines, filter_valid
from blotterflow.plans.catalog import JOBS
from blotterflow.schema import LABELLED
from blotterflow.sources.dataset import Dataset
from tests import town


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_featurization_prunes_columns_pushes_down_filters_and_stays_in_jvm(
    spark, odd_dir, plan_of
):
    plan = plan_of(Dataset(spark, odd_dir).labelled().where("batch_id = 6"))
    [pushed_filters] = re.findall("PushedFilters: .*", plan)

    assert "EqualTo(batch_id,6)" in pushed_filters
    assert "LessThan(x,Infinity)" in pushed_filters
    assert not re.search("description|address|resolution|Python|Exchange", plan)
    assert plan.count("RLIKE") == 1


def test_filter_does_not_duplicate_json_parsing(spark, odd_dir, plan_of):
    features_df = featurize_lines(
        Dataset(spark, odd_dir).lines(LABELLED), town.VOCABULARIES, LABELLED
    )
    plan = plan_of(filter_valid(features_df).where("x > 0 AND label = 1"))
    assert plan.count("from_json") == plan_of(features_df).count("from_json")
    assert not re.search("Python|Exchange", plan)


@pytest.mark.parametrize(
    "name",
    [
        "gaussian_nb_top_categories",
        "kmeans_assign",
        "linear_predict",
        "rescore_changes",
    ],
)
def test_scoring_uses_single_arrow_udf_without_shuffle(spark, odd_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, odd_dir))
    assert steps(plan, "ArrowEvalPython") == plan.count("score(") == 1
    assert not re.search("Exchange|Join|BatchEvalPython", plan)


@pytest.mark.parametrize("name", ["accuracy_by_segment", "class_report_averages"])
def test_reports_scan_once_and_partially_aggregate_before_shuffle(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, odd_dir))
    assert steps(plan, "Scan") == 1
    assert plan.index("partial_count") < plan.index("hashpartitioning")
    assert "Join" not in plan


def test_preview_applies_window_group_limit_before_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(JOBS["batch_preview"](spark, odd_dir))
    assert plan.index("row_number(), 20, Partial") < plan.index("hashpartitioning")
