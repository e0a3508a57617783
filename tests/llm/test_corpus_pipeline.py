"""Test that each pipeline stage removes only the content it targets."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blotterflow.frames import create_local_df
from blotterflow.llm.workspace import Workspace, materialize_result
from tests.compare import assert_same_rows
from tests.llm import texts
from tests.test_recovery import simulate_executor_loss

FOOTER = "All rights reserved by the makers of this made-up page, now and for ever, in the year"
QUESTION = texts.generate_text("question", 14)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(n, f"{texts.generate_text(n)}\n{FOOTER} 20{n}") for n in range(20, 60)]
    rows += [
        (60, texts.generate_text("reflowed", 300)),
        (61, texts.generate_text("reflowed", 300).replace(" ", "  ")),
        (62, f"{texts.generate_text(62)} {QUESTION}"),
        (63, " ".join(f"{word}$$" for word in texts.words(63, 200))),
    ]
    texts.create_documents_df(spark, rows + texts.edge_case_texts()).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark = create_local_df(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_drop_expected_documents_and_preserve_columns(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("removed_lines", "n_hit", "reason")}
    )
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_result(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        dropped_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids.append({row.doc_id for row in dropped_df.collect()})
        docs = output_df
    assert dropped_ids == [{1, 2, 3, 4, 5, -6, 8, None, 63}, {2**62}, {9, 61}, {62}]
    rows = docs.collect()
    assert [row.doc_id for row in rows if FOOTER in row.text] == [20]
    assert all(
        row.n_chars == len(row.text) and row[-3:] == ("mine",) * 3 for row in rows
    )


def test_stages_handle_empty_input(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").where("doc_id = 999")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir).collect() == []


def test_pipeline_recovers_from_executor_loss_after_every_step(
    spark, data_dir, monkeypatch
):
    def materialize_then_lose_executor(*args, materialize=Workspace.table):
        materialized_df = materialize(*args)
        simulate_executor_loss(spark)
        return materialized_df

    monkeypatch.setattr(Workspace, "table", materialize_then_lose_executor)
    first_chunks_df = (
        corpus_pipeline.run(spark, data_dir).where("start = 0").select("doc_id")
    )
    assert_same_rows(first_chunks_df, zip([7, 9, 10, 10, None, *range(20, 61)]))
