"""Test that every operator handles empty input and collisions with its own column names."""

import pytest
from pyspark.sql import functions as F

from blotterflow.frames import create_local_df
from blotterflow.llm import (
    class_model,
    decontamination,
    fuzzy_lines,
    jobs,
    kd_shards,
    packing,
    passages,
    quality,
    simhash,
    token_files,
    toxicity,
)
from blotterflow.sinks.paths import resolve_output_folder
from tests.compare import assert_same_rows
from tests.llm import texts

CONFLICTING_COLUMNS = (
    "doc_rank text_hash input_0 Size shard slot offset cell keys node score ratio overlap n_words"
    " n_hit spans lines line removed passages cut ids queue fingerprint first group reason cost"
    " language band measures rare start"
).split()


def written_and_read(docs):
    folder = str(resolve_output_folder(docs.sparkSession, None))
    token_files.write_token_files(docs, folder, jobs.load_packing_encoder())
    return token_files.read_documents(docs.sparkSession, folder)


def overlap(docs):
    benchmark = create_local_df(
        docs.sparkSession, [(1, "ka")], "item_id long, text string"
    )
    return decontamination.find_benchmark_overlap(docs, benchmark)


def toxicity_scores(docs):
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))


def shards(docs):
    return kd_shards.assign_shards(docs, kd_shards.fit_kd_tree(docs, ["n_chars"], 2))


def class_scores(docs):
    settings = class_model.ClassModelSettings(n_classes=2, n_sweeps=1)
    return class_model.score_documents(
        docs, class_model.fit_class_model(docs, settings)
    )


OPERATORS = {
    "token_files": written_and_read,
    "simhash": simhash.drop_near_duplicates,
    "quality": quality.drop_low_quality,
    "passages": passages.remove_repeated_passages,
    "shards": shards,
    "class_model": class_scores,
    "decontamination": overlap,
    "toxicity": toxicity_scores,
    "lines": fuzzy_lines.remove_repeated_lines,
    "packing": lambda docs: packing.pack_mixture(docs, jobs.load_packing_encoder()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_and_conflicting_columns(spark, name):
    docs = texts.create_documents_df(
        spark, [(n, texts.generate_text(n // 2)) for n in range(6)]
    )
    baseline_df = OPERATORS[name](docs)
    empty_df = OPERATORS[name](docs.where("doc_id < 0"))
    assert (empty_df.dtypes, empty_df.collect()) == (baseline_df.dtypes, [])

    extra_cols = [*CONFLICTING_COLUMNS, "with.dot"]
    wide_df = OPERATORS[name](
        docs.select("*", *(F.lit("mine").alias(col) for col in extra_cols))
    )
    passthrough_cols = {*extra_cols} & {*wide_df.columns} - {
        *baseline_df.columns,
        "Size",
    }
    assert ("with.dot" in passthrough_cols) == ("lang" in baseline_df.columns)
    actual_df = wide_df.select(
        *baseline_df.columns, *(f"`{col}`" for col in passthrough_cols)
    )
    assert_same_rows(
        actual_df,
        [(*row, *["mine"] * len(passthrough_cols)) for row in baseline_df.collect()],
    )
