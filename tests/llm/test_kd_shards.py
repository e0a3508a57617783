"""Test that k-d tree shards are balanced, complete and clustered by metadata."""

import zlib

from pyspark.sql import functions as F

from blotterflow.llm import jobs
from blotterflow.llm.kd_shards import assign_shards, fit_kd_tree
from tests.compare import assert_same_rows
from tests.llm import texts


def assert_balanced(pdf, n_shards: int) -> None:
    sizes = pdf.groupby("shard")["size"].sum()
    assert sizes.index.tolist() == list(range(n_shards))
    assert (sizes - sizes.mean()).abs().max() <= pdf["size"].max() + 1
    for _, slots in pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_job_assigns_sample_documents_to_balanced_shards(spark, sample_dir):
    pdf = jobs.kd_tree_shards(spark, sample_dir).toPandas()
    assert_balanced(pdf, 24)
    encoded = ((doc_id, text.encode()) for doc_id, text in texts.read_texts(sample_dir))
    expected = [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded]
    assert_same_rows(
        pdf[["doc_id", "size", "text_crc32"]].itertuples(index=False), expected
    )


def test_splits_skewed_value_and_clusters_on_both_dimensions(spark):
    docs = spark.range(6_000).selectExpr(
        "id AS doc_id",
        "'same' AS text",
        "if(id % 3 = 0, 0, pmod(hash(id), 1000)) AS year",
        "if(id % 3 = 0, double('nan'), pmod(hash(-id), 1000) / 1000) AS score",
    )
    tree = fit_kd_tree(docs, ["year", "score"], target_bytes=6_000)
    pdf = assign_shards(docs, tree).toPandas()
    assert_balanced(pdf, 12)
    median_stddev = pdf.dropna().groupby("shard")[["year", "score"]].std().median()
    assert (median_stddev < 0.6 * pdf.dropna()[["year", "score"]].std()).all()

    repartitioned_pdf = assign_shards(
        docs.repartition(5, F.hash("doc_id")), tree
    ).toPandas()
    assert (
        repartitioned_pdf.sort_values("doc_id")
        .reset_index(drop=True)
        .equals(pdf.sort_values("doc_id").reset_index(drop=True))
    )


def test_edge_case_rows_get_unique_slots_with_more_shards_than_rows(spark):
    docs = texts.create_documents_df(spark, texts.edge_case_texts())
    pdf = assign_shards(docs, fit_kd_tree(docs, jobs.SHARD_DIMENSIONS, 20)).toPandas()
    assert (
        len(pdf)
        == len(pdf.drop_duplicates(["shard", "slot"]))
        == len(texts.edge_case_texts())
    )
    assert pdf.shard.between(0, 19).all()
    assert pdf[pdf.text.isna()]["size"].tolist() == [8, 8]
