"""Test union-find, prefix sums, tallies and rolling hashes against reference implementations."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotterflow.frames import create_local_df
from blotterflow.llm import tallies
from blotterflow.llm.blocks import (
    hash_split_texts,
    rolling_hashes,
    hash_words,
    stable_argsort,
)
from blotterflow.llm.components import union_find
from blotterflow.llm.corpus import Corpus
from blotterflow.llm.offsets import with_offsets
from blotterflow.llm.tallies import Tally
from blotterflow.llm.workspace import scratch
from tests.compare import assert_same_rows
from tests.llm import texts


def test_union_find_resolves_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((1_000, leaf) for leaf in range(500, 600)),
        (7_000, 7_000),
    ]
    with scratch(spark) as workspace:
        forest = union_find(
            create_local_df(spark, edges, "a long, b long"), workspace
        ).collect()
    expected = [(node, -100) for node in range(-99, 100)]
    assert_same_rows(
        forest, expected + [(node, 500) for node in (*range(501, 600), 1_000)]
    )


def test_scratch_tables_are_removed(spark):
    with scratch(spark) as workspace:
        [file_uri] = workspace.table(spark.range(0, 3, 1, 1)).inputFiles()
    assert (
        not pa.fs.LocalFileSystem()
        .get_file_info(file_uri.removeprefix("file://"))
        .is_file
    )


def test_offsets_are_contiguous_regardless_of_bucket_count(spark):
    docs = Corpus(
        texts.create_documents_df(spark, [(n // 2, "") for n in range(600)])
    ).rows
    docs = docs.withColumns(
        {"group": F.col("doc_rank") < 20, "weight": F.col("doc_rank") % 5 + 1}
    )
    offset_dfs = (
        with_offsets(docs, "group", F.col("weight"), n) for n in (600, 10**10)
    )
    coarse_rows, fine_rows = (
        sorted(df.select("group", "offset", "weight").collect()) for df in offset_dfs
    )
    assert coarse_rows == fine_rows
    running_totals = Counter()
    for group, offset, weight in coarse_rows:
        assert offset == running_totals[group]
        running_totals[group] += weight


@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_tally_round_trips_through_arrow_table(keys):
    original = Tally.count(np.array(keys * 2, np.int64))
    restored = Tally.of(pa.table({"key": original.keys, "n": original.amounts[0]}))
    assert dict(zip(restored.keys, restored.amounts[0], strict=True)) == Counter(
        keys * 2
    )


@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-9, 9)))
def test_argsort_is_stable_and_respects_low_order_bits(keys):
    order, sorted_keys = stable_argsort(np.array(keys, np.int64))
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)
    assert sorted_keys.tolist() == sorted(keys)


def test_partial_sums_are_merged_into_one_row_per_key(spark):
    keys = [i**2 for start in (0, 100, 400) for i in range(start, 500)] + [
        -(2**63),
        2**63 - 1,
    ]
    df = create_local_df(spark, ([key] for key in keys), "key long").repartition(20)
    totals = tallies.aggregate_tallies(
        df, lambda batches: (Tally.count(b[0].to_numpy()) for b in batches), "n"
    )
    assert_same_rows(totals, Counter(keys).items())


@given(st.lists(st.sampled_from("abc"), max_size=40), st.integers(1, 6))
def test_rolling_hashes_are_equal_iff_windows_are_equal(words, width):
    windows = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    hashes = rolling_hashes(hash_words(words), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


_BYTE_FRAGMENTS = [
    b"a",
    b"b" * 7,
    b"b" * 8,
    *(bytes([byte]) for byte in b"\0\x08\t\n\v\f\r\x0e \xa0"),
]


@given(
    st.lists(
        st.lists(st.sampled_from(_BYTE_FRAGMENTS), max_size=30).map(b"".join),
        max_size=5,
    )
)
def test_split_word_hashes_are_equal_iff_words_are_equal(block):
    block += [
        b"x" * prefix_len + b"y" + b"x" * suffix_len
        for prefix_len in range(12)
        for suffix_len in range(12)
    ]
    words = [word for text in block for word in text.split()]
    hashes, n_words = hash_split_texts(block)
    assert n_words.tolist() == [len(text.split()) for text in block]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )
