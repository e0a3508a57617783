"""Test that token files and packed windows contain the same ids as tokenizing whole texts."""

import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotterflow.errors import BadSetting
from blotterflow.frames import create_local_df
from blotterflow.llm import jobs
from blotterflow.llm.packing import DeficitRoundRobin, assemble_sequences, pack_mixture
from blotterflow.llm.token_files import TokenFile, read_documents, write_token_files
from blotterflow.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm import texts

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"aZ9 \n\t\r,.'#é中Σ\xa0\x85\u2003\u3000\u0301\x1c",
    "'s",
    "<|endoftext|>",
]


@cache
def encoder(name: str, by_word: bool = True) -> TextEncoder:
    return TextEncoder.from_file(resolve_tokenizer_path(name), 2, by_word)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None, end_id: int = 2) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_BPE, True), (BYTE_BPE, True), (BYTE_BPE, False)]
)
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
    )
)
def test_encoding_by_word_matches_encoding_whole_texts(name, by_word, block):
    ids, offsets = encoder(name, by_word).encode([text.encode() for text in block])
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [reference_token_ids(name, text) for text in block]


def test_token_files_round_trip_and_allow_random_access(spark, settings, tmp_path):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = texts.create_documents_df(spark, texts.edge_case_texts())
    text_encoder = encoder.__wrapped__(WORD_BPE)
    manifest = sorted(
        write_token_files(docs, str(tmp_path), text_encoder, 16, 4).collect()
    )
    (tmp_path / "part-000000-of-a-lost-executor.arrows").write_bytes(b"half a file")

    stored = sorted(
        read_documents(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, pack_token_ids(reference_token_ids(WORD_BPE, text)))
        for doc_id, text in texts.edge_case_texts()
    ]
    assert_same_rows([(row.doc_id, bytes(row.ids)) for row in stored], expected)
    sorted_doc_ids = sorted(doc_id for doc_id, _ in expected if doc_id is not None)
    assert [row.doc_id for row in stored] == [*sorted_doc_ids, None, None]

    assert len(manifest) > 1
    all_token_ids = np.frombuffer(b"".join(row.ids for row in stored), "<u4")
    for part in manifest:
        allocated_before = pa.total_allocated_bytes()
        sequences = TokenFile(str(tmp_path / part.file))
        assert (len(sequences), pa.total_allocated_bytes()) <= (
            part.n_sequences,
            allocated_before,
        )
        for index in {0, len(sequences) // 2, len(sequences) - 1}:
            ids, mask = sequences[index]
            expected_ids = all_token_ids[part.first_token :][: part.n_tokens][
                16 * index :
            ][:16].tolist()
            assert ids.tolist() == expected_ids + [0] * (16 - len(expected_ids))
            assert mask.to_pylist() == [pos < len(expected_ids) for pos in range(16)]

    with pytest.raises(BadSetting, match="already holds"):
        write_token_files(docs, str(tmp_path), text_encoder)


def test_token_job_round_trips_all_documents(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(texts.read_texts(sample_dir)):
        ids = reference_token_ids(WORD_BPE, text)
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert_same_rows(jobs.arrow_token_files(spark, sample_dir), expected)


def reference_deficit_round_robin(
    sizes: list[int], quanta: list[Fraction]
) -> list[int]:
    """Return the queue index of each token scheduled by sequential deficit round-robin."""
    remaining = list(sizes)
    deficits = [0] * len(sizes)
    order = []
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            n_scheduled = min(int(deficits[queue] + quantum), remaining[queue])
            deficits[queue] += quantum - n_scheduled
            remaining[queue] -= n_scheduled
            order += [queue] * n_scheduled
    return order


def get_queue_order(schedule: DeficitRoundRobin) -> list[int]:
    queue_ids = np.repeat(np.arange(len(schedule.sizes)), schedule.sizes)
    positions = schedule.positions(
        queue_ids, np.concatenate([np.arange(n) for n in schedule.sizes])
    )
    assert sorted(positions) == list(range(len(queue_ids)))
    return queue_ids[np.argsort(positions)].tolist()


def test_schedule_matches_sequential_deficit_round_robin():
    sizes = [2_503, 1_200, 390, 3]
    schedule = DeficitRoundRobin(np.array(sizes), np.array(sizes) / 4_096, 32)
    quanta = [Fraction(32 * size, 4_096) for size in sizes]
    assert get_queue_order(schedule) == reference_deficit_round_robin(sizes, quanta)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.floats(1e-3, 1)), min_size=1, max_size=6
    ),
    st.integers(1, 40),
    st.booleans(),
)
def test_schedule_assigns_each_token_a_unique_position(queues, window, weight_by_size):
    sizes, weights = map(np.array, zip(*queues, (1, 0.5)))
    weights = np.maximum(sizes, 1) / sizes.sum() if weight_by_size else weights
    get_queue_order(DeficitRoundRobin(sizes, weights, window))


def assert_windows_are_full(segments: list, window: int) -> None:
    position = 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(position, window)
        assert 0 < segment.length <= window - segment.offset
        position += segment.length


def test_packing_edge_case_rows_with_few_queues_preserves_all_tokens(spark):
    docs = texts.create_documents_df(spark, texts.edge_case_texts())
    segments_df = pack_mixture(
        docs, encoder.__wrapped__(BYTE_BPE), window=64, max_queues=2
    )
    segments = segments_df.collect()
    assert_windows_are_full(segments, 64)
    packed_tokens = Counter(
        (segment.doc_id, pos, int(token))
        for segment in segments
        for pos, token in enumerate(np.frombuffer(segment.ids, "<u4"), segment.start)
    )
    reference_docs = (
        (doc_id, reference_token_ids(BYTE_BPE, text))
        for doc_id, text in texts.edge_case_texts()
    )
    assert packed_tokens == Counter(
        (doc_id, *token) for doc_id, ids in reference_docs for token in enumerate(ids)
    )

    sequences = sorted(assemble_sequences(segments_df, 64, pad_id=7).collect())
    ordered_ids = b"".join(
        s.ids for s in sorted(segments, key=lambda s: (s.sequence_id, s.offset))
    )
    padding = pack_token_ids([7] * (64 - sequences[-1].n_tokens))
    assert b"".join(row.ids for row in sequences) == ordered_ids + padding


def test_windows_match_target_mixture_until_a_source_is_exhausted(spark):
    rows = [
        (n, texts.generate_text(n), "web" if n % 4 else "books") for n in range(200)
    ]
    docs = create_local_df(spark, rows, "doc_id long, text string, source string")
    weights = {"books": 0.61, "web": 0.39}
    text_encoder = encoder.__wrapped__(BYTE_BPE)
    segments, repartitioned = (
        pack_mixture(docs.repartition(n), text_encoder, 128, weights).collect()
        for n in (1, 5)
    )
    assert_same_rows(segments, repartitioned)
    assert_windows_are_full(segments, 128)
    book_segments = [segment for segment in segments if segment.source == "books"]
    tokens_per_window = np.bincount(
        [s.sequence_id for s in book_segments], [s.length for s in book_segments]
    )[:-1]
    deficits = 0.61 * 128 * np.arange(1, len(tokens_per_window) + 1) - np.cumsum(
        tokens_per_window
    )
    assert len(tokens_per_window) > 50
    assert np.abs(deficits).max() <= 1


@pytest.mark.parametrize("max_queues", [64, 4])
def test_packing_preserves_proportions_with_many_sources(spark, max_queues):
    rows = [(n, texts.generate_text(n, 60 + n % 40), f"site{n}") for n in range(200)]
    docs = create_local_df(spark, rows, "doc_id long, text string, source string")
    segments = pack_mixture(
        docs, encoder.__wrapped__(BYTE_BPE), max_queues=max_queues
    ).collect()
    assert_windows_are_full(segments, 1024)
    token_counts = np.zeros(
        (max(segment.sequence_id for segment in segments) + 1, len(rows))
    )
    for segment in segments:
        token_counts[segment.sequence_id, segment.doc_id] += segment.length
    assert token_counts.sum(axis=0).tolist() == [
        len(reference_token_ids(BYTE_BPE, text)) for _, text, _ in rows
    ]
    proportions = token_counts.sum(axis=0) / token_counts.sum()
    deficits = np.outer(
        token_counts.sum(axis=1).cumsum(), proportions
    ) - token_counts.cumsum(axis=0)
    assert len(token_counts) > 20
    assert (np.abs(deficits) <= 1024 * proportions + 2).all()


def test_packing_job_preserves_all_tokens(spark, sample_dir):
    segments = jobs.mixture_packing(spark, sample_dir).collect()
    segments_by_doc = defaultdict(list)
    assert_windows_are_full(segments, 1024)
    for segment in segments:
        segments_by_doc[segment.doc_id].append(segment)
    for doc_id, text in texts.read_texts(sample_dir):
        ids = reference_token_ids(BYTE_BPE, text, end_id=0)
        offset = 0
        for segment in sorted(segments_by_doc[doc_id]):
            checksum = zlib.crc32(pack_token_ids(ids[offset : offset + segment.length]))
            assert (segment.start, segment.ids_crc32, segment.doc_tokens) == (
                offset,
                checksum,
                len(ids),
            )
            offset += segment.length
        assert offset == len(ids)
