"""Test automaton-based benchmark matching against a brute-force n-gram lookup."""

import hashlib
import re
from collections import defaultdict

import pytest

from blotterflow.frames import create_local_df
from blotterflow.llm import jobs
from blotterflow.llm.decontamination import drop_contaminated, find_benchmark_overlap
from tests.compare import assert_same_rows
from tests.llm import texts


def reference_tokenize(text: str | None) -> tuple[str, ...]:
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_overlap(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := reference_tokenize(text):
            for start in range(max(len(words) - 9, 1)):
                ngram_index[words[start : start + 10]].add(
                    "" if item_id is None else str(item_id)
                )
    results = []
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in rows:
        words = reference_tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_ids))
        )
    return results


def test_job_detects_contamination_in_sample_documents(spark, sample_dir):
    tables = (texts.read_texts(sample_dir, name) for name in ("documents", "benchmark"))
    expected = [
        (
            *row,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(item_ids),
        )
        for *row, item_ids in reference_overlap(*tables)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        jobs.benchmark_overlap(spark, sample_dir).drop("item_ids", "spans"), expected
    )


@pytest.mark.parametrize("automaton_bytes", [2**20, 100])
def test_edge_cases_match_reference_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    repeated_words = texts.words("twice", 80)
    items = [
        (9, " ".join(repeated_words[5:30])),
        (10, ", ".join(repeated_words[20:35])),
        (10, "one; two"),
        (None, "ONE"),
        (11, "on"),
        (12, "?!"),
        (13, None),
    ]
    benchmark = create_local_df(spark, items, "item_id long, text string")
    docs = texts.create_documents_df(spark, texts.edge_case_texts())
    overlap_df = find_benchmark_overlap(
        docs, benchmark, automaton_bytes=automaton_bytes
    )
    expected = reference_overlap(texts.edge_case_texts(), items)
    assert_same_rows(
        overlap_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )
    clean_ids = [(doc_id,) for doc_id, _, n_hit, _ in expected if not n_hit]
    assert_same_rows(drop_contaminated(docs, benchmark).select("doc_id"), clean_ids)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(expected)


def test_question_and_answer_spans_use_original_text_offsets(spark):
    text = "Ünï \U0001f600 --  WHO   wrote\nthis?! Maybe... Ada, L.é"
    items = [(1, "Who wrote this", "ada l")]
    benchmark = create_local_df(
        spark, items, "item_id long, question string, answer string"
    )
    docs = texts.create_documents_df(spark, [(1, text)])
    [row] = find_benchmark_overlap(
        docs, benchmark, text_columns=["question", "answer"]
    ).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHO   wrote\nthis",
        "Ada, L",
    ]
