"""Benchmark decontamination: find questions and answers in documents using Aho-Corasick.

Text is tokenized into runs of letters, digits and non-ASCII characters, with ASCII letters
lowercased. The automaton's alphabet is the benchmark vocabulary and its patterns are the
benchmark's word n-grams, so a single scan of a document finds every occurrence of every n-gram.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, repeat

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotterflow.frames import union_all
from blotterflow.llm.blocks import map_rows
from blotterflow.llm.corpus import Corpus
from blotterflow.llm.spans import merge_spans
from blotterflow.llm.workspace import broadcast, materialize_result

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_WORD_PATTERN = re.compile(r"[^ ]+")

# Each benchmark word maps to one code point, starting at _FIRST_SYMBOL. Others map to _FILLER.
_FIRST_SYMBOL, _FILLER = 0xE000, " "

_OVERLAP_DDL = (
    "n_words long, n_hit long, item_ids array<string>,"
    " spans array<struct<first_word: long, end_word: long, start: long, end: long>>"
)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_columns: Sequence[str] = ("text",),
    automaton_bytes: int = 2**22,
) -> DataFrame:
    """Add the overlap columns ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` to each row.

    ``benchmark`` must have ``item_id`` and ``text_columns``, such as a question and an answer.
    Matching uses n-grams of ``window`` words. A shorter benchmark text is matched in full, and one
    with no words never matches. ``n_hit`` counts the words covered by any match. ``item_ids`` lists
    the matched items as sorted strings, with ``""`` for a null id. ``spans`` holds the runs of
    matched words as half-open word and character ranges in the original text.

    Documents are not shuffled. A benchmark of up to ``automaton_bytes`` is broadcast as a single
    automaton. A larger one takes one scan per chunk of that size and gives the same result.
    """
    corpus = Corpus(docs)
    df = corpus.rows.withColumn("overlap", F.lit(None).cast(f"struct<{_OVERLAP_DDL}>"))
    for chunk_idx, items in enumerate(
        _chunk_benchmark(benchmark, text_columns, automaton_bytes)
    ):
        df = _with_overlap(
            materialize_result(df) if chunk_idx else df,
            corpus,
            BenchmarkMatcher(items, window),
        )
    field_names = ("n_words", "n_hit", "item_ids", "spans")
    return corpus.restore(df, **{name: F.col("overlap")[name] for name in field_names})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Drop rows that overlap the benchmark, passing ``settings`` to ``find_benchmark_overlap``."""
    corpus = Corpus(docs)
    overlap_df = find_benchmark_overlap(corpus.named, benchmark, **settings)
    return corpus.restore(overlap_df.where("n_hit = 0"))


@dataclass(frozen=True)
class BenchmarkMatcher:
    """Scans texts for the n-grams of ``items``. The automaton is built once per worker."""

    items: list[tuple[str, bytes]]
    window: int

    def scan(self, text: bytes, previous_overlap: dict | None = None) -> dict:
        """Return the overlap between ``text`` and the items, merged with ``previous_overlap``."""
        normalised = text.translate(_NORMALISATION_TABLE)
        words = normalised.split()
        hits, matched_id_sets = [], set()
        if self._symbols:
            encoded = "".join(map(self._symbols.get, words, repeat(_FILLER)))
            for last_idx, (length, item_ids) in self._automaton.iter(encoded):
                hits.append((last_idx + 1 - length, last_idx + 1))
                matched_id_sets.add(item_ids)
        if previous_overlap:
            hits += [
                (span["first_word"], span["end_word"])
                for span in previous_overlap["spans"]
            ]
            matched_id_sets.add(frozenset(previous_overlap["item_ids"]))
        merged_spans = merge_spans(hits)
        # Normalisation preserves character positions, so offsets also apply to the original text.
        word_matches = (
            list(_WORD_PATTERN.finditer(normalised.decode(errors="replace")))
            if merged_spans
            else []
        )
        return {
            "n_words": len(words),
            "n_hit": sum(end - start for start, end in merged_spans),
            "item_ids": sorted(frozenset().union(*matched_id_sets)),
            "spans": [
                (a, b, word_matches[a].start(), word_matches[b - 1].end())
                for a, b in merged_spans
            ],
        }

    @cached_property
    def _symbols(self) -> dict[bytes, str]:
        words = chain.from_iterable(
            text.translate(_NORMALISATION_TABLE).split() for _, text in self.items
        )
        return {
            word: chr(code)
            for code, word in enumerate(dict.fromkeys(words), _FIRST_SYMBOL)
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        item_ids_by_pattern = defaultdict(set)
        for item_id, text in self.items:
            encoded = "".join(
                map(self._symbols.get, text.translate(_NORMALISATION_TABLE).split())
            )
            for start in range(max(len(encoded) - self.window + 1, bool(encoded))):
                item_ids_by_pattern[encoded[start : start + self.window]].add(item_id)
        automaton = ahocorasick.Automaton()
        for pattern, item_ids in item_ids_by_pattern.items():
            automaton.add_word(pattern, (len(pattern), frozenset(item_ids)))
        automaton.make_automaton()
        return automaton


def _with_overlap(
    df: DataFrame, corpus: Corpus, matcher: BenchmarkMatcher
) -> DataFrame:
    matcher_bc = broadcast(corpus.spark, matcher)

    def scan(text: bytes, previous_overlap: dict | None) -> dict:
        return matcher_bc.value.scan(text, previous_overlap)

    overlap = map_rows(scan, _OVERLAP_DDL, corpus.text_bytes, F.col("overlap"))
    return df.withColumn("overlap", overlap)


def _chunk_benchmark(
    benchmark: DataFrame, text_columns: Sequence[str], max_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    """Yield one or more chunks of benchmark texts, each within ``max_bytes`` or a single text."""
    item_id_col = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias(
        "item_id"
    )
    texts_df = union_all(
        benchmark.select(
            item_id_col, F.col(name).cast("string").cast("binary").alias("text")
        )
        for name in text_columns
    )
    chunk, chunk_bytes = [], 0
    for item_id, text in texts_df.where("length(text) > 0").toLocalIterator():
        if chunk and chunk_bytes + len(text) > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, bytes(text)))
        chunk_bytes += len(text)
    yield chunk
