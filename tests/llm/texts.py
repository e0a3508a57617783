"""Small test corpora. All words, toxic terms and malformed texts are synthetic."""

import random
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from blotterflow.frames import create_local_df

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ka lo mi né pu ra si tö vu we xa yo zu bri sto".split()
VOCABULARY = [
    "".join(parts) for n in (1, 2, 3) for parts in product(_SYLLABLES, repeat=n)
]
_ZIPF_WEIGHTS = [1 / (rank + 3) for rank in range(len(VOCABULARY))]


def words(seed: object, count: int) -> list[str]:
    """Sample words from a Zipf distribution to approximate natural language frequencies."""
    return random.Random(str(seed)).choices(VOCABULARY, _ZIPF_WEIGHTS, k=count)


def generate_text(seed: object, count: int = 80) -> str:
    return " ".join(words(seed, count))


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and long texts, duplicate rows and ids, and special characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, "One"),
        (5, "one TWO"),
        (
            -6,
            "Émile\xa0 ÉMILE  \U0001f600\u0301 x\x1cy\x00z\u3000\n\n it's <|endoftext|> #1, a.b",
        ),
        (7, generate_text("long", 30_000)),
        (8, "x" * 20_000),
        (9, generate_text("twice")),
        (9, generate_text("twice")),
        (10, generate_text("same id")),
        (10, generate_text("other text")),
        (None, generate_text("no id")),
        (None, None),
        (2**62, generate_text("twice")),
    ]


def create_documents_df(spark, documents, n_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (id, text) pairs, with some null lang, source and n_chars values."""
    rows = [
        (doc_id, text, "en" if i % 7 else None, f"s{i % 3}" if i % 5 else None)
        + (text and len(text) or None,)
        for i, (doc_id, text) in enumerate(documents)
    ]
    return create_local_df(spark, rows, DOCUMENTS_DDL).coalesce(n_partitions)


def read_texts(data_dir: str, table: str = "documents") -> list[tuple]:
    """Read the (id, text) pair of every row in a Parquet table."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(rows[0].to_pylist(), rows["text"].to_pylist(), strict=True))


def split_ascii_whitespace(text: str | None, lower: bool = False) -> list[str]:
    data = (text or "").encode()
    return [word.decode() for word in (data.lower() if lower else data).split()]


def find_connected_components(n_items: int, has_edge) -> list[set[int]]:
    """Return the connected component of each item, using a brute-force pairwise comparison."""
    components = [{item} for item in range(n_items)]
    for b in range(n_items):
        for a in range(b):
            if components[a] is not components[b] and has_edge(a, b):
                merged = components[a] | components[b]
                for item in merged:
                    components[item] = merged
    return components
