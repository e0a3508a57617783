"""Helpers for comparing results regardless of row order."""

from collections.abc import Iterable, Sequence

import duckdb
import pytest
from pyspark.sql import DataFrame

from blotterflow.sinks.model_store import ModelStore
from blotterflow.sources.dataset import TABLE_SCHEMAS

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def _sort_key(row: Sequence) -> list[str]:
    return [
        f"{value + 0.0:.5e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _approx_if_float(value: object) -> object:
    is_float = isinstance(value, float)
    return pytest.approx(value, rel=1e-9, abs=1e-10, nan_ok=True) if is_float else value


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates, with floats to nine digits."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's result for ``query`` on the stored tables."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(query)
        types = (
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        )
        assert actual.dtypes == list(zip(result.columns, types, strict=True))
        assert_same_rows(actual, result.fetchall())


def get_saved_batch_ids(store: ModelStore) -> list[int]:
    """Return each saved version's last batch ID, asserting that versions are consecutive from 1."""
    versions = store.versions()
    assert versions == list(range(1, len(versions) + 1))
    return [snapshot.last_batch_id for snapshot in store.load_all(versions)]
