"""DataFrame helpers, including the size checks that guard every collect and broadcast."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotterflow.errors import TooManyRowsError
from blotterflow.functions.codes import constant

SMALL_ROWS = 20_000
INLINE_ROWS = 32

_LEAST_SPREAD, _MOST_SPREAD = 4, 8


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small local DataFrame that can be read without triggering a Spark job."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_small(frame: DataFrame, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising if it exceeds ``SMALL_ROWS`` rows."""
    rows = frame.take(SMALL_ROWS + 1)
    if len(rows) > SMALL_ROWS:
        raise TooManyRowsError(
            f"{description} must not have more than {SMALL_ROWS} rows"
        )
    return rows


def collect_as_ndarray(agg_df: DataFrame, key_sizes: Mapping[str, int]) -> np.ndarray:
    """Collect an aggregate as a dense array with one axis per key and a last axis of values.

    ``key_sizes`` maps each key column to its size; key values must be in ``range(size)``. The sizes
    come from the model's shape, which bounds the row count. Missing key combinations are 0.
    """
    table = agg_df.toArrow()
    values = [
        column.to_numpy() for column in table.drop_columns(list(key_sizes)).columns
    ]
    result = np.zeros((*key_sizes.values(), len(values)))
    result[tuple(table[key].to_numpy() for key in key_sizes)] = np.column_stack(values)
    return result


class OrderedRows:
    """A reusable iterable over a DataFrame's rows in ascending order, with bounded driver memory.

    A small result is collected once. A large one is streamed one partition at a time.
    """

    def __init__(self, frame: DataFrame, *order: str):
        self._ordered = frame.orderBy(*order)
        self._head = self._ordered.take(SMALL_ROWS + 1)

    def __iter__(self) -> Iterator[Row]:
        if len(self._head) <= SMALL_ROWS:
            return iter(self._head)
        return self._ordered.toLocalIterator()


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame has at most ``SMALL_ROWS`` rows; else return it as is."""
    table = _collect_if_small(frame)
    if table is None:
        return frame
    return F.broadcast(frame.sparkSession.createDataFrame(table, frame.schema))


def join_summary(df: DataFrame, summary_df: DataFrame, join_key: str) -> DataFrame:
    """Left join ``summary_df``, which must have at most one row per ``join_key``.

    A summary of up to ``INLINE_ROWS`` rows is inlined as a literal, so filters on its columns can
    still be pushed down to the scan. A small one is broadcast, and a large one is shuffled.
    """
    table = _collect_if_small(summary_df)
    if table is None:
        return df.join(summary_df, join_key, "left")
    if len(table) > INLINE_ROWS:
        local_df = df.sparkSession.createDataFrame(table, summary_df.schema)
        return df.join(F.broadcast(local_df), join_key, "left")
    lookup = constant(table.to_pylist(), f"array<{summary_df.schema.simpleString()}>")
    index = (F.array_position(lookup[join_key], F.col(join_key)) - 1).cast("int")
    value_columns = (name for name in summary_df.columns if name != join_key)
    return df.withColumns({name: F.get(lookup[name], index) for name in value_columns})


def _collect_if_small(frame: DataFrame) -> pa.Table | None:
    head = frame.limit(SMALL_ROWS + 1).toArrow()
    return head if len(head) <= SMALL_ROWS else None


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_by_source(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, tagging each row with its DataFrame's name in a leading ``source`` column."""
    return union_all(
        df.select(F.lit(name).alias("source"), "*") for name, df in frames.items()
    )


def repartition_if_needed(df: DataFrame, group_id: Column | None = None) -> DataFrame:
    """Repartition a scan that would leave most cores idle during expensive downstream work.

    A large table already has enough partitions and is not shuffled. Rows are distributed
    round-robin, or by ``group_id`` if given, which keeps each group in one partition.
    """
    n_partitions = max(df.rdd.getNumPartitions(), 1)
    split_factor = min(
        df.sparkSession.sparkContext.defaultParallelism // n_partitions, _MOST_SPREAD
    )
    if split_factor < _LEAST_SPREAD:
        return df
    n_tasks = split_factor * n_partitions
    if group_id is None:
        return df.repartition(n_tasks)
    return df.repartitionById(n_tasks, F.pmod(group_id, n_tasks).cast("int"))


@contextmanager
def cached(frame: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Cache ``frame`` within a ``with`` block. Lineage is kept, so lost partitions are recomputed.

    ``eager`` materializes the cache first, so that concurrent actions don't each compute it.
    """
    frame.persist()
    try:
        if eager:
            frame.count()
        yield frame
    finally:
        frame.unpersist()


def with_columns_evaluated_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    Catalyst inlines an ordinary column's expression into every filter that references it, which
    would parse the same text repeatedly. It does not inline the output of a generator.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return frame.select("*", F.inline(F.array(columns_struct)))
