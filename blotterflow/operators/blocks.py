"""Pack rows into columnar blocks for multi-pass algorithms.

Serialising a row to Python costs far more than the arithmetic on it. A block is a single Spark row
with an array per column, so that cost is paid once and each pass receives ready-to-use arrays.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from blotterflow.frames import cached, collect_as_ndarray
from blotterflow.kernels.blocks import Block, Columns, pack, unpack_blocks
from blotterflow.kernels.totals import Accumulator, accumulated
from blotterflow.schema import FEATURES

BLOCK_ROWS = 50_000

_SUM_COLUMNS = [f"amount_{i}" for i in range(len(FEATURES) + 1)]
_CELL_DDL = "owner int, cell int, n bigint, " + ", ".join(
    f"{name} double" for name in _SUM_COLUMNS
)


class CellTotals(NamedTuple):
    """An accumulator's per-cell aggregates across tasks: maximum count, total count and sums."""

    greatest: np.ndarray
    counts: np.ndarray
    sums: np.ndarray


def cache_blocks(
    df: DataFrame, *keys: str, eager: bool = False
) -> AbstractContextManager[DataFrame]:
    """Cache ``df`` as blocks of rows with equal ``keys``, preserving partitioning and row order.

    Every pass starts from the same blocks, so lineage does not grow, and Spark recomputes the
    blocks of a lost executor.
    """
    fields = [
        (
            field
            if field.name in keys
            else StructField(field.name, ArrayType(field.dataType, False))
        )
        for field in df.schema
    ]
    return cached(
        df.mapInArrow(partial(pack, keys, BLOCK_ROWS), StructType(fields)), eager
    )


def map_blocks(
    blocks: DataFrame,
    summarize: Callable[[Iterable[Block]], Iterable[Columns]],
    ddl: str,
    reads: Sequence[str] = (),
) -> DataFrame:
    """Reduce each partition's blocks to a few rows of partial aggregates for Spark to combine.

    ``summarize`` receives the features plus the columns listed in ``reads``.
    """
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in summarize(unpack_blocks(batches)):
            yield pa.record_batch(list(np.broadcast_arrays(*columns)), arrow_schema)

    return blocks.selectExpr(*reads, *FEATURES).mapInArrow(aggregate_partition, schema)


def accumulate(
    blocks: DataFrame, accumulators: Sequence[Accumulator], reads: Sequence[str] = ()
) -> list[CellTotals]:
    """Run all accumulators in a single pass over the blocks and aggregate their cells."""
    if not accumulators:
        return []
    partials_df = map_blocks(
        blocks, partial(accumulated, accumulators), _CELL_DDL, reads
    )
    dims = {
        "owner": len(accumulators),
        "cell": max(acc.n_cells for acc in accumulators),
    }
    totals = collect_as_ndarray(
        partials_df.groupBy(*dims).agg(*_cell_agg_exprs()), dims
    )
    per_accumulator = (
        cells[: acc.n_cells] for cells, acc in zip(totals, accumulators, strict=True)
    )
    return [
        CellTotals(*cells[:, :2].T.astype(np.int64), cells[:, 2:])
        for cells in per_accumulator
    ]


@cache
def _cell_agg_exprs() -> tuple[Column, ...]:
    return F.max("n"), *map(F.sum, ["n", *_SUM_COLUMNS])
