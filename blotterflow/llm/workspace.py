"""Intermediate tables stored in the cluster's shared folder so that they survive executor loss."""

import pickle
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blotterflow.sinks.paths import SharedPath, resolve_output_folder, scratch_folder

WORDS_PER_PASS = 6_000_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SMALL_PAGES_CONF = {"parquet.page.size.row.check.min": "1"}
_SINGLE_ROW_GROUP_CONF = {
    "parquet.block.row.count.limit": "1",
    "parquet.enable.dictionary": "false",
}
_ARROW_BATCH_BYTES = 2**22
_ROWS_PER_FILE = 200_000


class Workspace:
    """Materializes an operator's intermediate results in a folder to avoid recomputation."""

    def __init__(self, folder: SharedPath, **write_options: str):
        self._folder = folder
        self._write_options = write_options

    def by_single_rows(self) -> "Workspace":
        """Return a workspace in the same folder that writes one row per Parquet row group.

        Intended for tables with large rows, so that filter pushdown reads only the matching rows.
        """
        return Workspace(self._folder, **self._write_options | _SINGLE_ROW_GROUP_CONF)

    def table(self, df: DataFrame, most_rows: int | None = None) -> DataFrame:
        """Write ``df`` to Parquet and read it back, cleaning up its shuffle files.

        For narrow rows, pass an upper bound on the row count as ``most_rows`` to avoid writing a
        small table as many tiny files.
        """
        spark = df.sparkSession
        path = str(self._folder / uuid.uuid4().hex)
        if most_rows is not None:
            df = df.coalesce(most_rows // _ROWS_PER_FILE + 1)
        with _override_conf(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.options(**self._write_options).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def counted_table(
        self, df: DataFrame, where: Column | None = None, most_rows: int | None = None
    ) -> tuple[DataFrame, int]:
        """Like ``table``, but also count all rows, or those matching ``where``, while writing."""
        observation = Observation()
        count = F.count("*") if where is None else F.count_if(where)
        return (
            self.table(df.observe(observation, count.alias("n")), most_rows),
            observation.get["n"],
        )


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def use_small_batches(spark: SparkSession, n_rows: int) -> AbstractContextManager[None]:
    """Temporarily limit Parquet read batches to ``n_rows`` and Arrow batches to a few megabytes."""
    settings = {
        "spark.sql.parquet.columnarReaderBatchSize": str(n_rows),
        "spark.sql.execution.arrow.maxBytesPerBatch": str(_ARROW_BATCH_BYTES),
    }
    return _override_conf(spark, settings | _SMALL_PAGES_CONF)


def use_small_parquet_pages(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write small Parquet pages so that large rows can be read individually."""
    return _override_conf(spark, _SMALL_PAGES_CONF)


def use_large_agg_hash_map(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily size Spark's fast aggregation hash map for about a million groups per task."""
    return _override_conf(
        spark, {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20"}
    )


@contextmanager
def scratch(spark: SparkSession, **write_options: str) -> Iterator[Workspace]:
    """Yield a workspace in a temporary folder that is deleted on exit."""
    with scratch_folder(spark) as folder:
        yield Workspace(folder, **write_options)


class BucketedTable:
    """A table bucketed by ``key``, so that repeated joins on that key do not shuffle it."""

    def __init__(self, folder: SharedPath, key: str, n_buckets: int):
        self.name = f"blotterflow_{uuid.uuid4().hex}"
        self._folder = folder
        self._key = key
        self._n_buckets = n_buckets

    def fill(self, dfs: Iterable[DataFrame]) -> DataFrame:
        """Append each DataFrame in turn, cleaning up its shuffle files, and return the table."""
        for df in dfs:
            writer = df.write.bucketBy(self._n_buckets, self._key).option(
                "compression", "zstd"
            )
            with _override_conf(self._folder.spark, _SHUFFLE_CLEANUP_CONF):
                writer.saveAsTable(
                    self.name, "parquet", "append", path=str(self._folder)
                )
        return self._folder.spark.table(self.name)


@contextmanager
def bucketed_scratch(
    spark: SparkSession, key: str, n_buckets: int
) -> Iterator[BucketedTable]:
    """Yield a temporary bucketed table, dropping it and deleting its files on exit."""
    with scratch_folder(spark) as folder:
        table = BucketedTable(folder / "buckets", key, n_buckets)
        try:
            yield table
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table.name}")


def compute_num_passes(n_words: int, max_passes: int) -> int:
    """Return how many passes to split a step into, so only part of its shuffle is on disk at once.

    Together the passes cover all rows. A small corpus needs fewer than ``max_passes``, or only one.
    """
    return min(n_words // WORDS_PER_PASS + 1, max_passes)


def materialize_result(df: DataFrame) -> DataFrame:
    """Write ``df`` to the output folder so that it stays readable after the operator returns."""
    return Workspace(resolve_output_folder(df.sparkSession, None)).table(df)


class _PickledByValue:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, along with its class definition, to the Python workers."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def coalesce_for_passes(df: DataFrame, n_passes: int) -> DataFrame:
    """Coalesce a materialized table for a multi-pass scan in which each pass keeps only a subset."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        max(df.rdd.getNumPartitions() // n_passes // n_cores, 1) * n_cores
    )
