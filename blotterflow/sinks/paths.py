"""Path utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotterflow.frames import create_local_df
from blotterflow.session import get_shared_folder


class SharedPath:
    """A file or folder path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._path

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers and writers that don't use Hadoop."""
        return self._files.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def numbers(self, prefix: str, suffix: str = "") -> list[int]:
        """Return the sorted numbers parsed from child paths named ``<prefix><number><suffix>``."""
        statuses = self._files.globStatus((self / f"{prefix}*{suffix}")._handle)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch all paths as a single "{path,path}" string to avoid one JVM call per entry.
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        pattern = rf"/{re.escape(prefix)}(-?\d+){re.escape(suffix)}[,}}]"
        return sorted(map(int, re.findall(pattern, joined_paths)))

    def only_file(self) -> "SharedPath":
        """Return the single part file that Spark wrote to this folder."""
        [status] = self._files.globStatus((self / "part-*")._handle)
        return self / status.getPath().getName()

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        """Read the columns in ``schema``, returning an empty DataFrame if the folder is missing."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if not self.exists():
            return create_local_df(self.spark, [], schema.toDDL())
        return (
            self.spark.read.schema(schema).parquet(str(self)).selectExpr(*schema.names)
        )

    def new_draft(self) -> "SharedPath":
        """Return a unique staging path in this folder that is hidden from readers."""
        return self / f"_draft-{uuid.uuid4().hex}"

    @contextmanager
    def scratch(self) -> Iterator["SharedPath"]:
        """Yield a new staging folder, and delete anything left in it on exit.

        This is the only place where the library deletes anything.
        """
        draft = self.new_draft()
        try:
            yield draft
        finally:
            draft._files.delete(draft._handle, True)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._files.mkdirs(target._handle.getParent())
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not publish {self} as {target}")

    def retire(self, name: str) -> None:
        """Archive an entry in the ``_superseded`` subfolder, which is hidden from readers."""
        (self / name).move_to(self / "_superseded" / f"{uuid.uuid4().hex}-{name}")

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically write a small file to this folder. Return False if ``name`` exists."""
        if (self / name).exists():
            return False
        draft = self.new_draft()
        draft.write_text(text)
        draft.move_to(self / name)
        return True

    def publish_parquet(self, name: str, df: DataFrame, *partition_by: str) -> bool:
        """Atomically write a Parquet table to this folder. Return False if ``name`` exists."""
        if (self / name).exists():
            return False
        with self.scratch() as draft:
            df.write.partitionBy(*partition_by).parquet(str(draft))
            draft.move_to(self / name)
        return True

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _handle(self):
        return self._java("org.apache.hadoop.fs.Path")(self._path)

    @cached_property
    def _files(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())


def scratch_folder(spark: SparkSession) -> AbstractContextManager[SharedPath]:
    """Return a context manager for a temporary folder under the cluster's shared folder."""
    return SharedPath(spark, get_shared_folder(spark)).scratch()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> SharedPath:
    """Return ``output_dir`` if given, otherwise a unique path under the cluster's shared folder."""
    return SharedPath(
        spark,
        output_dir or f"{get_shared_folder(spark)}/blotterflow-{uuid.uuid4().hex}",
    )
