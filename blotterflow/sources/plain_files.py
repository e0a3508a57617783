"""Incremental, exactly-once ingestion of labelled CSV files and accuracy logs that may keep growing.

A load first writes the new raw lines, with their file and line number, in a single commit. The typed
tables are derived from those lines, so the next load can complete a failed one. They have the same
names and columns as the stored tables, so jobs can use the output folder as their data folder.
"""

import logging
import re
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotterflow.frames import OrderedRows, broadcast_if_small, union_all
from blotterflow.schema import LABELLED, MODELS
from blotterflow.sinks.paths import SharedPath
from blotterflow.sinks.tables import AppendTable
from blotterflow.sources.accuracy_logs import with_accuracies
from blotterflow.sources.archive import read_archive

FILES_PER_LOAD = 2_000
DEFAULT_BATCH_SIZE = 50_000

_LINE_POSITION_COLUMNS = ("file_path", "file_name", "line_no")
_LINE_POSITION_DDL = "file_path string, file_name string, line_no bigint"
_IS_ARCHIVE = "lower(file_name) LIKE '%.csv'"
_BATCHES_PER_LOAD = 10**6
_BYTE_ORDER_MARK_BYTES = 3

_log = logging.getLogger(__name__)


class RawFileTables:
    """Ingests files into tables in ``folder``: ``.csv`` as labelled records, others as accuracy logs.

    Each CSV file is split into batches of ``batch_size`` lines. Accuracy rows are tagged with that size.
    """

    def __init__(self, folder: SharedPath, batch_size: int = DEFAULT_BATCH_SIZE):
        self._folder = folder
        self._batch_size = batch_size
        self._lines = AppendTable(
            folder / "lines", f"{_LINE_POSITION_DDL}, payload string, read_to bigint"
        )
        self._files = AppendTable(
            folder / "files",
            "file_path string, file_name string, n_lines bigint, read_to bigint",
        )
        self._records = AppendTable(
            folder / "labelled_records.parquet", "file_name string"
        )
        self._accuracies = AppendTable(
            folder / "accuracy_lines.parquet", "file_name string"
        )
        self.invalid = AppendTable(
            folder / "invalid", f"{_LINE_POSITION_DDL}, raw_text string"
        )

    def load(self, paths: Sequence[str], finished: bool = False) -> None:
        """Ingest the lines from these files and folders that have not been loaded yet.

        A last line with no trailing newline may be incomplete, so it is deferred to a later load
        unless ``finished`` is true. Files that have not grown are skipped.
        """
        self._derive_tables()
        reader = self._folder.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(list(paths)).select(
            "path", "length", "_metadata.file_path"
        )
        changed_df = files_df.join(self._progress(), "file_path", "left").where(
            "NOT length <=> read_to"
        )
        for files in batched(
            OrderedRows(changed_df.select("path"), "path"), FILES_PER_LOAD
        ):
            self._store_lines([file.path for file in files], finished)
            self._derive_tables()

    def account(self) -> DataFrame:
        """Count total, dropped, valid and invalid lines per file name. Headers and empty lines are dropped."""
        valid_df = (
            self._records.read()
            .union(self._accuracies.read())
            .selectExpr("*", "1 AS valid")
        )
        n_lines = F.sum("n_lines")
        n_valid = F.count("valid")
        n_invalid = F.count("line_no")
        return (
            union_all([self._files.read(), self.invalid.read(), valid_df])
            .groupBy("file_name")
            .agg(
                n_lines.alias("n_lines"),
                (n_lines - n_valid - n_invalid).alias("n_dropped"),
                n_valid.alias("n_valid"),
                n_invalid.alias("n_invalid"),
                F.min("line_no").alias("first_invalid"),
            )
        )

    def _progress(self) -> DataFrame:
        """Return each file's loaded line count and its size when it was last fully read."""
        agg_exprs = F.sum("n_lines").alias("n_loaded"), F.max("read_to").alias(
            "read_to"
        )
        return self._files.read().groupBy("file_path").agg(*agg_exprs)

    def _store_lines(self, paths: list[str], finished: bool) -> None:
        """Store new raw lines, numbering them per file block so large files are processed in parallel."""
        escaped_paths = [re.sub(r"([*?\[\]{}\\])", r"\\\1", path) for path in paths]
        lines_df = self._folder.spark.read.text(escaped_paths, lineSep="\n").selectExpr(
            *(f"_metadata.file_{field}" for field in ("path", "size", "block_start")),
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "monotonically_increasing_id() AS seat",
            "value AS payload",
        )
        file_window = Window.partitionBy("file_path")
        block_keys = ["file_path", "file_block_start"]
        unread_bytes = F.col("file_size") - F.sum("n_bytes").over(file_window)
        is_complete = unread_bytes.isin(0, _BYTE_ORDER_MARK_BYTES) | F.lit(finished)
        last_line_no = F.sum("n").over(file_window.orderBy("file_block_start"))
        with self._folder.scratch() as staging_dir:
            staging_dir.publish_parquet("lines", lines_df)
            lines_df = (staging_dir / "lines").read_parquet(lines_df.schema)
            blocks_df = broadcast_if_small(
                lines_df.groupBy(*block_keys, "file_size")
                .agg(
                    F.count("*").alias("n"),
                    F.max("seat").alias("last_seat"),
                    F.sum(F.octet_length("payload") + 1).alias("n_bytes"),
                )
                .select(
                    *block_keys,
                    (last_line_no - F.col("last_seat")).alias("shift"),
                    (F.sum("n").over(file_window) - (~is_complete).cast("int")).alias(
                        "n_complete"
                    ),
                    F.when(is_complete, F.col("file_size")).alias("read_to"),
                )
                .join(self._progress().drop("read_to"), "file_path", "left")
            )
            if (
                n_incomplete := blocks_df.where("read_to IS NULL")
                .select("file_path")
                .distinct()
                .count()
            ):
                _log.warning(
                    "%d files end without a line feed; their last lines wait",
                    n_incomplete,
                )
            numbered_df = lines_df.join(blocks_df, block_keys).withColumn(
                "line_no", F.expr("seat + shift")
            )
            new_df = numbered_df.where(
                "line_no BETWEEN coalesce(n_loaded, 0) + 1 AND n_complete"
            )
            self._lines.append(
                new_df.select(*_LINE_POSITION_COLUMNS, "payload", "read_to"),
                self._lines.next_part(),
            )

    def _derive_tables(self) -> None:
        for part in range(self._files.next_part(), self._lines.next_part()):
            lines_df = self._lines.read(f"part = {part}")
            records_df = read_archive(lines_df.where(_IS_ARCHIVE))
            accuracies_df = with_accuracies(lines_df.where(f"NOT {_IS_ARCHIVE}"))
            valid_records_df = records_df.where("reason IS NULL").selectExpr(
                "xxhash64(file_path, line_no) AS record_id",
                f"{part * _BATCHES_PER_LOAD} + (line_no - 1) DIV {self._batch_size} AS batch_id",
                *LABELLED.fields,
                *_LINE_POSITION_COLUMNS,
            )
            valid_accuracies_df = accuracies_df.where("is_valid").selectExpr(
                "xxhash64(file_path) AS run_id",
                "int(line_no) AS line_no",
                f"{self._batch_size} AS batch_size",
                "payload",
                *MODELS,
                "file_path",
                "file_name",
            )
            invalid_dfs = [
                records_df.where("reason IS NOT NULL").select(
                    *_LINE_POSITION_COLUMNS, "raw_text"
                ),
                accuracies_df.where("NOT is_valid").selectExpr(
                    *_LINE_POSITION_COLUMNS, "payload AS raw_text"
                ),
            ]
            agg_exprs = F.count("*").alias("n_lines"), F.max("read_to").alias("read_to")
            self._records.append(valid_records_df, part)
            self._accuracies.append(valid_accuracies_df, part)
            self.invalid.append(union_all(invalid_dfs), part)
            self._files.append(
                lines_df.groupBy("file_path", "file_name").agg(*agg_exprs), part
            )
