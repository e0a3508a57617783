"""Storage for small per-batch results, such as accuracies and previews, and their partial totals."""

import csv
import io
import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from blotterflow.sinks.paths import SharedPath


class BatchLog:
    """A headerless CSV log with one file per batch.

    Object stores do not support appends, and a row appended by a failed batch would be
    indistinguishable from the one written on retry. The first column is always the batch id.
    """

    def __init__(self, folder: SharedPath, ddl: str):
        self._folder = folder
        self._schema = StructType.fromDDL(f"batch_id bigint, {ddl}")

    def batch_ids(self) -> list[int]:
        return self._folder.numbers("batch-", ".csv")

    @property
    def header(self) -> str:
        return ",".join(self._schema.names)

    def enter(self, batch_id: int, rows: Iterable[Sequence]) -> str:
        """Write a batch's rows and return the CSV text, archiving any existing file that differs."""
        buffer = io.StringIO()
        file_name = self._name(batch_id)
        writer = csv.writer(buffer, lineterminator="\n", quoting=csv.QUOTE_STRINGS)
        writer.writerows((batch_id, *row) for row in rows)
        text = buffer.getvalue()
        if (
            not self._folder.publish_text(file_name, text)
            and (self._folder / file_name).read_text() != text
        ):
            self._folder.retire(file_name)
            self._folder.publish_text(file_name, text)
        return text

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the rows of all batches, or only those of ``batch_id`` if given."""
        self._folder.make_folder()
        path = self._folder if batch_id is None else self._folder / self._name(batch_id)
        reader = self._folder.spark.read.schema(self._schema)
        return reader.csv(
            str(path), escape='"', multiLine=True, lineSep="\n", mode="FAILFAST"
        )

    @staticmethod
    def _name(batch_id: int) -> str:
        return f"batch-{batch_id:010d}.csv"


class PartialTotals:
    """Partial aggregates keyed by batch and trigger. Replaying a trigger is a no-op."""

    def __init__(self, folder: SharedPath):
        self._folder = folder

    def batch_ids(self) -> list[int]:
        return self._folder.numbers("batch-")

    def next_number(self) -> int:
        """Return a number greater than every stored batch id and trigger number."""
        trigger_nos = (self._folder / "batch-*").numbers("trigger-", ".json")
        return max([*self.batch_ids(), *trigger_nos], default=-1) + 1

    def add(self, batch_id: int, trigger_no: int, totals: Sequence) -> None:
        batch_folder = self._folder / f"batch-{batch_id}"
        batch_folder.publish_text(f"trigger-{trigger_no}.json", json.dumps(totals))

    def of(self, batch_id: int) -> list[list]:
        batch_folder = self._folder / f"batch-{batch_id}"
        file_names = (
            f"trigger-{trigger_no}.json"
            for trigger_no in batch_folder.numbers("trigger-", ".json")
        )
        return [
            json.loads((batch_folder / file_name).read_text())
            for file_name in file_names
        ]
