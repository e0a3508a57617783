"""A consumer that persists raw input, so that lines from a socket can be replayed later."""

from pyspark.sql import DataFrame

from blotterflow.operators.envelopes import count_lines_and_records
from blotterflow.sinks.paths import SharedPath
from blotterflow.sinks.tables import AppendTable
from blotterflow.sources.lines import LINES_DDL
from blotterflow.streaming.runner import Consumer


class LineReceiver(Consumer):
    """Stores each trigger's lines as one batch, with their ids and arrival timestamps."""

    def __init__(self, folder: SharedPath):
        super().__init__(folder)
        self.table = AppendTable(folder / "lines", LINES_DDL)

    def first_trigger_no(self) -> int:
        return self.table.next_part()

    def consume(self, lines: DataFrame, trigger_no: int) -> None:
        self.table.append(lines, trigger_no)

    def summary(self) -> DataFrame:
        """Return the number of lines, malformed lines and records per batch."""
        return count_lines_and_records(self.table.read(), "batch_id")
