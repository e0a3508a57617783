"""Previews of the first rows of each batch, for manual inspection."""

import logging
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from blotterflow.frames import OrderedRows
from blotterflow.operators.ordering import top_n_per_group
from blotterflow.schema import STREAM_KEY
from blotterflow.sinks.batch_log import BatchLog
from blotterflow.sinks.paths import SharedPath

NUM_PREVIEW_ROWS = 20

_log = logging.getLogger(__name__)


class PreviewLog(BatchLog):
    """Stores and logs selected columns of each batch's first ``NUM_PREVIEW_ROWS`` records."""

    def __init__(self, folder: SharedPath, ddl: str):
        super().__init__(folder, ddl)
        self._columns = StructType.fromDDL(ddl).names

    def take(self, records: DataFrame) -> None:
        top_records = top_n_per_group(records, NUM_PREVIEW_ROWS, "batch_id", STREAM_KEY)
        sort_cols = ("batch_id", "row_no")
        preview_rows = OrderedRows(
            top_records.selectExpr(*sort_cols, *self._columns), *sort_cols
        )
        for batch_id, rows in groupby(preview_rows, lambda row: row.batch_id):
            text = self.enter(batch_id, (row[2:] for row in rows))
            _log.info("batch %d: first records\n%s\n%s", batch_id, self.header, text)
