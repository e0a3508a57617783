"""Per-batch data quality logging for trainer input, so that invalid records do not go unnoticed."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotterflow.errors import NoValidRecordsError
from blotterflow.frames import OrderedRows
from blotterflow.models.vocabularies import Vocabularies
from blotterflow.operators.envelopes import BROKEN_LINE, EMPTY_LINE, MALFORMED_RECORD
from blotterflow.operators.features import featurize
from blotterflow.schema import CODED_FIELDS, FEATURES, FEATURES_DDL, LABELLED
from blotterflow.sinks.batch_log import BatchLog
from blotterflow.sinks.paths import SharedPath
from blotterflow.sinks.tables import ANY_OUTCOME, BatchTable
from blotterflow.streaming.previews import PreviewLog
from blotterflow.threads import run_in_parallel

REJECT_COUNTS = {
    "n_broken": BROKEN_LINE,
    "n_malformed": MALFORMED_RECORD,
    **{
        f"n_bad_{field}": f"bad_{field}"
        for field in ("time", *CODED_FIELDS, "coordinates")
    },
}

_CODE_COLUMN_BY_FIELD = {
    "category": "label",
    "weekday": "weekday",
    "district": "district",
}
_STORED_DDL = (
    f"batch_id bigint, line_id bigint, record_no int, reason string, label int, {FEATURES_DDL}, "
    + ", ".join(f"unknown_{field} string" for field in CODED_FIELDS)
)
_PREVIEW_DDL = ", ".join(
    [
        *(f"{field} string" for field in CODED_FIELDS),
        *(f"{feature} double" for feature in FEATURES if feature not in CODED_FIELDS),
        "n_unknown int",
    ]
)

_log = logging.getLogger(__name__)


def validate_records(records_df: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Featurize labelled records, keeping out-of-vocabulary terms in ``unknown_<field>`` columns."""
    with_raw_terms_df = records_df.selectExpr(
        "*", *(f"{field} AS unknown_{field}" for field in CODED_FIELDS)
    )
    unknown_columns = {
        f"unknown_{field}": F.expr(f"if({code_column} IS NULL, unknown_{field}, NULL)")
        for field, code_column in _CODE_COLUMN_BY_FIELD.items()
    }
    return featurize(with_raw_terms_df, vocabularies, LABELLED).withColumns(
        unknown_columns
    )


class IntakeLog:
    """Stores and logs each batch's reject ``counts`` by reason, and its ``previews``.

    A preview holds the first well-formed records, valid or not, showing known terms as their codes
    and out-of-vocabulary terms as their raw values.
    """

    def __init__(self, folder: SharedPath):
        count_columns = (*REJECT_COUNTS, "n_usable")
        self.counts = BatchLog(
            folder / "intake", ", ".join(f"{name} bigint" for name in count_columns)
        )
        self.previews = PreviewLog(folder / "previews", _PREVIEW_DDL)
        self._n_batches = self._n_usable = 0

    def take(self, table: BatchTable, batch_ids: list[int]) -> None:
        """Log counts and previews for the given batches of a table of :func:`validate_records` output."""
        df = table.read_batches(_STORED_DDL, batch_ids, ANY_OUTCOME)
        run_in_parallel(
            df.sparkSession, lambda: self._count(df), lambda: self._preview(df)
        )

    def require_usable(self) -> None:
        """Raise ``NoValidRecordsError`` if this run has logged batches but no valid records."""
        if self._n_batches and not self._n_usable:
            raise NoValidRecordsError(
                "lines came, but no record was usable; are the code lists right?"
            )

    def _count(self, df: DataFrame) -> None:
        reject_exprs = (
            f"count_if(reason = '{reason}') AS {name}"
            for name, reason in REJECT_COUNTS.items()
        )
        agg_exprs = map(F.expr, [*reject_exprs, "count_if(reason IS NULL) AS n_usable"])
        for batch in OrderedRows(df.groupBy("batch_id").agg(*agg_exprs), "batch_id"):
            self.counts.enter(batch.batch_id, [batch[1:]])
            self._n_batches, self._n_usable = (
                self._n_batches + 1,
                self._n_usable + batch.n_usable,
            )
            counts_by_reason = {
                reason: batch[name]
                for name, reason in REJECT_COUNTS.items()
                if batch[name]
            }
            _log.info(
                "batch %d: %d usable, rejected %s",
                batch.batch_id,
                batch.n_usable,
                counts_by_reason,
            )

    def _preview(self, df: DataFrame) -> None:
        is_unparseable = F.col("reason").isin(BROKEN_LINE, EMPTY_LINE, MALFORMED_RECORD)
        display_columns = {
            field: F.expr(f"coalesce(string(int({code_column})), unknown_{field})")
            for field, code_column in _CODE_COLUMN_BY_FIELD.items()
        }
        n_unknown = F.expr(
            " + ".join(
                f"int(unknown_{field} IS NOT NULL)" for field in _CODE_COLUMN_BY_FIELD
            )
        )
        records_df = df.where(F.isnull("reason") | ~is_unparseable)
        self.previews.take(
            records_df.withColumns({**display_columns, "n_unknown": n_unknown})
        )
