"""Streaming line sources: a socket, a folder of text files, or a stored table with line IDs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from blotterflow.frames import repartition_if_needed

LINES_DDL = "line_id bigint, batch_id bigint, received_at timestamp_ntz, payload string"

DEFAULT_HOST = "localhost"
DEFAULT_PORT = 6100

_LINES_PER_RUN = 256


@dataclass(frozen=True)
class Source:
    """A streaming DataFrame and the metadata a job needs to consume it.

    ``on_receipt`` preprocesses each micro-batch, given its trigger number. ``can_replay`` indicates
    whether the source can redeliver the same rows after a failure. ``is_stored`` marks a source
    backed by a table: it is bounded, and any trigger may contain rows for any batch.
    """

    stream: DataFrame
    on_receipt: Callable[[DataFrame, int], DataFrame] = lambda df, _trigger_no: df
    can_replay: bool = True
    is_stored: bool = False


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader that accepts files of any age. By default Spark skips those over a week old."""
    return spark.readStream.option("maxFileAge", "36500d")


def stored_line_source(lines_df: DataFrame) -> Source:
    """Create a source from stored lines, which already have line and batch IDs.

    The data is compressed, so a single file split can take seconds to parse. Small triggers are
    therefore repartitioned, in chunks of consecutive lines so that writing by batch creates few files.
    """
    chunk_id = F.expr(f"line_id DIV {_LINES_PER_RUN}")
    return Source(
        lines_df,
        lambda df, _trigger_no: repartition_if_needed(df, chunk_id),
        is_stored=True,
    )


def _assign_line_ids(text: DataFrame, trigger_no: int) -> DataFrame:
    """Assign a trigger's raw lines to one batch, with line IDs that are unique within that batch."""
    return text.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.lit(trigger_no).cast("bigint").alias("batch_id"),
        "received_at",
        F.col("value").alias("payload"),
    )


def raw_line_source(text: DataFrame, can_replay: bool = True) -> Source:
    """Create a source from a stream of ``value`` strings, adding IDs and timestamps on arrival."""
    utc_now = "timestampadd(MICROSECOND, unix_micros(current_timestamp()), TIMESTAMP_NTZ '1970-01-01')"
    return Source(
        text.selectExpr("value", f"{utc_now} AS received_at"),
        _assign_line_ids,
        can_replay,
    )


def socket_line_source(
    spark: SparkSession, host: str = DEFAULT_HOST, port: int = DEFAULT_PORT
) -> Source:
    """Stream lines from a TCP socket, one batch per trigger.

    A socket is a single connection with no replay, so in-flight lines are lost if the job fails.
    Use a folder source for high throughput and exactly-once results.
    """
    text = spark.readStream.format("socket").options(host=host, port=port).load()
    return raw_line_source(text, can_replay=False)


def folder_line_source(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None
) -> Source:
    """Stream lines from text files moved into ``folder``, one batch per trigger."""
    reader = file_stream_reader(spark).option("recursiveFileLookup", True)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return raw_line_source(reader.text(folder))
