"""Start, schedule and stop streaming queries."""

import math
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blotterflow.errors import BadSetting
from blotterflow.sinks.paths import SharedPath
from blotterflow.sources.lines import Source

_CHECKPOINT = "checkpoint"
_POLL_SECONDS = 0.1

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Schedule:
    """Trigger every ``interval`` seconds until ``time_limit`` seconds have passed.

    Without an interval, process all available data and stop. Without a limit, run until stopped.
    """

    interval: float | None = None
    time_limit: float | None = None

    def start(self, writer: DataStreamWriter, checkpoint: SharedPath) -> StreamingQuery:
        writer = writer.option("checkpointLocation", str(checkpoint))
        if self.interval is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{int(self.interval * 1000)} milliseconds"
        ).start()


AVAILABLE_NOW = Schedule()
LIVE_TRAINING = Schedule(interval=3, time_limit=110)
LIVE_SCORING = Schedule(interval=3, time_limit=115)


class Consumer:
    """Processes a stream one trigger at a time, with its checkpoint and output in one folder.

    Spark retries a trigger that did not complete, so :meth:`consume` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, folder: SharedPath):
        self.folder = folder

    def consume(self, df: DataFrame, trigger_no: int) -> None:
        raise NotImplementedError

    def first_trigger_no(self) -> int:
        """Return a new checkpoint's first trigger number, chosen not to collide with old output."""
        return 0

    def run(self, source: Source, schedule: Schedule = AVAILABLE_NOW) -> None:
        """Consume ``source``, resuming from where the last run in this folder stopped.

        The run ends at the schedule's time limit, or when a stored source is exhausted.
        """
        self._run(source, schedule, self.consume)

    def running(
        self, source: Source, schedule: Schedule
    ) -> AbstractContextManager[StreamingQuery]:
        """Consume ``source`` in the background for the duration of a ``with`` block."""
        return self._running(source, schedule, self.consume)

    def _run(self, source: Source, schedule: Schedule, handler: BatchHandler) -> None:
        with self._running(source, schedule, handler) as query:
            timeout = schedule.time_limit or math.inf
            await_condition(
                query, lambda: source.is_stored and _is_idle(query), timeout
            )

    @contextmanager
    def _running(
        self, source: Source, schedule: Schedule, handler: BatchHandler
    ) -> Iterator[StreamingQuery]:
        checkpoint = self._checkpoint_for(source)
        checkpoint.publish_text("first_trigger_no", str(self.first_trigger_no()))
        start_no = int((checkpoint / "first_trigger_no").read_text())
        errors = []

        def on_trigger(df: DataFrame, epoch_id: int) -> None:
            try:
                received = source.on_receipt(
                    _rebind_to_session(df, self.folder.spark), start_no + epoch_id
                )
                handler(received, start_no + epoch_id)
            except Exception as exc:
                errors.append(exc)
                raise

        writer = source.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            on_trigger
        )
        query = schedule.start(writer, checkpoint)
        try:
            yield query
            _await_current_trigger(query)
        except StreamingQueryException:
            if errors:
                raise errors[0] from None
            raise
        finally:
            query.stop()

    def _checkpoint_for(self, source: Source) -> SharedPath:
        """Return the persistent checkpoint path, or a unique one for a non-replayable source."""
        if source.can_replay:
            return self.folder / _CHECKPOINT
        self.require_own_numbering()
        return self.folder / f"checkpoint-{uuid.uuid4().hex}"

    def require_own_numbering(self) -> None:
        """Raise if this folder already holds the checkpoint of a resumable stream.

        On resuming, that stream would mistake output written under its next trigger numbers for
        its own and skip the corresponding input.
        """
        if (self.folder / _CHECKPOINT).exists():
            raise BadSetting(
                f"{self.folder} belongs to another source; choose a new output folder"
            )


class StagingConsumer(Consumer):
    """A consumer that needs complete batches, so it stages each trigger's rows before processing.

    When catching up on a stored table, any trigger may add rows to any batch, so the whole backlog
    is staged first and then processed once.
    """

    def stage(self, df: DataFrame, trigger_no: int) -> None:
        raise NotImplementedError

    def settle(self) -> None:
        """Update the results with all data staged by this run or an earlier one."""
        raise NotImplementedError

    def consume(self, df: DataFrame, trigger_no: int) -> None:
        self.stage(df, trigger_no)
        self.settle()

    def run(self, source: Source, schedule: Schedule = AVAILABLE_NOW) -> None:
        is_backlog = source.is_stored and schedule.interval is None
        self._run(source, schedule, self.stage if is_backlog else self.consume)
        self.settle()


def _is_idle(query: StreamingQuery) -> bool:
    """Return whether the last poll of the source found no new data."""
    status = query.status
    return status["message"].startswith("Waiting") and not status["isDataAvailable"]


def _rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a trigger's DataFrame to the ``spark`` session.

    Every streaming query runs in a cloned session, which starts and keeps its own Python workers.
    A union inherits the session of its left side, which is empty here and gets optimized away.
    """
    null_columns = (F.lit(None).cast(dtype).alias(name) for name, dtype in df.dtypes)
    return spark.range(1).where("false").select(*null_columns).union(df)


def write_stream(
    df: DataFrame,
    folder: SharedPath,
    *partition_by: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append a stream to a table with Spark's exactly-once file sink, and read the table back."""
    table_path = folder / "table"
    writer = df.writeStream.format("parquet").partitionBy(*partition_by)
    query = schedule.start(writer.option("path", str(table_path)), folder / _CHECKPOINT)
    try:
        query.awaitTermination(schedule.time_limit)
        _await_current_trigger(query)
    finally:
        query.stop()
    return table_path.read_parquet(df.schema)


def await_condition(
    query: StreamingQuery,
    condition: Callable[[], bool],
    timeout_seconds: float = math.inf,
) -> None:
    """Wait until ``condition`` holds, the query ends or the timeout expires.

    Raises the query's exception if it fails while waiting.
    """
    deadline = time.monotonic() + timeout_seconds
    while not condition() and time.monotonic() < deadline:
        if query.awaitTermination(_POLL_SECONDS):
            return


def _await_current_trigger(query: StreamingQuery) -> None:
    """Wait, with no timeout, for the active trigger to finish, but not for any further backlog."""

    def get_last_epoch_id() -> int | None:
        progress = query.lastProgress
        return None if progress is None else progress.batchId

    def has_finished() -> bool:
        return (
            not query.status["isTriggerActive"]
            or get_last_epoch_id() != initial_epoch_id
        )

    initial_epoch_id = get_last_epoch_id()
    await_condition(query, has_finished)
    if query.exception() is not None:
        raise query.exception()
