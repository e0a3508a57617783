"""Jobs that run two streams concurrently, as in a live deployment."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from blotterflow.frames import union_by_source
from blotterflow.schema import LABELLED, UNLABELLED, Layout
from blotterflow.sinks.model_store import ModelStore
from blotterflow.sinks.paths import resolve_output_folder
from blotterflow.sources.dataset import Dataset
from blotterflow.sources.lines import (
    Source,
    raw_line_source,
    folder_line_source,
    socket_line_source,
)
from blotterflow.streaming.receiver import LineReceiver
from blotterflow.streaming.runner import LIVE_SCORING, LIVE_TRAINING, Schedule
from blotterflow.streaming.scorer import BacklogScorer, make_latest_model_scorer
from blotterflow.streaming.trainer import StreamTrainer
from blotterflow.threads import run_in_parallel

_LIVE_SCHEDULES = {LABELLED.source: LIVE_TRAINING, UNLABELLED.source: LIVE_SCORING}
_POLL_SECONDS = 0.1


def concurrent_train_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and score concurrently on a shared model store, scoring with the latest version.

    Scoring starts as soon as the first snapshot is committed. The version used for a batch depends
    on the trainer's progress, so every prediction includes its ``version_id``.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    trainer = StreamTrainer(
        folder / "trainer", data.vocabularies, model_folder=folder / "models"
    )
    store = ModelStore(folder / "models")
    training_done = Event()

    def train() -> None:
        try:
            trainer.run(data.line_source(LABELLED))
        finally:
            training_done.set()

    def score() -> DataFrame:
        while not store.versions() and not training_done.wait(_POLL_SECONDS):
            continue
        scorer = BacklogScorer(
            folder / "scorer", make_latest_model_scorer(store), preview=False
        )
        scorer.run(data.line_source(UNLABELLED))
        return scorer.predictions()

    return run_in_parallel(spark, train, score)[1]


def socket_micro_batch_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    senders: Mapping[str, tuple[str, int] | str] | None = None,
    schedules: Mapping[str, Schedule] = _LIVE_SCHEDULES,
) -> DataFrame:
    """Ingest both streams in 3-second processing-time micro-batches and return received counts.

    ``senders`` maps "train", "score" or both to a source: the host and port of a TCP sender, or a
    folder that text files are moved into. A stream with no sender replays its stored payloads as
    newly arrived raw text. By default, each stream stops after its timeout (110 or 115 seconds) or
    when its input is exhausted.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)

    def resolve_source(layout: Layout) -> Source:
        match (senders or {}).get(layout.source):
            case (host, port):
                return socket_line_source(spark, host, port)
            case str(input_dir):
                return folder_line_source(spark, input_dir)
        payloads_df = data.line_source(layout).stream.selectExpr("payload AS value")
        return replace(raw_line_source(payloads_df), is_stored=True)

    def receive(layout: Layout) -> tuple[str, DataFrame]:
        receiver = LineReceiver(folder / layout.source)
        receiver.run(resolve_source(layout), schedules[layout.source])
        return layout.source, receiver.summary()

    tasks = (partial(receive, layout) for layout in (LABELLED, UNLABELLED))
    return union_by_source(dict(run_in_parallel(spark, *tasks)))
