"""Train on, score or store a live stream of incident reports, or run a job on stored tables."""

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from blotterflow.errors import BadSetting, BlotterflowError
from blotterflow.models.default_codes import DEFAULT_VOCABULARIES
from blotterflow.models.vocabularies import Vocabularies
from blotterflow.operators.learners import Recipe
from blotterflow.plans.catalog import JOBS, get_job_description, job_has_parameter
from blotterflow.session import get_session
from blotterflow.sinks.model_store import ModelStore
from blotterflow.sinks.paths import SharedPath
from blotterflow.sinks.tables import VersionedTable
from blotterflow.sources.dataset import TABLE_SCHEMAS
from blotterflow.sources.lines import (
    DEFAULT_HOST,
    DEFAULT_PORT,
    Source,
    folder_line_source,
    socket_line_source,
)
from blotterflow.sources.plain_files import DEFAULT_BATCH_SIZE, RawFileTables
from blotterflow.streaming.receiver import LineReceiver
from blotterflow.streaming.runner import (
    AVAILABLE_NOW,
    LIVE_SCORING,
    LIVE_TRAINING,
    Schedule,
)
from blotterflow.streaming.scorer import StreamScorer, make_latest_model_scorer
from blotterflow.streaming.trainer import StreamTrainer

_BOOLEAN_FLAG = {"action": argparse.BooleanOptionalAction}
_TRAINING_OPTIONS = {
    "seed": (
        {"type": int},
        "fixes the holdout, the order of learning and the first centres",
    ),
    "holdout_percent": (
        {"type": int},
        "part of each batch that is tested and never learned",
    ),
    "smoothing_share": (
        {"type": float},
        "naive Bayes smoothing, as a share of the top variance",
    ),
    "sgd_penalty": ({"type": float}, "L2 penalty of hinge SGD"),
    "pac_limit": ({"type": float}, "largest step of the passive-aggressive rule"),
    "n_clusters": ({"type": int}, "number of clusters, if not one per category"),
    "standardize": (_BOOLEAN_FLAG, "scale the features for the linear models"),
    "averaged": (
        _BOOLEAN_FLAG,
        "average the linear models' weights over each batch's steps",
    ),
    "rows_per_shard": ({"type": int}, "rows that the linear models learn in sequence"),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(options)
    except BlotterflowError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blotterflow", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(command=command)
        return subparser

    train = _add_stream_options(add(_train), LIVE_TRAINING)
    train.add_argument("--models", required=True, help="folder to save the models in")
    train.add_argument(
        "--vocabularies",
        help="Parquet or .csv table of vocabulary, term and code, to replace the built-in lists",
    )
    for field in fields(Recipe):
        kind, meaning = _TRAINING_OPTIONS[field.name]
        flag = f"--{field.name.replace('_', '-')}"
        train.add_argument(flag, default=field.default, help=meaning, **kind)

    score = _add_stream_options(add(_score), LIVE_SCORING)
    score.add_argument(
        "--models", required=True, help="folder that a trainer saves its models in"
    )

    _add_stream_options(add(_receive), LIVE_TRAINING)

    load = add(_load)
    load.add_argument(
        "paths", nargs="+", metavar="PATH", help="a file, or a folder of files"
    )
    load.add_argument(
        "--output", required=True, help="folder of the tables, to use as --data"
    )
    load.add_argument(
        "--vocabularies", help="code lists to store beside the first load"
    )
    load.add_argument(
        "--batch-size", type=int, default=DEFAULT_BATCH_SIZE, help="lines per batch"
    )
    load.add_argument(
        "--finished",
        action="store_true",
        help="also take last lines that have no line feed",
    )

    run = add(_run)
    run.add_argument("job", choices=JOBS, metavar="JOB", help="see the command 'jobs'")
    run.add_argument("--data", required=True, help="folder of the stored tables")
    run.add_argument("--output", help="folder for what the job stores")
    run.add_argument(
        "--models", help="model folder to use instead of the stored models"
    )
    run.add_argument(
        "--save", help="new folder in which to save the whole result as Parquet"
    )

    add(_jobs)
    return parser


def _add_stream_options(
    parser: argparse.ArgumentParser, live: Schedule
) -> argparse.ArgumentParser:
    source = parser.add_mutually_exclusive_group()
    source.add_argument(
        "--socket",
        type=_address,
        default=f"{DEFAULT_HOST}:{DEFAULT_PORT}",
        metavar="HOST:PORT",
        help="read lines from a TCP sender",
    )
    source.add_argument(
        "--folder", help="read lines from the text files moved into a folder"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="most files of the folder in one batch"
    )
    parser.add_argument(
        "--interval", type=float, default=live.interval, help="seconds per batch"
    )
    parser.add_argument(
        "--time-limit",
        type=float,
        default=live.time_limit,
        help="seconds to run; 0 for no limit",
    )
    parser.add_argument(
        "--catch-up",
        action="store_true",
        help="consume what the folder holds at once, then stop",
    )
    parser.add_argument(
        "--output", required=True, help="folder for results and saved progress"
    )
    return parser


def _address(text: str) -> tuple[str, int]:
    host, _, port = text.rpartition(":")
    return host or DEFAULT_HOST, int(port)


def build_stream_settings(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Source, Schedule]:
    """The source and schedule that the options of a streaming command describe."""
    live = Schedule(options.interval, options.time_limit or None)
    schedule = AVAILABLE_NOW if options.catch_up else live
    if options.folder:
        return (
            folder_line_source(spark, options.folder, options.files_per_batch),
            schedule,
        )
    return socket_line_source(spark, *options.socket), schedule


def read_vocabularies(spark: SparkSession, path: str | None) -> Vocabularies:
    """The code lists in a CSV file, in a Parquet table or as last saved by a job."""
    if path is None:
        return DEFAULT_VOCABULARIES
    if path.endswith(".csv"):
        return Vocabularies.from_table(spark.read.csv(path, header=True, escape='"'))
    fitted = VersionedTable(SharedPath(spark, path))
    if fitted.version():
        return Vocabularies.from_table(fitted.read(TABLE_SCHEMAS["vocabularies"]))
    return Vocabularies.from_table(spark.read.parquet(path))


def _train(options: argparse.Namespace) -> None:
    """Train the four models on a labelled stream, testing and saving them after every batch."""
    spark = get_session()
    trainer = StreamTrainer(
        SharedPath(spark, options.output),
        read_vocabularies(spark, options.vocabularies),
        Recipe(**{name: getattr(options, name) for name in _TRAINING_OPTIONS}),
        SharedPath(spark, options.models),
    )
    trainer.run(*build_stream_settings(spark, options))
    trainer.intake.require_usable()


def _score(options: argparse.Namespace) -> None:
    """Score an unlabelled stream, each batch with the newest models that a trainer has saved."""
    spark = get_session()
    score = make_latest_model_scorer(ModelStore(SharedPath(spark, options.models)))
    StreamScorer(SharedPath(spark, options.output), score).run(
        *build_stream_settings(spark, options)
    )


def _receive(options: argparse.Namespace) -> None:
    """Store a stream's lines by batch, to train on or score them later."""
    spark = get_session()
    LineReceiver(SharedPath(spark, options.output)).run(
        *build_stream_settings(spark, options)
    )


def _load(options: argparse.Namespace) -> None:
    """Add what is new in plain labelled .csv files and accuracy files to a folder of tables."""
    spark = get_session()
    folder = SharedPath(spark, options.output)
    if options.vocabularies:
        codes = read_vocabularies(spark, options.vocabularies).to_table(spark)
        folder.publish_parquet("vocabularies.parquet", codes)
    tables = RawFileTables(folder, options.batch_size)
    tables.load(options.paths, options.finished)
    tables.account().orderBy("file_name").show(truncate=False)


def _run(options: argparse.Namespace) -> None:
    """Run a job on stored tables, and show the first rows of its result or save all of them."""
    given = {"output_dir": options.output, "model_dir": options.models}
    settings = {parameter: folder for parameter, folder in given.items() if folder}
    for parameter in settings:
        if not job_has_parameter(options.job, parameter):
            raise BadSetting(
                f"{options.job} takes no {parameter.removesuffix('_dir')} folder"
            )
    result = JOBS[options.job](get_session(), options.data, **settings)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def _jobs(_options: argparse.Namespace) -> None:
    """List the jobs."""
    for name in JOBS:
        print(f"{name:30} {get_job_description(name)}")
