"""CLI tests using a file stream source. For the socket source, only the configuration is tested."""

import os
import time
from dataclasses import replace
from pathlib import Path
from threading import Event
from types import SimpleNamespace

import numpy as np
import pytest

from blotterflow.cli import build_parser, main, read_vocabularies, build_stream_settings
from blotterflow.errors import BadSetting
from blotterflow.plans.catalog import JOBS
from blotterflow.plans.live import socket_micro_batch_run
from blotterflow.schema import LABELLED, UNLABELLED
from blotterflow.sinks.model_store import ModelStore
from blotterflow.sources.dataset import Dataset
from blotterflow.sources.lines import folder_line_source
from blotterflow.streaming.receiver import LineReceiver
from blotterflow.streaming.runner import Schedule
from blotterflow.streaming.scorer import StreamScorer, make_latest_model_scorer
from blotterflow.streaming.trainer import StreamTrainer
from blotterflow.threads import run_in_parallel
from tests import brute_force, town
from tests.compare import assert_same_rows


def publish_input_file(input_dir, *lines: str) -> None:
    """Atomically add a file of lines to the input directory, with the latest modification time."""
    input_dir.mkdir(exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    temp_file = input_dir.with_suffix(".draft")
    temp_file.write_text("".join(f"{line}\n" for line in lines))
    os.utime(temp_file, (1_700_000_000 + file_index,) * 2)
    temp_file.rename(input_dir / f"{file_index}.jsonl")


def reports(count: int) -> list[dict]:
    rng = np.random.default_rng(count)
    return [town.generate_report(rng, id=str(n)) for n in range(count)]


@pytest.mark.parametrize(("command", "time_limit"), [("train", 110), ("score", 115)])
def test_streaming_commands_default_to_local_socket(spark, capsys, command, time_limit):
    args = build_parser().parse_args([command, "--models", "m", "--output", "o"])
    source, schedule = build_stream_settings(spark, args)
    source.stream.explain()

    assert args.socket == ("localhost", 6100)
    assert "socket" in capsys.readouterr().out
    assert not source.can_replay
    assert schedule == Schedule(interval=3, time_limit=time_limit)


def test_train_and_score_share_only_model_directory(spark, odd_dir, folder, tmp_path):
    def run_command(command: str, *extra_args: str) -> int:
        paths = {"folder": f"to-{command}", "output": command, "models": "models"}
        path_args = [f"--{option}={tmp_path / name}" for option, name in paths.items()]
        return main(
            [command, "--catch-up", "--files-per-batch=1", *path_args, *extra_args]
        )

    publish_input_file(
        tmp_path / "to-score", town.build_envelope(reports(30), UNLABELLED)
    )
    assert run_command("score") == 1

    train_args = (
        f"--vocabularies={odd_dir}/vocabularies.parquet",
        "--holdout-percent=10",
    )
    publish_input_file(
        tmp_path / "to-train",
        town.build_envelope(reports(60)),
        town.build_envelope(reports(40)),
    )
    publish_input_file(tmp_path / "to-train", "{}", "cut off")
    assert run_command("train", *train_args) == 0
    publish_input_file(tmp_path / "to-train", town.build_envelope(reports(50)))
    assert run_command("train", *train_args) == 0
    history_df = StreamTrainer(folder / "train", town.VOCABULARIES).history.read()
    assert_same_rows(
        history_df.select("batch_id", "n_train", "n_holdout"), [(0, 90, 10), (2, 45, 5)]
    )

    assert run_command("score") == 0
    predictions_df = spark.read.parquet(str(tmp_path / "score" / "predictions"))
    expected = [(report["id"], 2, report["category"]) for report in reports(30)]
    assert_same_rows(predictions_df.select("id", "version_id", "nb"), expected)
    [preview_path] = tmp_path.glob("score/previews/batch-*.csv")
    assert len(preview_path.read_text().splitlines()) == 20


def test_trainer_logs_progress_and_fails_on_mismatched_vocabulary(
    spark, odd_dir, tmp_path, caplog
):
    def run_train(name: str, *extra_args: str) -> int:
        path_args = [
            f"--{option}={tmp_path / name / option}" for option in ("output", "models")
        ]
        return main(
            [
                "train",
                "--catch-up",
                f"--folder={tmp_path / 'inbox'}",
                *path_args,
                *extra_args,
            ]
        )

    publish_input_file(tmp_path / "inbox", town.build_envelope(reports(30)), "cut off")
    assert run_train("built-in") == 1
    assert "0 usable, rejected {'broken_line': 1, 'bad_category': 30}" in caplog.text
    assert '"LOST KITE"' in caplog.text

    caplog.clear()
    assert run_train("own", f"--vocabularies={odd_dir}/vocabularies.parquet") == 0
    assert (
        "model_name,class_code,name,support,n_predicted,precision,recall,f1"
        in caplog.text
    )
    assert caplog.text.count('"weighted"') == 4


def test_running_scorer_loads_new_model_version(spark, odd_dir, folder, tmp_path):
    snapshot = Dataset(spark, odd_dir).snapshot()
    input_dir = tmp_path / "inbox"
    ModelStore(folder / "models").publish(snapshot)
    publish_input_file(input_dir, town.build_envelope(reports(1), UNLABELLED))
    scorer = StreamScorer(
        folder, make_latest_model_scorer(ModelStore(folder / "models")), preview=False
    )

    with scorer.running(
        folder_line_source(spark, str(input_dir)), Schedule(interval=0.1)
    ) as query:
        query.processAllAvailable()
        ModelStore(folder / "models").publish(replace(snapshot, version=12))
        publish_input_file(input_dir, town.build_envelope(reports(1), UNLABELLED))
        query.processAllAvailable()
    assert_same_rows(
        scorer.predictions().select("batch_id", "version_id"), [(0, 10), (1, 12)]
    )


def test_receiver_stops_at_time_limit(spark, folder, tmp_path):
    publish_input_file(
        tmp_path / "inbox", town.build_envelope(reports(3), LABELLED), "cut off"
    )
    args = [f"--folder={tmp_path / 'inbox'}", f"--output={folder}", "--time-limit=4"]
    assert main(["receive", *args]) == 0
    assert not spark.streams.active
    assert_same_rows(LineReceiver(folder).summary(), [(0, 2, 1, 3)])


def test_backlog_processing_stops_at_time_limit_and_resumes(spark, folder, tmp_path):
    class SlowReceiver(LineReceiver):
        def consume(self, lines_df, trigger_no):
            time.sleep(1)
            super().consume(lines_df, trigger_no)

    for count in range(6):
        publish_input_file(tmp_path / "inbox", town.build_envelope(reports(count)))
    source = folder_line_source(spark, str(tmp_path / "inbox"), files_per_trigger=1)
    SlowReceiver(folder).run(source, Schedule(interval=0.1, time_limit=1))
    assert len(LineReceiver(folder).table.parts()) < 6

    LineReceiver(folder).run(source)
    assert_same_rows(LineReceiver(folder).summary(), [(n, 1, 0, n) for n in range(6)])


def test_in_flight_micro_batch_completes_after_time_limit(
    spark, folder, tmp_path, monkeypatch
):
    batch_started = Event()

    class SlowReceiver(LineReceiver):
        def consume(self, lines_df, trigger_no):
            batch_started.set()
            time.sleep(1)
            super().consume(lines_df, trigger_no)

    fake_time = SimpleNamespace(
        monotonic=lambda: batch_started.is_set() * 3_600 * time.monotonic()
    )
    monkeypatch.setattr("blotterflow.streaming.runner.time", fake_time)
    publish_input_file(tmp_path / "inbox", "{}")
    SlowReceiver(folder).run(
        folder_line_source(spark, str(tmp_path / "inbox")), Schedule(0.1, 1)
    )
    assert LineReceiver(folder).table.parts() == [0]


def test_lines_are_batched_by_trigger_interval_until_time_limit(
    spark, empty_dir, folder, tmp_path
):
    def publish_batches() -> None:
        for batch_id in range(3):
            publish_input_file(
                tmp_path / "inbox", *[town.build_envelope(reports(2))] * (batch_id + 1)
            )
            while batch_id not in LineReceiver(folder / "train").table.parts():
                assert time.monotonic() < start_time + 60
                time.sleep(0.1)

    (tmp_path / "inbox").mkdir()
    sources = {"train": str(tmp_path / "inbox")}
    start_time = time.monotonic()
    schedules = dict.fromkeys(["train", "score"], Schedule(interval=0.5, time_limit=15))
    summary_df, _ = run_in_parallel(
        spark,
        lambda: socket_micro_batch_run(
            spark, empty_dir, str(folder), sources, schedules
        ),
        publish_batches,
    )
    assert time.monotonic() >= start_time + 15
    assert not spark.streams.active
    assert_same_rows(summary_df, [("train", n, n + 1, 0, 2 * n + 2) for n in range(3)])


def test_new_file_with_old_modification_time_is_not_skipped(spark, folder, tmp_path):
    publish_input_file(tmp_path / "inbox", "{}")
    source = folder_line_source(spark, str(tmp_path / "inbox"))
    LineReceiver(folder).run(source)
    publish_input_file(tmp_path / "inbox", "{}", "{}")
    os.utime(tmp_path / "inbox" / "1.jsonl", (1_000_000_000,) * 2)
    LineReceiver(folder).run(source)
    assert_same_rows(LineReceiver(folder).summary(), [(0, 1, 0, 0), (1, 2, 0, 0)])


def test_non_replayable_source_never_reuses_batch_id(spark, folder, tmp_path):
    publish_input_file(tmp_path / "inbox", "{}")
    replayable = folder_line_source(spark, str(tmp_path / "inbox"))
    non_replayable = replace(replayable, can_replay=False)
    for source in (non_replayable, non_replayable, replayable):
        LineReceiver(folder).run(source)
    assert LineReceiver(folder).table.parts() == [0, 1, 2]
    with pytest.raises(BadSetting, match="another source"):
        LineReceiver(folder).run(non_replayable)


def test_receives_all_stored_lines_from_both_streams(spark, data_dir):
    expected = []
    for source in ("train", "score"):
        lines = brute_force.table(data_dir, f"{source}_lines")
        envelopes = [brute_force.parse_members(line["payload"]) for line in lines]
        n_records = sum(len(envelope or []) for envelope in envelopes)
        expected.append((source, 0, len(lines), envelopes.count(None), n_records))
    assert_same_rows(socket_micro_batch_run(spark, data_dir), expected)


def test_jobs_are_listed_and_run_by_name(spark, odd_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )

    output_path = str(tmp_path / "result")
    assert main(["run", "unknown_terms", "--data", odd_dir, "--save", output_path]) == 0
    assert_same_rows(
        spark.read.parquet(output_path), JOBS["unknown_terms"](spark, odd_dir).collect()
    )


def test_read_vocabularies_returns_latest_fitted_version(spark, odd_dir, tmp_path):
    record = reports(1)[0] | {"record_id": 1, "batch_id": 0}
    for data_dir in (
        odd_dir,
        town.write_tables(tmp_path / "data", labelled_records=[record]),
    ):
        JOBS["fit_vocabularies"](spark, data_dir, str(tmp_path))
    vocabularies = read_vocabularies(spark, str(tmp_path / "vocabularies"))
    assert (vocabularies.category, vocabularies.district) == (
        (record["category"],),
        (record["district"],),
    )


def test_rejects_directory_option_unsupported_by_job(odd_dir, capsys):
    assert main(["run", "calendar_parts", "--data", odd_dir, "--models", "models"]) == 1
    assert "takes no model folder" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []
