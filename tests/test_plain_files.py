"""Tests for exactly-once, line-by-line ingestion of raw files. Malformed lines are synthetic."""

import pytest

from blotterflow.cli import main
from blotterflow.plans.catalog import JOBS
from blotterflow.sinks.tables import AppendTable
from blotterflow.sources.archive import HEADER
from blotterflow.sources.plain_files import RawFileTables
from tests.compare import assert_same_rows

CSV_RECORD = '2020-01-02 10:00:00,LOST KITE,"a, b",Friday,WEST,NONE,1 MAIN ST,10.5,20.5'


@pytest.fixture
def inbox(tmp_path):
    inbox = tmp_path / "inbox"
    (inbox / "older").mkdir(parents=True)
    (inbox / "a [1].csv").write_text(
        f"\ufeff{HEADER}\n{CSV_RECORD}\n\nhalf\ra line\n{CSV_RECORD}\n"
    )
    (inbox / "older" / "run.txt").write_text("0.5,0.5,0.5,0.5\r\n\n1,1,1,0.")
    (inbox / "empty.txt").touch()
    return inbox


def test_incremental_load_adds_only_new_files_and_complete_lines(folder, inbox):
    tables = RawFileTables(folder / "tables")
    expected_initial = [("a [1].csv", 5, 2, 2, 1, 4), ("run.txt", 2, 0, 1, 1, 2)]
    for _ in range(2):
        tables.load([str(inbox)])
        assert_same_rows(tables.account(), expected_initial)
    with (inbox / "older" / "run.txt").open("a") as file:
        file.write("25\nnan,1,1,1\n")
    (inbox / "b.csv").write_text(CSV_RECORD)
    tables.load([str(inbox)], finished=True)
    assert_same_rows(
        tables.account().where("file_name > 'b'"),
        [("b.csv", 1, 0, 1, 0, None), ("run.txt", 4, 0, 2, 2, 2)],
    )
    invalid_df = tables.invalid.read().select("line_no", "raw_text")
    assert_same_rows(invalid_df, [(4, "half\ra line"), (2, ""), (4, "nan,1,1,1")])


def test_line_numbers_preserve_order_across_file_splits(folder, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "long.csv").write_text("".join(f"line {n}\n" for n in range(1, 1_001)))
    tables = RawFileTables(folder / "tables")
    tables.load([str(tmp_path / "long.csv")])
    invalid_df = tables.invalid.read().select("line_no", "raw_text")
    assert_same_rows(invalid_df, [(n, f"line {n}") for n in range(1, 1_001)])


def test_interrupted_load_completes_on_retry_and_is_readable_by_jobs(
    spark, odd_dir, folder, inbox, monkeypatch
):
    def failing_append(table, df, part, original_append=AppendTable.append):
        if "raw_text" in df.columns:
            raise OSError("no room")
        original_append(table, df, part)

    tables_dir = str(folder / "tables")
    vocabularies_path = f"{odd_dir}/vocabularies.parquet"
    command = [
        "load",
        str(inbox),
        f"--output={tables_dir}",
        f"--vocabularies={vocabularies_path}",
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendTable, "append", failing_append)
        main(command)
    assert main(command) == 0
    assert {
        row.n_rows for row in JOBS["gaussian_nb_fit"](spark, tables_dir).collect()
    } == {2}
    summary_df = JOBS["accuracy_log_summary"](spark, tables_dir).select(
        "n_lines", "mean_accuracy"
    )
    assert_same_rows(summary_df, [(1, 0.5)] * 4)
