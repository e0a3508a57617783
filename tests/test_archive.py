"""Test CSV archive and accuracy log ingestion. The malformed lines are synthetic."""

import csv
import io
import math
import re

import numpy as np

from blotterflow.plans.ingest import accuracy_log_load, csv_archive_load
from blotterflow.plans.training import archive_train
from blotterflow.schema import LABELLED
from blotterflow.sources.archive import HEADER
from tests import brute_force, town
from tests.compare import assert_same_rows

PAYLOADS = [
    HEADER,
    f"{HEADER} ",
    "",
    " ",
    ",,,,,,,,",
    '"","","","","","","","",""',
    'a,b,"c, ""d""",e,f,g,h,1.5,-2',
    ' a , b ,"c\\",e\\,\\N,null,#h,"1e3",.5',
    '#a,b,5" nail,é,\U0001f3d8,"""",h,+1.,0',
    'a,b,"never closed,e,f,g,h,1,2',
    'a,b,c,d,e,f,g,1,"2',
    "a,b,c,d,e,f,g,1",
    "a,b,c,d,e,f,g,1,2,",
    "a,b," + "long " * 20_000 + ",d,e,f,g,1,2",
    *(
        f"a,b,c,d,e,f,g,{x},2"
        for x in ("NaN", "inf", "1e999", "1d", " 1", "0x1p3", "east")
    ),
]


def expected_rows(lines):
    for line in lines:
        if line["payload"] not in ("", HEADER):
            fields = parse_payload(line["payload"])
            yield line["line_id"], fields is not None, *(fields or [None] * 9)


def parse_payload(payload):
    try:
        [fields] = csv.reader([payload], strict=True)
        numbers = [float(field) if field else None for field in fields[7:]]
    except (csv.Error, ValueError):
        return None
    is_decimal = all(re.fullmatch(r"[\d.eE+-]*", field) for field in fields[7:])
    if (
        len(fields) == 9
        and is_decimal
        and all(math.isfinite(number or 0) for number in numbers)
    ):
        return [field or None for field in fields[:7]] + numbers
    return None


def test_archive_load_matches_csv_module(spark, data_dir):
    expected = expected_rows(brute_force.table(data_dir, "archive_lines"))
    assert_same_rows(csv_archive_load(spark, data_dir), expected)


def test_edge_case_lines_are_loaded_or_rejected_with_raw_text(spark, tmp_path):
    lines = [{"line_id": n, "payload": payload} for n, payload in enumerate(PAYLOADS)]
    data_dir = town.write_tables(tmp_path / "data", archive_lines=lines)
    expected = list(expected_rows(lines))

    assert_same_rows(csv_archive_load(spark, data_dir, str(tmp_path)), expected)
    rejected_df = spark.read.parquet(str(tmp_path / "archive")).where(
        "outcome = 'rejected'"
    )
    assert_same_rows(
        rejected_df.select("raw_text"),
        [(PAYLOADS[n],) for n, is_valid, *_ in expected if not is_valid],
    )


def test_archive_trains_incrementally_on_consecutive_line_ranges(spark, tmp_path):
    rng = np.random.default_rng(0)
    buffer = io.StringIO()
    reports = [town.generate_report(rng) for _ in range(197)] + [
        town.generate_report(rng, district="?")
    ]
    csv.writer(buffer).writerows(
        [report[field] for field in LABELLED.fields] for report in reports
    )
    payloads = [HEADER, *buffer.getvalue().splitlines(), "cut,off"]
    lines = [
        {"line_id": n, "payload": payload} for n, payload in enumerate(payloads, -50)
    ]
    data_dir = town.write_tables(tmp_path / "data", archive_lines=lines)

    archive_train(spark, data_dir, str(tmp_path), n_batches=2)
    history = archive_train(spark, data_dir, str(tmp_path), n_batches=1).collect()
    assert_same_rows(
        (row[:3] for row in history), [(0, 79, 20), (1, 78, 20), (2, 157, 40)]
    )
    assert min(row.nb for row in history) >= 0.9
    rejected_df = (
        spark.read.parquet(str(tmp_path / "records")).select("reason").dropna()
    )
    assert_same_rows(rejected_df, [("bad_district",), ("bad_fields",)] * 2)


def test_accuracy_log_load_is_idempotent(spark, odd_dir, tmp_path):
    first_load = accuracy_log_load(spark, odd_dir, str(tmp_path)).collect()
    assert first_load
    assert_same_rows(accuracy_log_load(spark, odd_dir, str(tmp_path)), first_load)
