"""Synthetic test tables for a small town. All reports and data quality issues are fictional."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from blotterflow.models.vocabularies import Vocabularies
from blotterflow.schema import CODED_FIELDS, LABELLED, UNLABELLED, Layout
from blotterflow.sources.archive import HEADER
from blotterflow.sources.dataset import TABLE_SCHEMAS

VOCABULARIES = Vocabularies(
    category=(
        "LOST KITE",
        'O\'CLOCK "NOISE"',
        "DÉGÂTS, MINOR",
        "LATE\\COMER",
        "NEVER SEEN",
    ),
    weekday=("Friday", "Monday", "Sunday"),
    district=("WEST", "EAST", "OLD QUAY"),
)
START_TIME = datetime(2021, 3, 14, 2, 29, 55)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
_EDGE_CASE_OVERRIDES = [
    {"occurred_at": None},
    {"occurred_at": "2021-02-30 10:00:00"},
    {"occurred_at": "2021-03-14 02:30:00"},
    {"occurred_at": " 2020-02-29T23:59:59.999999 "},
    {"occurred_at": "2020-05-06"},
    {"occurred_at": "2020-05-06 10:00:00Z"},
    {"category": None},
    {"category": ""},
    {"category": "3"},
    {"category": "lost kite", "weekday": "Fri", "district": None},
    {"category": "DÉGÂTS, MINOR"},
    {"district": "WEST "},
    {"district": "\U0001f3d8"},
    {"district": "ＷEST"},
    {"weekday": "WEST"},
    {"x": None},
    {"x": 11, "y": 21},
    {"description": "two\nlines", "address": None},
    {"id": None},
    {"id": ""},
    {"id": " 7"},
]


def generate_report(
    rng: np.random.Generator, label: int | None = None, **overrides
) -> dict:
    """Generate a valid report whose category is predictable from its location and hour."""
    label = int(rng.integers(3)) if label is None else label
    hour = 5 * label + rng.integers(4)
    return {
        "id": str(rng.integers(60)),
        "occurred_at": f"{rng.integers(2019, 2022)}-0{rng.integers(1, 4)}-11 {hour:02}:15:00",
        "category": VOCABULARIES.category[label],
        "description": "NOTED",
        "weekday": VOCABULARIES.weekday[rng.integers(3)],
        "district": VOCABULARIES.district[rng.integers(3)],
        "resolution": "NONE",
        "address": "1 MAIN ST",
        "x": 10 + label % 2 + rng.normal(0, 0.2),
        "y": 20 + label // 2 + rng.normal(0, 0.2),
    } | overrides


def serialize_record(record: dict, layout: Layout) -> str:
    return json.dumps(
        {name: record[field] for field, name in layout.wire_names.items()}
    )


def build_envelope(records: list[dict], layout: Layout = LABELLED) -> str:
    members = (
        f'"{key}": {serialize_record(record, layout)}'
        for key, record in enumerate(records)
    )
    return "{" + ", ".join(members) + "}"


def lines(payloads_by_batch: dict[int, list[str]]) -> list[dict]:
    rows = [
        {
            "batch_id": batch_id,
            "received_at": START_TIME
            + timedelta(seconds=3 * batch_id + 0.5 * position),
            "payload": payload,
        }
        for batch_id, payloads in payloads_by_batch.items()
        for position, payload in enumerate(payloads)
    ]
    return [row | {"line_id": 100 - line_no} for line_no, row in enumerate(rows)]


def edge_case_lines(layout: Layout) -> list[dict]:
    """Build input lines that cover parsing and batching edge cases.

    Batch 0 has one valid record, batch 1 has too few points to cluster, and batch 4 has no
    valid records.
    """
    rng = np.random.default_rng(1)

    def generate_envelope(count: int, label: int | None = None) -> str:
        return build_envelope(
            [generate_report(rng, label) for _ in range(count)], layout
        )

    valid_json = serialize_record(generate_report(rng), layout)
    resent_envelope = generate_envelope(20)
    wrong_schema_json = '{"Feature0": true, "n": [{}]}'
    edge_cases = [
        generate_report(rng, **overrides)
        for overrides in [*_EDGE_CASE_OVERRIDES, {"x": "10.5"}, {"id": 12}]
    ]
    return lines(
        {
            0: [generate_envelope(1), "{}"],
            1: [build_envelope([generate_report(rng)] * 9, layout)],
            2: [
                generate_envelope(40),
                build_envelope(edge_cases, layout),
                resent_envelope[:-9],
                "",
                "[]",
                "null",
                "still there?",
            ],
            4: ["{}", '{"0": 17}', generate_envelope(1) + " and more"],
            7: [
                resent_envelope,
                f"  {resent_envelope}\t",
                f'{{"0": {valid_json}, "0": {valid_json}, "1": [1], "2": null}}',
            ],
            8: [
                generate_envelope(25, 3),
                f'{{"0": {json.dumps(valid_json)}, "1": {wrong_schema_json}}}',
            ],
        }
    )


def edge_case_rows() -> dict[str, list[dict]]:
    rng = np.random.default_rng(0)
    non_finite_overrides = [
        {"x": float("nan")},
        {"y": float("inf")},
        {"x": float("-inf")},
    ]
    records_by_batch = {
        -3: [generate_report(rng)],
        0: [generate_report(rng) for _ in range(60)],
        2: [
            generate_report(rng, **overrides)
            for overrides in _EDGE_CASE_OVERRIDES + non_finite_overrides
        ],
        5: [generate_report(rng, weekday=None)],
        6: [generate_report(rng, 1, id="copy")] * 70,
        40_000_000_000: [generate_report(rng, label) for label in (0, 1, 2, 3) * 10],
    }
    records = [
        row | {"batch_id": batch_id}
        for batch_id, rows in records_by_batch.items()
        for row in rows
    ]
    accuracy_payloads = [
        "0.5,0.25,1,0",
        " .5 ,\t2.5e-1,1.,+0\r",
        "0.1,0.2,0.3,0.4",
        "0.5,0.5,0.5",
        "0.5,0.5,0.5,0.5,",
        "nan,0.5,0.5,0.5",
        "1.01,0.5,0.5,0.5",
        "-0.1,0.5,0.5,0.5",
        "0. 5,0.5,0.5,0.5",
        "1d,0.5,0.5,0.5",
        "",
    ]
    return {
        "labelled_records": [
            row | {"record_id": 7 * n - 50} for n, row in enumerate(records)
        ],
        "unlabelled_records": records,
        "train_lines": edge_case_lines(LABELLED),
        "score_lines": edge_case_lines(UNLABELLED),
        "archive_lines": [
            {"line_id": n, "payload": payload}
            for n, payload in enumerate(
                [HEADER, "", 'a,b,"c, ""d""",e,f,g,,1.5,', "a,b", " "]
            )
        ],
        "accuracy_lines": 2
        * [
            {
                "run_id": run_id,
                "line_no": n,
                "batch_size": batch_size,
                "payload": payload,
            }
            for run_id, batch_size in enumerate([100, 100, 500, None])
            for n, payload in enumerate(accuracy_payloads[run_id:], 1)
        ],
    }


def saved_models() -> dict[str, list[dict]]:
    """Build the saved model tables.

    Versions 9 and 10 are committed. Version 11 is newer but partially written and uncommitted.
    """
    rng = np.random.default_rng(2)
    tables = {
        "model_versions": [],
        "saved_bayes": [],
        "saved_linear": [],
        "saved_centres": [],
    }
    for version, offset_seconds, n_codes in ((9, 3, 5), (10, 22, 5), (11, 23, 2)):
        saved_at = START_TIME + timedelta(seconds=offset_seconds)
        key = {"version_id": version}
        tables["model_versions"].append(
            key | {"saved_at": saved_at, "is_committed": n_codes == 5}
        )
        for code in range(n_codes):
            base_features = [1, 1, 10 + code % 2, 20 + code // 2, 5 * code + 1, 2, 2020]
            centre = (base_features + rng.normal(0, 0.4, 7)).tolist()
            n_rows = 0 if code == 4 else 10 + code
            row = key | {"class_code": code, "cluster_no": code, "n_rows": n_rows}
            variances = [1, 1, 0, 0.1, 4, 1, 1]
            tables["saved_bayes"].append(
                row | {"means": centre, "variances": variances, "smoothing": 0.05}
            )
            tables["saved_centres"].append(row | {"centre": centre})
            for name in ("sgd", "pac")[: n_codes - 1]:
                weights = rng.normal(0, 1, 7)
                linear_params = {
                    "weights": weights.tolist(),
                    "intercept": -weights @ centre,
                }
                tables["saved_linear"].append(
                    row | linear_params | {"model_name": name}
                )
        unmapped_centre = [2.0, 2.0, 10.0, 20.0, 3.0, 3.0, 2021.0]
        tables["saved_centres"].append(
            key | {"cluster_no": 5, "n_rows": 0, "centre": unmapped_centre}
        )
    return tables


def build_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = map(str.split, TABLE_SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((c, _ARROW_TYPES[dtype]) for c, dtype in columns)
    )


def _default_tables() -> dict[str, list[dict]]:
    vocabulary_rows = [
        {"vocabulary": field, "term": term, "code": code}
        for field in CODED_FIELDS
        for code, term in enumerate(VOCABULARIES.terms(field))
    ]
    return (
        dict.fromkeys(TABLE_SCHEMAS, [])
        | {"vocabularies": vocabulary_rows}
        | saved_models()
    )


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all tables as Parquet. Tables default to empty, except vocabularies and saved models."""
    folder.mkdir(exist_ok=True)
    for name, rows in (_default_tables() | rows_by_table).items():
        pq.write_table(build_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def append_to_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Like :func:`write_tables`, but each call appends a part file to each of the given tables."""
    for name, rows in (_default_tables() | rows_by_table).items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir())) if name in rows_by_table else 0
        pq.write_table(
            build_arrow_table(name, rows), table_dir / f"part-{part_index}.parquet"
        )
    return str(folder)
