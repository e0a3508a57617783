"""Test that envelope parsing matches a strict JSON parser. The malformed lines are synthetic."""

import json
import random

import pytest

from blotterflow.frames import create_local_df
from blotterflow.operators.envelopes import (
    count_lines_and_records,
    explode_envelopes,
    profile_fields,
    read_records,
)
from blotterflow.operators.features import featurize_lines, filter_rejected
from blotterflow.plans.ingest import (
    envelope_explode,
    labelled_record_scan,
    stream_quarantine,
)
from blotterflow.schema import UNLABELLED
from tests import brute_force, town
from tests.compare import assert_same_rows

VALID_RECORD = (
    '{"feature0": "7", "feature1": "2020-01-02", "feature5": 1.25, "feature6": -3}'
)
RECORDS = [
    VALID_RECORD,
    "{}",
    '{"feature0": 17, "feature2": true, "feature3": [1, "a"], "feature4": {"a": null}}',
    '{"feature0": 123456789012345678901234567890, "feature5": 123456789012345678901234567890}',
    r'{"feature0": "\u00e9\ud83d\ude00 \"q\" \\ \n", "feature\u0031": "escaped name"}',
    '{"feature0": "", "feature4": "{not an object", "feature2": "Infinity", "feature5": null}',
    '{"Feature5": "wrong case", "extra": {"feature5": "nested"}, "feature6": 1E2}',
    '{"feature0": "{\ufdd0", "feature2": "a{\ufdd0\ufdd1 Infinity\ufdd0", "feature3": "\ufdd1"}',
    r'{"feature0": "\u007b\uFDD0", "feature2": "\\ufdd0 \\\ufdd0\ufdd0", "feature3": "\ufdd1\n"}',
    '{"feature5": 1e999, "feature6": -1e999}',
    '{"feature5": "overruled", "feature5": 2, "feature0": "first", "feature0": null}',
    '{"feature5": 2, "feature5": "overrules"}',
    *(
        f'{{"feature5": {x}}}'
        for x in ('"1.5"', '""', '"NaN"', '"Infinity"', "true", "[]", "{}")
    ),
    '{"feature5": {"a": {"b": 1, "b": 2}}, "feature6": 1}',
    *(
        "null",
        "17",
        "true",
        '""',
        '"text"',
        "[]",
        f"[{VALID_RECORD}]",
        json.dumps(VALID_RECORD),
    ),
]
INVALID_ENVELOPES = [
    *("", "  ", "null", "[]", "[{}]", "12", '"{}"', "still here", "{", "}", "\ufeff{}"),
    *("{} {}", "{},{}", "{}]", "{} x", '{}],"value":[{},{}', "{},{}]}", "{} // note"),
    *("{'0': {}}", "{0: {}}", '{"0": {},}', '{"0": {"feature5": NaN, "feature6": 1}}'),
    *('{"0": {"feature5": 01}}', '{"0": {"extra": "a\tb"}}', r'{"0": {"extra": "\x"}}'),
    *(f'{{"0": {VALID_RECORD}}}'[:end] for end in (3, 8, 20, -2, -1)),
]
PAYLOADS = [
    "{}",
    " \t{ }\r\n",
    *(f'{{"0": {record}}}' for record in RECORDS),
    *(
        f'{{"0": {VALID_RECORD}, "0": {record}, "": 0, "{{k": {VALID_RECORD}}}'
        for record in RECORDS
    ),
    *INVALID_ENVELOPES,
]


def create_lines_df(spark, payloads):
    return create_local_df(spark, enumerate(payloads), "line_id bigint, payload string")


def expected_records(payloads):
    null_fields = dict.fromkeys(UNLABELLED.fields)
    for line_id, payload in enumerate(payloads):
        members = brute_force.parse_members(payload)
        if members is None:
            yield line_id, -1, *null_fields.values(), "broken_line"
        for record_no, (_, member) in enumerate(members or []):
            fields = brute_force.parse_record(member, UNLABELLED)
            reason = None if fields else "malformed_record"
            yield line_id, record_no, *(fields or null_fields).values(), reason


def expected_members(payload):
    for record_no, (key, member) in enumerate(brute_force.parse_members(payload) or []):
        is_object = isinstance(member, brute_force.JsonMembers)
        yield record_no, key, is_object, member if is_object else None


def collect_with_parsed_json(df):
    return sorted(
        (*row[:-1], row[-1] and brute_force.parse_members(row[-1]))
        for row in df.collect()
    )


@pytest.mark.parametrize("verbatim", [False, True])
def test_read_records_handles_edge_cases(spark, verbatim):
    records_df = read_records(
        create_lines_df(spark, PAYLOADS), UNLABELLED, verbatim=verbatim
    )
    assert_same_rows(records_df.drop("raw_text"), expected_records(PAYLOADS))


def test_read_records_handles_random_single_character_edits(spark):
    rng = random.Random(0)
    line = f'{{"0": {VALID_RECORD}, "1": {{"n": [0, {{}}], "feature5": 2}}}}'
    edits = ["", *'{}[]",: \\x0']
    payloads = []
    for _ in range(1_500):
        position = rng.randrange(len(line))
        payloads.append(
            line[:position] + rng.choice(edits) + line[position + rng.randrange(2) :]
        )
    records_df = read_records(create_lines_df(spark, payloads), UNLABELLED)
    assert_same_rows(records_df.drop("raw_text"), expected_records(payloads))


def test_explode_envelopes_handles_edge_cases(spark):
    expected = [
        (n, *row) for n, line in enumerate(PAYLOADS) for row in expected_members(line)
    ]
    assert (
        collect_with_parsed_json(explode_envelopes(create_lines_df(spark, PAYLOADS)))
        == expected
    )


def test_envelope_explode_returns_members_of_both_streams(spark, data_dir):
    expected = [
        (source, line["line_id"], *row)
        for source in ("train", "score")
        for line in brute_force.table(data_dir, f"{source}_lines")
        for row in expected_members(line["payload"])
    ]
    assert collect_with_parsed_json(envelope_explode(spark, data_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("verbatim", [False, True])
@pytest.mark.parametrize("last", [VALID_RECORD, "17"])
def test_read_records_handles_line_with_50k_records(spark, last, verbatim):
    line = (
        "{"
        + "".join(f'"{n}": {VALID_RECORD}, ' for n in range(49_999))
        + f'"last": {last}}}'
    )
    records_df = read_records(
        create_lines_df(spark, [line]).repartition(2), UNLABELLED, verbatim=verbatim
    )
    counts_df = records_df.selectExpr(
        "count(*)", "count(raw_text)", "max(record_no)", "count(reason)"
    )
    n_raw_texts = 50_000 if verbatim or last != VALID_RECORD else 0
    assert_same_rows(
        counts_df, [(50_000, n_raw_texts, 49_999, int(last != VALID_RECORD))]
    )


def test_every_rejected_record_has_raw_text(spark):
    rejected_df = filter_rejected(
        featurize_lines(create_lines_df(spark, PAYLOADS), town.VOCABULARIES, UNLABELLED)
    )
    raw_texts = {row.raw_text for row in rejected_df.collect()}
    assert None not in raw_texts
    assert {
        "null",
        "17",
        '{"id":"7","occurred_at":"2020-01-02","x":1.25,"y":-3.0}',
    } <= raw_texts


def test_line_count_includes_lines_without_records(spark):
    lines_df = create_lines_df(spark, ["{}", "{", '{"0": 1, "0": {}}'])
    assert_same_rows(count_lines_and_records(lines_df), [(3, 1, 2)])


def test_profile_fields_uses_last_value_of_duplicate_key(spark):
    record = r'{"feature5": "a", "feature5": 1e999, "feature0": "12", "x\"": {"feature1": 1}}'
    lines_df = create_lines_df(spark, [f'{{"0": {record}, "0": {record}, "1": 5}}'])
    expected = [
        ("feature5", "number", 2, True),
        ("feature0", "string", 2, True),
        ('x"', "object", 2, False),
    ]
    assert_same_rows(profile_fields(lines_df, UNLABELLED), expected)


def test_ingestion_quarantines_invalid_input_with_raw_text(spark, odd_dir, tmp_path):
    labelled_record_scan(spark, odd_dir, str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "table")).where(
        "outcome = 'rejected'"
    )
    rejected_rows = set(rejected_df.select("reason", "raw_text").collect())
    assert {
        ("broken_line", "still there?"),
        ("malformed_record", "17"),
    } <= rejected_rows


def test_quarantine_preserves_fields_not_in_schema(spark, odd_dir, tmp_path):
    stream_quarantine(spark, odd_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "table")).where(
        "raw_text LIKE '%Feature0%'"
    )
    assert_same_rows(
        quarantined_df.select("source", "reason", "raw_text"),
        [
            (source, "bad_time", '{"Feature0":true,"n":[{}]}')
            for source in ("train", "score")
        ],
    )
