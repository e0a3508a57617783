"""Tests for timestamp parsing, categorical encoding, rejection reasons and feature statistics."""

import numpy as np
import pytest

from blotterflow.frames import create_local_df
from blotterflow.functions.codes import decode, encode
from blotterflow.functions.times import parse_timestamp_ntz
from blotterflow.models.default_codes import DEFAULT_VOCABULARIES
from blotterflow.models.vocabularies import Vocabularies
from blotterflow.operators.features import (
    featurize,
    standardize,
    featurize_valid_records,
)
from blotterflow.operators.statistics import compute_class_moments
from blotterflow.plans.preparation import feature_quantiles, labelled_features
from blotterflow.schema import FEATURES, LABELLED
from tests import brute_force, town
from tests.compare import assert_same_rows

# Synthetic data: eight valid timestamps followed by invalid ones.
TIMESTAMP_STRINGS = [
    *(
        "2020-02-29",
        "2020-02-29 23:59",
        "2020-02-29T00:00:59",
        "  2020-12-31 01:02:03.4 ",
    ),
    *("2021-03-14 02:30:00", "0001-01-01", "1582-10-10", "9999-12-31 23:59:59.999999"),
    *(
        None,
        "",
        "2020",
        "2020-1-2",
        "2021-02-29",
        "0000-01-01",
        "2020-13-01",
        "2020-01-01 10",
    ),
    *(
        "2020-01-01 25:00",
        "2020-01-01 10:60",
        "2020-01-01 10:00:60",
        "2020-01-01 10:00:00.",
    ),
    *("2020-01-01 10:00:00.1234567", "2020-01-01 10:00:00Z", "2020-01-01 10:00+01:00"),
    *(
        "2020-01-01\n",
        "\t2020-01-01",
        "2020-01-01t10:00",
        "٢٠٢٠-01-01",
        "today",
        "01/02/2020",
    ),
]


def create_records_df(spark, *overrides):
    rng = np.random.default_rng(0)
    reports = [town.generate_report(rng, **override) for override in overrides]
    rows = [[report[field] for field in LABELLED.fields] for report in reports]
    return create_local_df(spark, rows, LABELLED.ddl)


def test_parses_only_valid_timestamps_in_supported_formats(spark):
    strings_df = create_local_df(spark, zip(TIMESTAMP_STRINGS), "text string")
    expected = [(text, brute_force.parse_timestamp(text)) for text in TIMESTAMP_STRINGS]
    assert sum(timestamp is not None for _, timestamp in expected) == 8
    assert_same_rows(
        strings_df.withColumn("time", parse_timestamp_ntz("text")), expected
    )


def test_encode_decode_round_trip(spark):
    terms = town.VOCABULARIES.category
    terms_df = create_local_df(spark, zip([*terms, "unknown", None]), "term string")
    decoded_df = terms_df.withColumn("code", encode("term", terms)).select(
        decode("code", terms)
    )
    assert_same_rows(decoded_df, zip([*terms, None, None]))


def test_decode_returns_unknown_code_as_string(spark):
    codes_df = create_local_df(spark, zip([-1, 1, 2]), "code int")
    assert_same_rows(codes_df.select(decode("code", ["a", "b"])), zip(["-1", "b", "2"]))


def test_default_vocabularies_produce_documented_features(spark):
    report = {
        "occurred_at": "2014-07-04 21:15:00",
        "category": "VANDALISM",
        "weekday": "Friday",
        "district": "PARK",
        "x": -122.45,
        "y": 37.77,
    }
    features_df = featurize_valid_records(
        create_records_df(spark, report), DEFAULT_VOCABULARIES, LABELLED
    )
    assert_same_rows(features_df, [(29, 2.0, 6.0, -122.45, 37.77, 21.0, 7.0, 2014.0)])


def test_rejects_vocabulary_with_non_contiguous_codes(spark):
    rows = [("weekday", "Monday", 0), ("weekday", "Friday", 2)]
    vocabulary_df = create_local_df(
        spark, rows, "vocabulary string, term string, code int"
    )
    with pytest.raises(ValueError, match="weekday codes"):
        Vocabularies.from_table(vocabulary_df)


@pytest.mark.parametrize("districts", [(), ("WEST", "WEST")])
def test_rejects_empty_vocabulary_or_duplicate_terms(districts):
    with pytest.raises(ValueError, match="district list"):
        Vocabularies(category=("LOST KITE",), weekday=("Monday",), district=districts)


def test_rejection_reason_is_first_failed_check(spark):
    invalid_fields = [
        ("occurred_at", "?"),
        ("category", "?"),
        ("weekday", "?"),
        ("district", "?"),
    ]
    overrides = [dict(invalid_fields[start:], x=None) for start in range(5)]
    validated_df = featurize(
        create_records_df(spark, *overrides, {}), town.VOCABULARIES, LABELLED
    )
    checks = ("time", "category", "weekday", "district", "coordinates")
    assert [row.reason for row in validated_df.collect()] == [
        *(f"bad_{check}" for check in checks),
        None,
    ]


def test_every_record_is_stored_as_accepted_or_rejected(spark, odd_dir, tmp_path):
    labelled_features(spark, odd_dir, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "labelled_features"))
    valid_ids = set(brute_force.usable(odd_dir).record_id)
    record_ids = [
        row["record_id"] for row in brute_force.table(odd_dir, "labelled_records")
    ]
    assert_same_rows(
        stored_df.selectExpr("record_id", "outcome = 'accepted'", "reason IS NULL"),
        [
            (record_id, record_id in valid_ids, record_id in valid_ids)
            for record_id in record_ids
        ],
    )


def test_constant_feature_standardizes_to_exactly_zero(spark):
    records_df = create_records_df(spark, *[{"x": 0.1}] * 101).repartition(7)
    features_df = featurize_valid_records(records_df, town.VOCABULARIES, LABELLED)
    scaled = standardize(
        features_df, compute_class_moments(features_df, town.VOCABULARIES.n_classes)
    ).toPandas()
    assert not scaled.x.any()
    assert (scaled.y.mean(), scaled.y.std(ddof=0)) == pytest.approx((0, 1), abs=1e-9)


def test_approximate_quantiles_are_within_rank_tolerance(spark, data_dir):
    results = feature_quantiles(spark, data_dir).collect()
    assert len(results) == 2 * len(FEATURES)
    for row in results:
        values = np.sort(
            brute_force.usable(data_dir, f"{row.source}_records")[row.feature]
        )
        assert (row.n_rows, row.minimum, row.maximum) == (
            len(values),
            values[0],
            values[-1],
        )
        for percentile in (1, 25, 50, 75, 99):
            ranks = 1 + np.flatnonzero(values == row[f"p{percentile:02}"])
            assert (
                np.abs(ranks - percentile / 100 * len(values)).min()
                <= 0.001 * len(values) + 1
            )
