"""Extract the seven numeric features and the label from records.

A streaming job uses the same column expressions on every trigger, so they are memoised.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotterflow.frames import (
    broadcast_if_small,
    create_local_df,
    with_columns_evaluated_once,
)
from blotterflow.functions.codes import encode
from blotterflow.functions.numbers import is_finite
from blotterflow.functions.times import calendar_parts, parse_timestamp_ntz
from blotterflow.models.moments import Moments
from blotterflow.models.vocabularies import Vocabularies
from blotterflow.operators.envelopes import read_records
from blotterflow.schema import COORDINATES, FEATURES, Layout

# A vocabulary inlined in the query plan is scanned linearly, so larger ones use a join instead.
MAX_INLINE_TERMS = 256


def with_date_parts(records: DataFrame) -> DataFrame:
    """Add ``occurred_ts`` and its ``hour``, ``month`` and ``year``; null if unparseable."""
    timestamped_df = records.withColumn(
        "occurred_ts", parse_timestamp_ntz("occurred_at")
    )
    return timestamped_df.withColumns(calendar_parts("occurred_ts"))


def featurize(
    records: DataFrame,
    vocabularies: Vocabularies,
    layout: Layout,
    **extra_rejection_rules: Column,
) -> DataFrame:
    """Replace the layout's fields with the features and, for labelled records, the ``label``.

    Every row is kept, with its ``id`` and any columns outside the layout. An invalid row gets the
    first matching rejection ``reason`` and its fields as JSON in ``raw_text``; both are null for
    a valid row. Existing ``reason`` and ``raw_text`` values take precedence.
    ``extra_rejection_rules`` maps additional rejection reasons to their conditions.
    """
    reason = _rejection_reason(layout)
    raw_text = _fields_as_json(layout)
    if "reason" in records.columns:
        reason = F.coalesce("reason", reason)
        raw_text = F.coalesce("raw_text", raw_text)
    for name, condition in extra_rejection_rules.items():
        reason = F.coalesce(reason, F.when(condition, name))

    replaced_cols = {*layout.sent, "reason", "raw_text"} - {"id"}
    return _with_parsed_fields(records, vocabularies, layout).select(
        *(column for column in records.columns if column not in replaced_cols),
        *_label_and_features(layout),
        reason.alias("reason"),
        F.when(F.isnotnull(reason), raw_text).alias("raw_text"),
    )


def featurize_lines(
    lines: DataFrame, vocabularies: Vocabularies, layout: Layout
) -> DataFrame:
    """Parse JSON lines and :func:`featurize` their records."""
    return featurize(read_records(lines, layout), vocabularies, layout)


def filter_valid(featurized_df: DataFrame) -> DataFrame:
    """Return the valid rows from the output of :func:`featurize`."""
    return featurized_df.where("reason IS NULL").drop("reason", "raw_text")


def filter_rejected(featurized_df: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`featurize`, with their reason and raw text."""
    return featurized_df.where("reason IS NOT NULL").drop("label", *FEATURES)


def featurize_valid_records(
    records: DataFrame, vocabularies: Vocabularies, layout: Layout
) -> DataFrame:
    """Return features for valid records only. The filter on x and y is pushed down to the scan."""
    return filter_valid(
        featurize(records.where(_has_valid_coordinates()), vocabularies, layout)
    )


def featurize_valid_lines(
    lines: DataFrame, vocabularies: Vocabularies, layout: Layout
) -> DataFrame:
    """Return features for the valid records in JSON lines. Free-text fields are not parsed."""
    return filter_valid(
        featurize_lines(lines, vocabularies, layout.without_free_text())
    )


def standardize(df: DataFrame, moments: Moments) -> DataFrame:
    """Standardise features using the mean and variance in ``moments``. Constant ones become 0."""
    shifts, factors = (values.tolist() for values in moments.scaling())
    scales = zip(FEATURES, shifts, factors, strict=True)
    return df.withColumns(
        {name: (F.col(name) - shift) * factor for name, shift, factor in scales}
    )


def _with_parsed_fields(
    records: DataFrame, vocabularies: Vocabularies, layout: Layout
) -> DataFrame:
    """Add ``_``-prefixed timestamp and code columns, null where parsing or lookup fails."""
    inline_exprs = _inline_fields(vocabularies, layout)
    parsed_df = with_columns_evaluated_once(records, **inline_exprs)
    for field in (
        field for field in layout.coded_fields if f"_{field}" not in inline_exprs
    ):
        entries = enumerate(vocabularies.terms(field))
        lookup_df = create_local_df(
            records.sparkSession, entries, f"_{field} int, {field} string"
        )
        parsed_df = parsed_df.join(broadcast_if_small(lookup_df), field, "left")
    return parsed_df


@cache
def _inline_fields(vocabularies: Vocabularies, layout: Layout) -> dict[str, Column]:
    terms_by_field = {field: vocabularies.terms(field) for field in layout.coded_fields}
    inline_terms = {
        field: terms
        for field, terms in terms_by_field.items()
        if len(terms) <= MAX_INLINE_TERMS
    }
    code_exprs = {
        f"_{field}": encode(field, terms) for field, terms in inline_terms.items()
    }
    return {"_time": parse_timestamp_ntz("occurred_at"), **code_exprs}


@cache
def _label_and_features(layout: Layout) -> tuple[Column, ...]:
    numeric_cols = {
        **{field: F.col(f"_{field}") for field in layout.coded_fields},
        **{field: F.col(field) for field in COORDINATES},
        **calendar_parts("_time"),
    }
    label = (
        [numeric_cols["category"].alias("label")] if "category" in numeric_cols else []
    )
    return *label, *(
        numeric_cols[feature].cast("double").alias(feature) for feature in FEATURES
    )


@cache
def _rejection_reason(layout: Layout) -> Column:
    fields = ("time", *layout.coded_fields)
    null_checks = (F.when(F.isnull(f"_{field}"), f"bad_{field}") for field in fields)
    return F.coalesce(
        *null_checks,
        F.when(_has_valid_coordinates(), None).otherwise("bad_coordinates"),
    )


@cache
def _fields_as_json(layout: Layout) -> Column:
    return F.to_json(F.struct(*layout.fields))


@cache
def _has_valid_coordinates() -> Column:
    return is_finite("x") & is_finite("y")
