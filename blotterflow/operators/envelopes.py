"""Parse JSON lines into records.

A line's ``payload`` is expected to be an envelope: one JSON object whose members are records. All
other input columns are passed through to each record. Parsing never shuffles, so the same code
works for batch and streaming DataFrames. The payload is dropped to avoid copying a long line to
each of its records.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotterflow.functions import json_text
from blotterflow.functions.codes import constant
from blotterflow.schema import Layout

BROKEN_LINE = "broken_line"
EMPTY_LINE = "empty_line"
MALFORMED_RECORD = "malformed_record"

_JSON_TYPES = {"string": "string", "double": "number"}


def explode_envelopes(lines: DataFrame) -> DataFrame:
    """Return one row per member: ``record_no``, ``member_key``, ``is_object``, ``record_json``."""
    passthrough_cols = lines.drop("payload").columns
    key = F.col("_key")
    value = F.col("_value")
    members = F.posexplode(json_text.parse_raw_members(F.col("payload")))
    is_object = json_text.is_object(value)
    return lines.select(
        *passthrough_cols, members.alias("record_no", "_key", "_value")
    ).select(
        *passthrough_cols,
        "record_no",
        json_text.decode_member_text(key).alias("member_key"),
        is_object.alias("is_object"),
        F.when(is_object, json_text.decode_member_text(value)).alias("record_json"),
    )


def read_records(
    lines: DataFrame,
    layout: Layout,
    *,
    keep_empty_lines: bool = False,
    verbatim: bool = False,
) -> DataFrame:
    """Return one row per record: ``record_no``, the layout's fields, ``reason`` and ``raw_text``.

    ``reason`` is null for a well-formed record: an object whose coordinates are numbers, null or
    absent. An unparseable line produces one row with ``record_no`` -1, as does an empty envelope if
    ``keep_empty_lines`` is set. ``raw_text`` is always populated for unparseable lines and
    malformed records. ``verbatim`` populates it for all records, at the cost of a second parse.
    """
    passthrough_cols = lines.drop("payload").columns
    explode = F.posexplode_outer if keep_empty_lines else F.posexplode
    entries_df = lines.select(
        *passthrough_cols,
        explode(_parse_entries(layout, verbatim)).alias("_place", "_entry"),
    )
    return entries_df.select(*passthrough_cols, *_record_columns(layout))


@cache
def _parse_entries(layout: Layout, verbatim: bool) -> Column:
    """Parse a line into an array of ``record`` and ``text`` structs, or one ``is_broken`` entry.

    Most lines need a single parse. If that fails, the line is split into raw members that are
    parsed individually, so that one malformed record does not invalidate the others.
    """

    def make_entry(
        record: Column | None, text: Column | None, is_broken: bool = False
    ) -> Column:
        struct_args = ("record", record, "text", text, "is_broken", is_broken)
        return F.named_struct(*map(F.lit, struct_args))

    payload = F.col("payload")
    types = layout.wire_types
    records = F.map_values(json_text.parse_typed_members(payload, types))
    raw_members = F.map_values(json_text.parse_raw_members(payload))
    return F.coalesce(
        F.zip_with(
            records,
            raw_members if verbatim else F.array(),
            lambda record, text: make_entry(record, text),
        ),
        F.transform(
            raw_members,
            lambda text: make_entry(json_text.parse_member_struct(text, types), text),
        ),
        F.array(make_entry(None, payload, is_broken=True)),
    )


@cache
def _record_columns(layout: Layout) -> tuple[Column, ...]:
    record, text, is_broken = (
        F.col(f"_entry.{name}") for name in ("record", "text", "is_broken")
    )
    reason = (
        F.when(is_broken, BROKEN_LINE)
        .when(F.isnull("_place"), EMPTY_LINE)
        .when(F.isnull(record), MALFORMED_RECORD)
    )
    member_text = F.coalesce(
        json_text.decode_member_text(text), F.when(F.isnull(record), "null")
    )
    return (
        F.when(~is_broken, F.col("_place")).otherwise(-1).alias("record_no"),
        *(record[name].alias(field) for field, name in layout.wire_names.items()),
        reason.alias("reason"),
        F.when(is_broken, text).otherwise(member_text).alias("raw_text"),
    )


def count_lines_and_records(lines: DataFrame, *keys: str) -> DataFrame:
    """Count total lines, unparseable lines and records, grouped by ``keys``."""
    n_members = F.array_size(F.map_keys(json_text.parse_raw_members(F.col("payload"))))
    return (
        lines.select(*keys, n_members.alias("n_members"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.isnull("n_members")).alias("n_broken"),
            F.coalesce(F.sum("n_members"), F.lit(0)).alias("n_records"),
        )
    )


def profile_fields(lines: DataFrame, layout: Layout) -> DataFrame:
    """Count records by field name and JSON type, and flag whether each pair matches the layout."""
    types_by_field = {
        name: [_JSON_TYPES[dtype], "null"] for name, dtype in layout.wire_types.items()
    }
    allowed_types = F.try_element_at(
        constant(types_by_field, "map<string, array<string>>"), "field_name"
    )
    fits_schema = F.coalesce(
        F.array_contains(allowed_types, F.col("json_type")), F.lit(False)
    )
    return (
        explode_envelopes(lines)
        .where("is_object")
        .groupBy(json_text.shape("record_json").alias("shape"))
        .count()
        .select("count", F.inline(json_text.extract_field_types("shape")))
        .groupBy("field_name", "json_type")
        .agg(F.sum("count").alias("n_records"))
        .withColumn("fits_schema", fits_schema)
    )
