"""Strict JSON parsing, built on Spark's permissive ``from_json``."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# from_json returns an object's members as strings, which introduces two ambiguities: a string
# containing JSON looks like an object, and a number that overflows a double becomes the string
# "Infinity". To disambiguate, a Unicode noncharacter is inserted as a marker after each '"{' and
# "Infinity" in the input. Marker or escape characters already in the input are escaped.
_MARK, _ESCAPE = "\ufdd0", "\ufdd1"
_INPUT_MARKER_PATTERN = rf"((?<!\\)(?:\\\\)*+)([{_MARK}{_ESCAPE}]|\\u(?i:fdd[01]))"

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_SCALAR_PATTERN = (
    rf'("{_STRING_BODY_PATTERN}"\s*+:)|("){_STRING_BODY_PATTERN}(")|-?(\d)[\d.eE+-]*+'
)


def parse_typed_members(text: Column, field_types: Mapping[str, str]) -> Column:
    """Parse a JSON object into a map of structs, preserving key order and duplicate keys.

    Returns null unless ``text`` is exactly one JSON object whose values all match ``field_types``.
    """
    return _parse_members(text, _struct_ddl(field_types), seal=F.xxhash64(text))


def parse_raw_members(text: Column) -> Column:
    """Like :func:`parse_typed_members`, but return values of any type as marked strings.

    Use :func:`decode_member_text` to remove the markers.
    """
    escaped = F.regexp_replace(text, _INPUT_MARKER_PATTERN, f"$1{_ESCAPE}$2")
    marked = _replace_all(escaped, {'"{': '"{' + _MARK, "Infinity": "Infinity" + _MARK})
    is_ambiguous = _contains_any(text, '"{', "Infinity", _MARK, _ESCAPE, r"\uf", r"\uF")
    return _parse_members(
        F.when(is_ambiguous, marked).otherwise(text), "string", seal=F.xxhash64(text)
    )


def is_object(member: Column) -> Column:
    """Check whether a value from :func:`parse_raw_members` was a JSON object."""
    return (
        F.isnotnull(member) & member.startswith("{") & ~member.startswith("{" + _MARK)
    )


def decode_member_text(member: Column) -> Column:
    """Unescape a key or value from :func:`parse_raw_members` and restore overflowed numbers."""
    with_numbers = F.regexp_replace(member, '"(-?)Infinity"', "$11e999")
    restored = F.regexp_replace(with_numbers, f"{_ESCAPE}(.)|{_MARK}", "$1")
    return F.when(
        _contains_any(member, "Infinity", _MARK, _ESCAPE), restored
    ).otherwise(member)


def parse_member_struct(member: Column, field_types: Mapping[str, str]) -> Column:
    """Parse a value from :func:`parse_raw_members` as a struct of ``string`` and ``double`` fields.

    Returns null unless the value is an object whose double fields are numeric, null or absent.
    ``from_json`` flags a type mismatch even if a later duplicate key overrides the value, so flagged
    records are reparsed with variant fields, which expose the type of the last value.
    """
    text = decode_member_text(member)
    numeric_fields = [name for name in field_types if field_types[name] == "double"]

    def cast_if_numeric(record: Column) -> Column:
        is_valid = F.forall(
            F.array(*(record[name] for name in numeric_fields)), _is_number_or_null
        )
        return F.when(is_valid, record.cast(_struct_ddl(field_types)))

    variant_ddl = _struct_ddl(
        {**field_types, **dict.fromkeys(numeric_fields, "variant")}
    )
    parsed = F.coalesce(
        _parse_json_strict(text, _struct_ddl(field_types)),
        _parse_json_strict(text, variant_ddl, cast_if_numeric),
    )
    return F.when(is_object(member), parsed)


def shape(record: Column | str) -> Column:
    """Normalize a JSON object by emptying its string values and truncating numbers to one digit.

    Shapes have low cardinality, so field names and types are cheap to profile after grouping
    by shape.
    """
    return F.regexp_replace(record, _KEY_OR_SCALAR_PATTERN, "$1$2$3$4")


def extract_field_types(record_shape: Column | str) -> Column:
    """Return the ``(field_name, json_type)`` pairs of a :func:`shape`; the last duplicate wins."""

    def deduplicate_by_key(fields: Column) -> Column:
        return F.filter(
            fields, lambda field, i: F.array_position(fields.key, field.key) == i + 1
        )

    def infer_field_type(field: Column) -> Column:
        value = field.value
        json_type = (
            F.when(value.isNull(), "null")
            .when(value == "", "string")
            .when(value.isin("true", "false"), "boolean")
            .when(value.startswith("["), "array")
            .when(value.startswith("{"), "object")
            .otherwise("number")
        )
        return F.struct(field.key.alias("field_name"), json_type.alias("json_type"))

    reversed_entries = F.reverse(
        F.map_entries(F.from_json(record_shape, "map<string, string>"))
    )
    return F.transform(
        _evaluate_once(reversed_entries, deduplicate_by_key), infer_field_type
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def _parse_json_strict(
    text: Column, ddl: str, func: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Parse ``text`` as type ``ddl`` and apply ``func``; return null on any parse error.

    ``from_json`` tolerates errors and reports them only for a top-level object, so the text is
    wrapped in one.
    """
    wrapped = F.concat(F.lit('{"value":'), text, F.lit("}"))
    parsed = F.from_json(wrapped, f"value {ddl}, misfit string", _STRICT_JSON_OPTIONS)
    return _evaluate_once(
        parsed, lambda result: F.when(F.isnull(result.misfit), func(result.value))
    )


def _parse_members(text: Column, value_ddl: str, seal: Column) -> Column:
    """Parse ``text`` as a map, placing it between two sentinel objects keyed by ``seal``.

    ``from_json`` stops after the first value and ignores trailing content. Both sentinels appear
    at their expected positions only if ``text`` is exactly one object.
    """
    sentinel_key = seal.cast("string")

    def unwrap_if_valid(objects: Column) -> Column:
        has_start, has_end = (
            F.map_contains_key(F.get(objects, index), sentinel_key) for index in (0, 2)
        )
        return F.when(has_start & has_end, F.get(objects, 1))

    wrapped = F.concat(
        *map(
            F.lit,
            ('[{"', sentinel_key, '":null},', text, ',{"', sentinel_key, '":null}]'),
        )
    )
    return _parse_json_strict(
        wrapped, f"array<map<string, {value_ddl}>>", unwrap_if_valid
    )


def _contains_any(text: Column, *substrings: str) -> Column:
    return reduce(or_, map(text.contains, substrings))


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _struct_ddl(field_types: Mapping[str, str]) -> str:
    return f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in field_types.items())}>"


def _is_number_or_null(variant: Column) -> Column:
    return F.isnull(variant) | F.schema_of_variant(variant).rlike(
        "^(DECIMAL|BIGINT|DOUBLE|VOID)"
    )
