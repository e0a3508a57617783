"""Parsing of labelled CSV archives with one record per line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotterflow.frames import with_columns_evaluated_once
from blotterflow.functions.numbers import DECIMAL_PATTERN, is_finite
from blotterflow.schema import COORDINATES, LABELLED

# The first line of every archive file.
HEADER = "Date,Category,Descript,DayOfWeek,PdDistrict,Resolution,Address,X,Y"

_CSV_OPTIONS = {"quote": '"', "escape": '"', "emptyValue": "", "nullValue": ""}
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_COORDINATE_PATTERN = rf'(?:{DECIMAL_PATTERN}|"(?:{DECIMAL_PATTERN})?")?'
_TEXT_FIELDS_PATTERN = (
    rf"^(?:{_FIELD_PATTERN},){{{len(LABELLED.fields) - len(COORDINATES)}}}"
)


def read_archive(lines_df: DataFrame) -> DataFrame:
    """Parse each ``payload`` with the training schema. Headers and empty lines are dropped.

    Malformed lines get null fields, a ``reason`` and their ``raw_text``. Validation uses regexes
    because the CSV parser tolerates unclosed quotes and accepts ``NaN`` or ``1d`` as numbers.
    """
    payload = F.col("payload")
    is_well_formed = payload.rlike(
        rf"{_TEXT_FIELDS_PATTERN}{_COORDINATE_PATTERN},{_COORDINATE_PATTERN}\z"
    )
    has_all_fields = payload.rlike(
        rf"{_TEXT_FIELDS_PATTERN}{_FIELD_PATTERN},{_FIELD_PATTERN}\z"
    )
    parsed_df = with_columns_evaluated_once(
        lines_df.where(~payload.isin("", HEADER)),
        _record=F.from_csv(F.when(is_well_formed, payload), LABELLED.ddl, _CSV_OPTIONS),
    )
    finite_or_empty = F.coalesce(
        is_finite("_record.x") & is_finite("_record.y"), F.lit(True)
    )
    is_valid = F.isnotnull("_record") & finite_or_empty
    reason = F.when(has_all_fields, "bad_coordinates").otherwise("bad_fields")
    return parsed_df.select(
        *lines_df.drop("payload").columns,
        *(
            F.when(is_valid, F.col(f"_record.{field}")).alias(field)
            for field in LABELLED.fields
        ),
        F.when(~is_valid, reason).alias("reason"),
        F.when(~is_valid, payload).alias("raw_text"),
    )
