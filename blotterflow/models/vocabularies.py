"""The categorical vocabularies that a model was trained with."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blotterflow.errors import BadSetting
from blotterflow.frames import OrderedRows, create_local_df
from blotterflow.schema import CODED_FIELDS


@dataclass(frozen=True)
class Vocabularies:
    """The terms of each categorical field. A term's code is its index in the vocabulary."""

    category: tuple[str, ...]
    weekday: tuple[str, ...]
    district: tuple[str, ...]

    def __post_init__(self) -> None:
        for field in CODED_FIELDS:
            terms = self.terms(field)
            if not terms or len(set(terms)) < len(terms):
                raise BadSetting(
                    f"the {field} list must have terms, and none of them twice"
                )

    @classmethod
    def from_table(cls, code_table: DataFrame) -> "Vocabularies":
        """Load from a code table with ``vocabulary``, ``term`` and ``code`` columns."""
        typed_df = code_table.selectExpr("vocabulary", "int(code) AS code", "term")
        rows = list(OrderedRows(typed_df, "code"))
        terms_by_field = {}
        for field in CODED_FIELDS:
            entries = sorted((code, term) for name, code, term in rows if name == field)
            if [code for code, _ in entries] != list(range(len(entries))):
                raise BadSetting(
                    f"the {field} codes must count from 0 without gaps or repeats"
                )
            terms_by_field[field] = tuple(term for _, term in entries)
        return cls(**terms_by_field)

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = (
            (field, *entry)
            for field in CODED_FIELDS
            for entry in enumerate(self.terms(field))
        )
        return create_local_df(spark, rows, "vocabulary string, code int, term string")

    @property
    def n_classes(self) -> int:
        return len(self.category)

    def terms(self, field: str) -> tuple[str, ...]:
        return getattr(self, field)
