"""Lookups in vocabularies small enough to inline in the query plan as literals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: object, ddl: str) -> Column:
    """Convert a list or dict to a single literal. Catalyst constant-folds the JSON parsing."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def encode(column: str, terms: Sequence[str]) -> Column:
    """Map a column's value to its index in ``terms``, or to null if there is no exact match."""
    codes = {term: code for code, term in enumerate(terms)}
    return F.try_element_at(constant(codes, "map<string, int>"), column)


def decode(column: str, terms: Sequence[str]) -> Column:
    """Map a column's code to its term. An unknown code is cast to a string."""
    term = F.get(constant(list(terms), "array<string>"), column)
    return F.coalesce(term, F.col(column).cast("string"))
