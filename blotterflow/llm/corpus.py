"""A document DataFrame wrapper that prevents name collisions with columns added by operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotterflow.errors import BadSetting

# Composite key used to identify and sort documents. Both columns are non-null.
DOC_KEY = ("doc_rank", "text_hash")

_NULL_ID_RANK = 2**63 - 1


def rank_to_doc_id(rank: Column | str) -> Column:
    """Convert a ``doc_rank`` back to its nullable ``doc_id``."""
    return F.nullif(rank, F.lit(_NULL_ID_RANK))


def assign_fold(doc_id: Column, n_folds: int) -> Column:
    """Assign a deterministic fold from the CRC-32 of the id as a string, or -1 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % n_folds, F.lit(-1))


class Corpus:
    """Wraps documents as ``rows``: the input columns under positional aliases, plus ``DOC_KEY``."""

    def __init__(self, docs: DataFrame):
        self.spark = docs.sparkSession
        self._names = {f"input_{idx}": name for idx, name in enumerate(docs.columns)}
        self.doc_id = self.column("doc_id").cast("long")
        self.text = F.coalesce(self.column("text").cast("string"), F.lit(""))
        self.text_bytes = self.text.cast("binary")
        self.rows = docs.toDF(*self._names).select(
            "*",
            F.coalesce(self.doc_id, F.lit(_NULL_ID_RANK)).alias("doc_rank"),
            F.xxhash64(self.text).alias("text_hash"),
        )

    @property
    def named(self) -> DataFrame:
        """``rows`` plus ``doc_id`` and ``text``, so another operator can't overwrite the inputs."""
        return self.rows.withColumns(
            {name: self.column(name) for name in ("doc_id", "text")}
        )

    def column(self, name: str) -> Column:
        """Resolve an input column name to its aliased column in ``rows``."""
        alias = self._inner_name(name)
        if alias is None:
            raise BadSetting(f"the documents have no column {name}")
        return F.col(alias)

    def label(self, name: str) -> Column:
        """Cast an input column to string, using an empty string for nulls or a missing column."""
        alias = self._inner_name(name)
        return (
            F.coalesce(F.col(alias).cast("string"), F.lit("")) if alias else F.lit("")
        )

    def restore(self, df: DataFrame, **results: Column) -> DataFrame:
        """Select the input columns of ``df`` under their original names, followed by ``results``.

        A result column replaces an input column of the same name in its original position.
        """
        replaced_names = {name.lower() for name in self._names.values()} & set(results)
        input_cols = (
            results.get(name.lower(), F.col(alias)).alias(name)
            for alias, name in self._names.items()
        )
        new_cols = (
            column.alias(name)
            for name, column in results.items()
            if name not in replaced_names
        )
        return df.select(*input_cols, *new_cols)

    def _inner_name(self, name: str) -> str | None:
        matches = (
            alias
            for alias, original in self._names.items()
            if original.lower() == name.lower()
        )
        return next(matches, None)
