"""The interface for loading saved models, and an implementation backed by stored tables."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from blotterflow.errors import SnapshotNotFoundError
from blotterflow.frames import OrderedRows, collect_small, union_all
from blotterflow.models.bayes import GaussianBayes
from blotterflow.models.clusters import Clusters
from blotterflow.models.linear import LinearModel
from blotterflow.models.moments import Moments
from blotterflow.models.snapshot import Model, Snapshot
from blotterflow.models.vocabularies import Vocabularies

VERSIONS_PER_SCAN = 16

TABLE_BY_MODEL = {
    "nb": "saved_bayes",
    "sgd": "saved_linear",
    "pac": "saved_linear",
    "mbk": "saved_centres",
}
_SHARED_COLUMNS = {
    "saved_bayes": ("'nb' AS model_name", "class_code AS code"),
    "saved_linear": ("class_code AS code",),
    "saved_centres": ("'mbk' AS model_name", "cluster_no AS code"),
}


class ModelSource(ABC):
    """A source of versioned snapshots of the ``required`` models. The version list is never cached."""

    def __init__(self, location: str, required: Sequence[str]):
        self._place, self._required = location, required
        self._last_used: Snapshot | None = None

    @abstractmethod
    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""

    @abstractmethod
    def load_all(self, versions: Sequence[int]) -> Iterator[Snapshot]:
        """Yield a snapshot for each version, in the given order."""

    def committed(self) -> list[int]:
        """Like :meth:`versions`, but raise ``SnapshotNotFoundError`` if there are none."""
        versions = self.versions()
        if not versions:
            raise SnapshotNotFoundError(
                f"no committed models in {self._place}; train before scoring"
            )
        return versions

    def load(self, version: int) -> Snapshot:
        """Load a committed version. The most recently loaded snapshot is cached."""
        if self._last_used is None or self._last_used.version != version:
            [snapshot] = self.load_all([version])
            snapshot.require(self._required)
            self._last_used = snapshot
        return self._last_used

    def newest(self) -> Snapshot:
        return self.load(self.committed()[-1])

    def newest_or_none(self) -> Snapshot | None:
        versions = self.versions()
        return self.load(versions[-1]) if versions else None


class ModelTables(ModelSource):
    """Loads snapshots from the ``model_versions`` and ``saved_*`` tables."""

    def __init__(
        self,
        read_table: Callable[[str], DataFrame],
        vocabularies: Vocabularies,
        names: Sequence[str],
    ):
        super().__init__("the table model_versions", names)
        self._read = read_table
        self.vocabularies = vocabularies

    def versions(self) -> list[int]:
        return [row.version_id for row in OrderedRows(self._committed(), "version_id")]

    def versions_as_of(self, timestamps_df: DataFrame) -> DataFrame:
        """Add the highest ``version_id`` committed as of each row's ``at`` timestamp (an as-of join)."""
        commits_df = self._committed().where("saved_at IS NOT NULL")
        events_df = union_all(
            [
                timestamps_df,
                commits_df.selectExpr("saved_at AS at", "version_id AS saved"),
            ]
        )
        latest_version = F.max("saved").over(Window.orderBy("at"))
        return (
            events_df.withColumn("version_id", latest_version)
            .where("saved IS NULL")
            .drop("saved")
        )

    def _committed(self) -> DataFrame:
        return self._read("model_versions").where("is_committed")

    def load_all(self, versions: Sequence[int]) -> Iterator[Snapshot]:
        """Yield snapshots in the given order. A partially written version may lack models or classes."""
        for version_chunk in batched(versions, VERSIONS_PER_SCAN):
            rows_by_key = defaultdict(list)
            for row in self._parameters(version_chunk):
                rows_by_key[row.version_id, row.model_name].append(row)
            for version in version_chunk:
                names = (
                    name for name in self._required if (version, name) in rows_by_key
                )
                models = {
                    name: _rows_to_model(name, rows_by_key[version, name])
                    for name in names
                }
                yield Snapshot(version, self.vocabularies, models)

    def _parameters(self, versions: Sequence[int]) -> list[Row]:
        tables = sorted({TABLE_BY_MODEL[name] for name in self._required})
        table_dfs = (
            self._read(table).selectExpr("*", *_SHARED_COLUMNS[table])
            for table in tables
        )
        parameters_df = union_all(table_dfs).where(F.col("version_id").isin(*versions))
        return collect_small(parameters_df.orderBy("code"), "the saved models")


def _rows_to_model(model_name: str, rows: Sequence[Row]) -> Model:
    def to_array(field: str) -> np.ndarray:
        return np.array([row[field] for row in rows])

    if model_name == "nb":
        moments = Moments(to_array("n_rows"), to_array("means"), to_array("variances"))
        return GaussianBayes(to_array("code"), moments, to_array("smoothing"))
    if model_name == "mbk":
        return Clusters(to_array("code"), to_array("centre"), to_array("n_rows"))
    return LinearModel(to_array("code"), to_array("weights"), to_array("intercept"))
