"""The model store, which is the only state shared between a trainer and its scorers."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotterflow.errors import IncompleteSnapshot, VersionConflictError
from blotterflow.models.snapshot import Model, Snapshot
from blotterflow.models.vocabularies import Vocabularies
from blotterflow.schema import MODELS
from blotterflow.sinks.paths import SharedPath
from blotterflow.sources.saved_models import ModelSource


class ModelStore(ModelSource):
    """Versioned snapshots of the ``required`` models, for a single writer and multiple readers.

    Each snapshot is a single file, committed atomically by renaming its draft. Readers therefore
    see either all models of a version or none, and committed versions are immutable.
    """

    def __init__(self, folder: SharedPath, required: Sequence[str] = MODELS):
        super().__init__(str(folder), required)
        self._folder, self._newest_seen = folder, None

    def newest(self) -> Snapshot:
        """Load the latest snapshot. Later calls probe for the next version to avoid a listing."""
        version = self._newest_seen
        while version is not None and self.file_of(version + 1).exists():
            version += 1
        if version is None or (self._folder / _gap_marker_name(version)).exists():
            version = self.committed()[-1]
        self._newest_seen = version
        return self.load(version)

    def versions(self) -> list[int]:
        return self._folder.numbers("version-", ".json")

    def load_all(self, versions: Sequence[int]) -> Iterator[Snapshot]:
        for version in versions:
            yield Snapshot.from_json(self.file_of(version).read_text())

    def parent_of(self, snapshot: Snapshot) -> Snapshot | None:
        """Load the version from before the snapshot's last batch, or None if it was the first."""
        return None if snapshot.parent is None else self.load(snapshot.parent)

    def lineage(self) -> Iterator[Snapshot]:
        """Yield the latest snapshot and its ancestors, which excludes superseded versions."""
        snapshot = self.newest_or_none()
        while snapshot is not None:
            yield snapshot
            snapshot = self.parent_of(snapshot)

    def file_of(self, version: int) -> SharedPath:
        return self._folder / _snapshot_file_name(version)

    def publish_documents(self, documents_df: DataFrame) -> None:
        """Write each ``version_id``'s ``document`` with Spark, and publish the committed versions.

        Versions without ``is_committed`` remain drafts, and existing versions are skipped.
        Raises without publishing anything if a committed version is not ``is_complete``.
        """
        state = F.expr(
            "if(is_committed, if(is_complete, 'whole', 'lacking'), 'unfinished')"
        )
        output_df = documents_df.select(state.alias("state"), "version_id", "document")
        with self._folder.scratch() as draft:
            output_df.write.partitionBy("state", "version_id").text(
                str(draft), compression="none"
            )
            if incomplete_versions := (draft / "state=lacking").numbers("version_id="):
                raise IncompleteSnapshot(
                    f"version {incomplete_versions[0]} is committed but lacks a model"
                )
            new_versions = sorted(
                {*(draft / "state=whole").numbers("version_id=")} - {*self.versions()}
            )
            self._note_gaps(new_versions)
            for version in new_versions:
                part_file = (draft / f"state=whole/version_id={version}").only_file()
                part_file.move_to(self.file_of(version))
            if (draft / "state=unfinished").exists():
                (draft / "state=unfinished").move_to(self._folder.new_draft())

    def publish(self, snapshot: Snapshot) -> bool:
        """Save and commit a snapshot. Return False and change nothing if its version exists."""
        snapshot.require(self._required)
        if not self.file_of(snapshot.version - 1).exists():
            self._note_gaps([snapshot.version])
        is_new = self._folder.publish_text(
            _snapshot_file_name(snapshot.version), snapshot.to_json()
        )
        if is_new:
            self._last_used = snapshot
        return is_new

    def publish_new(self, snapshot: Snapshot) -> Snapshot:
        """Like :meth:`publish`, but raise if another writer has already committed the version."""
        if not self.publish(snapshot):
            raise VersionConflictError(
                f"another job has saved version {snapshot.version} in {self._place}"
            )
        return snapshot

    def publish_next(
        self,
        vocabularies: Vocabularies,
        models: Mapping[str, Model | None],
        **notes: object,
    ) -> Snapshot:
        """Commit newly trained ``models`` as the next version.

        If the latest version has the same vocabularies, its other models are carried over, so they
        remain available to scorers when only one model is retrained.
        """
        latest = list(self.load_all(self.versions()[-1:]))
        if latest and latest[0].vocabularies == vocabularies:
            return self._publish_after(latest[0], models, notes)
        return self._publish_after(Snapshot(0, vocabularies, {}), models, notes)

    def publish_revision(self, base: Snapshot, **updated_models: Model) -> Snapshot:
        """Commit a new version that replaces some of the models in ``base``.

        ``base`` is committed first if it is not in this store. Otherwise the stored copy takes
        precedence, which preserves trainer progress and any models the caller did not load.
        """
        self.publish(base)
        stored_base = self.load(base.version)
        return self._publish_after(
            stored_base, updated_models, {**stored_base.notes, "based_on": base.version}
        )

    def save_unfinished(self, snapshot: Snapshot) -> None:
        """Write a draft without committing it, to simulate an interrupted save."""
        self._folder.new_draft().write_text(snapshot.to_json())

    def _note_gaps(self, new_versions: Sequence[int]) -> None:
        """Write gap markers so that probing readers can detect skipped version numbers."""
        for version, next_version in pairwise(
            sorted({*self.versions()[-1:], *new_versions})
        ):
            if next_version > version + 1:
                self._folder.publish_text(_gap_marker_name(version), "")

    def _publish_after(
        self,
        base: Snapshot,
        models: Mapping[str, Model | None],
        notes: Mapping[str, object],
    ) -> Snapshot:
        version = max(self.versions(), default=0) + 1
        all_models = {**base.models, **models}
        return self.publish_new(
            replace(base, version=version, models=all_models, notes=notes)
        )


def _snapshot_file_name(version: int) -> str:
    return f"version-{version:010d}.json"


def _gap_marker_name(version: int) -> str:
    return f"_gap-after-{version}"
