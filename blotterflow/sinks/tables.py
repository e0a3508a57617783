"""Parquet tables with idempotent writes, so retrying after a failure does not duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotterflow.sinks.paths import SharedPath

ACCEPTED = "outcome = 'accepted'"
REJECTED = "outcome = 'rejected'"
ANY_OUTCOME = "true"


def with_outcome(validated_df: DataFrame) -> DataFrame:
    """Add the ``outcome`` partition column: rejected if a row has a ``reason``, else accepted.

    Accepted and rejected rows can then be written in one pass, and readers prune the other partition.
    """
    outcome = F.when(F.isnull("reason"), "accepted").otherwise("rejected")
    return validated_df.withColumn("outcome", outcome)


class VersionedTable:
    """A table that is overwritten in full. The highest ``version=N`` folder holds the current data.

    Older versions are removed once a new one is committed, so the folder reads as a plain table.
    """

    def __init__(self, folder: SharedPath):
        self._folder = folder

    def replace(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        self._folder.publish_parquet(f"version={self.version() + 1}", df, *partition_by)
        for version in self._folder.numbers("version=")[:-1]:
            self._folder.retire(f"version={version}")
        return self.read(df.schema)

    def replace_checked(self, validated_df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite the table, partitioned by ``outcome``, and return the accepted rows."""
        stored_df = self.replace(with_outcome(validated_df), "outcome", *partition_by)
        return stored_df.where(ACCEPTED).drop("outcome", "reason", "raw_text")

    def read(self, schema: StructType | str) -> DataFrame:
        return (self._folder / f"version={self.version()}").read_parquet(schema)

    def version(self) -> int:
        """Return the current version number, or 0 if nothing has been written."""
        return max(self._folder.numbers("version="), default=0)


class AppendTable:
    """An append-only table of numbered partitions, each written at most once."""

    def __init__(self, folder: SharedPath, ddl: str):
        self._folder, self._ddl = folder, ddl

    def parts(self) -> list[int]:
        return self._folder.numbers("part=")

    def next_part(self) -> int:
        return max(self.parts(), default=-1) + 1

    def append(self, df: DataFrame, part: int) -> None:
        """Write ``df`` as the given partition, unless that partition already exists."""
        self._folder.publish_parquet(f"part={part}", df)

    def read(self, partition_filter: str = "true") -> DataFrame:
        """Read the partitions that match a SQL predicate on the ``part`` column."""
        return (
            self._folder.read_parquet(f"{self._ddl}, part bigint")
            .where(partition_filter)
            .drop("part")
        )


class UpsertTable:
    """A merge-on-read table that keeps, per ``key``, the row with the highest ``precedence`` values.

    To avoid rewriting the whole table on every upsert, each write stores only its own deduplicated
    rows as a delta. Readers merge the deltas into the latest full snapshot, and every
    ``writes_per_copy``-th write compacts them into a new snapshot.
    """

    def __init__(
        self,
        folder: SharedPath,
        ddl: str,
        key: str,
        precedence: Sequence[str],
        writes_per_copy: int = 16,
    ):
        self._copies = AppendTable(folder / "copies", ddl)
        self._changes = AppendTable(folder / "changes", ddl)
        self._key = key
        self._precedence = precedence
        self._writes_per_copy = writes_per_copy

    def upsert(self, df: DataFrame, write_no: int) -> None:
        """Upsert ``df``. Write numbers must increase; retrying the last write is a no-op."""
        snapshot_part, delta_parts = self._current_parts()
        if write_no <= max([snapshot_part, *delta_parts]):
            return
        if snapshot_part < 0:
            self._copies.append(self._winners(df), write_no)
        elif len(delta_parts) + 1 < self._writes_per_copy:
            self._changes.append(self._winners(df), write_no)
        else:
            self._copies.append(
                self._winners(self._candidates().unionByName(df)), write_no
            )

    def read(self) -> DataFrame:
        candidates_df = self._candidates()
        return (
            self._winners(candidates_df) if self._current_parts()[1] else candidates_df
        )

    def _current_parts(self) -> tuple[int, list[int]]:
        snapshot_part = max(self._copies.parts(), default=-1)
        return snapshot_part, [
            part for part in self._changes.parts() if part > snapshot_part
        ]

    def _candidates(self) -> DataFrame:
        snapshot_part, delta_parts = self._current_parts()
        snapshot_df = self._copies.read(f"part = {snapshot_part}")
        return (
            snapshot_df.unionByName(self._changes.read(f"part > {snapshot_part}"))
            if delta_parts
            else snapshot_df
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        value_columns = df.drop(self._key, *self._precedence).columns
        max_row = F.max(F.struct(*self._precedence, *value_columns)).alias("winner")
        return df.groupBy(self._key).agg(max_row).select(self._key, "winner.*")


class BatchTable:
    """Validated records from a line stream, partitioned by batch and outcome and deduplicated by line.

    A batch may span several triggers. Lines may be redelivered in the same trigger after a failure,
    or in a later one if the sender retries.
    """

    def __init__(self, folder: SharedPath):
        self._folder = folder
        self._is_resuming = True

    def batch_ids(self) -> list[int]:
        return self._folder.numbers("batch_id=")

    def trigger_nos(self) -> list[int]:
        """Return the numbers of the triggers that have written data."""
        return sorted(set((self._folder / "batch_id=*").numbers("trigger=")))

    def batches_of(self, trigger_no: int) -> list[int]:
        """Return the IDs of the batches that a trigger has added lines to."""
        return self._folder.numbers("batch_id=", f"/trigger={trigger_no}")

    def append(self, validated_df: DataFrame, trigger_no: int) -> list[int]:
        """Append the records of new lines and return the trigger's batch IDs (see :meth:`batches_of`).

        Batches that an interrupted run already committed for this trigger are skipped before parsing.
        """
        df = with_outcome(validated_df)
        committed_batch_ids = []
        if self._is_resuming:
            committed_batch_ids = self.batches_of(trigger_no)
            self._is_resuming = False
        if committed_batch_ids:
            df = df.where(~F.col("batch_id").isin(committed_batch_ids))

        with self._folder.scratch() as staging_dir:
            df.write.partitionBy("batch_id", "outcome").parquet(str(staging_dir))
            schema = df.drop("batch_id").schema
            for batch_id in staging_dir.numbers("batch_id="):
                partition = f"batch_id={batch_id}"
                if self._merge(
                    staging_dir / partition,
                    self._folder / partition,
                    schema,
                    trigger_no,
                ):
                    committed_batch_ids.append(batch_id)
        return sorted(committed_batch_ids)

    def read(self, ddl: str, outcome_filter: str = ACCEPTED) -> DataFrame:
        """Read the given columns of the rows matching ``outcome_filter`` (accepted by default)."""
        return (
            self._folder.read_parquet(f"{ddl}, outcome string")
            .where(outcome_filter)
            .drop("outcome")
        )

    def read_batches(
        self, ddl: str, batch_ids: Sequence[int], outcome_filter: str = ACCEPTED
    ) -> DataFrame:
        """Like :meth:`read`, but only for the given stored batches, without listing other partitions."""
        reader = self._folder.spark.read.schema(f"{ddl}, outcome string")
        batch_paths = [f"{self._folder}/batch_id={batch_id}" for batch_id in batch_ids]
        df = reader.option("basePath", str(self._folder)).parquet(*batch_paths)
        return df.where(outcome_filter).drop("outcome", "trigger")

    @staticmethod
    def _merge(
        staging_dir: SharedPath,
        batch_dir: SharedPath,
        schema: StructType,
        trigger_no: int,
    ) -> bool:
        """Merge a trigger's rows into a batch. Return False if other triggers already wrote them all."""
        partition = f"trigger={trigger_no}"
        existing_triggers = batch_dir.numbers("trigger=") if batch_dir.exists() else []
        if trigger_no in existing_triggers:
            return True
        if existing_triggers:
            staged_ids_df, existing_ids_df = (
                path.read_parquet("line_id bigint") for path in (staging_dir, batch_dir)
            )
            min_id, max_id = staged_ids_df.agg(
                F.min("line_id"), F.max("line_id")
            ).first()
            overlap_df = existing_ids_df.where(F.col("line_id").between(min_id, max_id))
            if not overlap_df.isEmpty():
                new_df = staging_dir.read_parquet(schema).join(
                    overlap_df.distinct(), "line_id", "left_anti"
                )
                return not new_df.isEmpty() and batch_dir.publish_parquet(
                    partition, new_df, "outcome"
                )
        staging_dir.move_to(batch_dir / partition)
        return True


class BatchOverwriteTable:
    """A table partitioned by batch, where each write fully overwrites the partitions it touches."""

    def __init__(self, folder: SharedPath):
        self._folder = folder

    def replace(self, df: DataFrame) -> None:
        with self._folder.scratch() as staging_dir:
            df.write.partitionBy("batch_id").parquet(str(staging_dir))
            for partition in (
                f"batch_id={batch_id}" for batch_id in staging_dir.numbers("batch_id=")
            ):
                if (self._folder / partition).exists():
                    self._folder.retire(partition)
                (staging_dir / partition).move_to(self._folder / partition)

    def read(self, ddl: str) -> DataFrame:
        return self._folder.read_parquet(ddl)
