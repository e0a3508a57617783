"""Access to a folder of stored tables, each a ``<name>.parquet`` file or folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from blotterflow.models.snapshot import Model, Snapshot
from blotterflow.models.vocabularies import Vocabularies
from blotterflow.operators.features import featurize, featurize_valid_records
from blotterflow.schema import LABELLED, MODELS, UNLABELLED, Layout
from blotterflow.sinks.model_store import ModelStore
from blotterflow.sinks.paths import SharedPath, resolve_output_folder
from blotterflow.sources.lines import (
    LINES_DDL,
    Source,
    file_stream_reader,
    stored_line_source,
)
from blotterflow.sources.saved_models import TABLE_BY_MODEL, ModelSource, ModelTables

SLICE_BYTES = 512 * 2**30

TABLE_SCHEMAS = {
    "labelled_records": f"record_id bigint, batch_id bigint, {LABELLED.ddl}",
    "unlabelled_records": f"{UNLABELLED.ddl}, batch_id bigint",
    "train_lines": LINES_DDL,
    "score_lines": LINES_DDL,
    "archive_lines": "line_id bigint, payload string",
    "accuracy_lines": "run_id bigint, line_no int, batch_size int, payload string",
    "vocabularies": "term string, vocabulary string, code int",
    "model_versions": "version_id bigint, saved_at timestamp_ntz, is_committed boolean",
    "saved_bayes": (
        "version_id bigint, class_code int, n_rows bigint,"
        " means array<double>, variances array<double>, smoothing double"
    ),
    "saved_linear": (
        "version_id bigint, model_name string, class_code int,"
        " weights array<double>, intercept double"
    ),
    "saved_centres": "version_id bigint, cluster_no int, centre array<double>, n_rows bigint",
}
_RECORD_TABLES = {
    LABELLED.source: "labelled_records",
    UNLABELLED.source: "unlabelled_records",
}


class Dataset:
    """Reads the tables under ``data_dir`` with their declared schemas.

    Saved models and vocabularies are also loaded from those tables, unless ``model_dir`` points to
    a model store written by a training job.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, model_dir: str | None = None
    ):
        self.spark = spark
        self._data_dir = data_dir
        self._model_folder = None if model_dir is None else SharedPath(spark, model_dir)

    def read(self, table: str) -> DataFrame:
        reader = self.spark.read.schema(TABLE_SCHEMAS[table])
        return reader.parquet(f"{self._data_dir}/{table}.parquet")

    def stream(self, table: str) -> DataFrame:
        """Read a table as a file stream, including existing files and any added later.

        Trigger size is capped, so a failure during a backlog loses at most one micro-batch of work.
        """
        reader = file_stream_reader(self.spark).schema(TABLE_SCHEMAS[table])
        reader = reader.option("maxBytesPerTrigger", SLICE_BYTES)
        # The braces make the path a glob, which a file stream accepts even for a single file.
        return reader.parquet(f"{self._data_dir}/{{{table}.parquet}}")

    def lines(self, layout: Layout) -> DataFrame:
        return self.read(f"{layout.source}_lines")

    def line_source(self, layout: Layout) -> Source:
        return stored_line_source(self.stream(f"{layout.source}_lines"))

    @cached_property
    def vocabularies(self) -> Vocabularies:
        if self._model_folder is None:
            return Vocabularies.from_table(self.read("vocabularies"))
        return ModelStore(self._model_folder, required=()).newest().vocabularies

    def records(self, layout: Layout) -> DataFrame:
        return self.read(_RECORD_TABLES[layout.source])

    def checked(self, layout: Layout) -> DataFrame:
        """Return every stored record with its features or its rejection reason."""
        return featurize(
            self.records(layout), self.vocabularies, layout.without_free_text()
        )

    def labelled(self) -> DataFrame:
        """Return ``record_id``, ``batch_id``, ``label`` and features for valid labelled records."""
        return featurize_valid_records(
            self.records(LABELLED), self.vocabularies, LABELLED
        )

    def unlabelled(self) -> DataFrame:
        """Return ``id``, ``batch_id`` and features for valid unlabelled records."""
        return featurize_valid_records(
            self.records(UNLABELLED), self.vocabularies, UNLABELLED
        )

    def model_tables(self, *model_names: str) -> ModelTables:
        """Return a source backed by the stored tables for the given models (all four by default)."""
        return ModelTables(self.read, self.vocabularies, model_names or MODELS)

    def saved_models(self, *model_names: str) -> ModelSource:
        """Return the configured source for the given models (all four by default)."""
        if self._model_folder is None:
            return self.model_tables(*model_names)
        return ModelStore(self._model_folder, model_names or MODELS)

    def snapshot(self, *model_names: str) -> Snapshot:
        """Load the latest committed version of the given models (all four by default)."""
        return self.saved_models(*model_names).newest().only(model_names or MODELS)

    def save_revision(
        self, base: Snapshot, output_dir: str | None, **updated_models: Model
    ) -> Snapshot:
        """Commit a new version of ``base`` to the model folder if set, otherwise to the job's output.

        Unchanged models are carried over from their source. The stored tables are never modified.
        Returns the new version reloaded from storage, as a scorer would see it.
        """
        folder = (
            self._model_folder
            or resolve_output_folder(self.spark, output_dir) / "models"
        )
        if self._model_folder is None and len(base.models) < len(MODELS):
            data_path = SharedPath(self.spark, self._data_dir)
            stored_names = (
                name
                for name in MODELS
                if (data_path / f"{TABLE_BY_MODEL[name]}.parquet").exists()
            )
            [base] = self.model_tables(*stored_names).load_all([base.version])
        version = (
            ModelStore(folder, list(updated_models))
            .publish_revision(base, **updated_models)
            .version
        )
        return ModelStore(folder, list(updated_models)).load(version)
