"""Spark session setup, and the shared folder for data that must survive executor loss."""

import tempfile

from pyspark.sql import SparkSession

from blotterflow.errors import BlotterflowError

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# A live job runs the same dozen short queries on every trigger. These settings cache the generated
# code across triggers and disable debugging and UI overhead that would exceed the query time.
LIVE_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "blotterflow") -> SparkSession:
    """Return the active session or create one, leaving master and resources to ``spark-submit``."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    return (
        SparkSession.builder.appName(app_name).config(map=LIVE_SETTINGS).getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a session on a single machine may do without one; it gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise BlotterflowError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="blotterflow-"))
    return context.getCheckpointDir()
