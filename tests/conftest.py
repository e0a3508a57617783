import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from blotterflow.session import LIVE_SETTINGS
from blotterflow.sinks.paths import SharedPath
from tests import town

pytest.register_assert_rewrite("tests.compare")

_JVM_OPTIONS = (
    "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC -Xms2g -XX:MetaspaceSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    """Shared SparkSession, set to a time zone with DST to verify that no job depends on the zone.

    The suite runs many small jobs, so the JVM's caches are sized to hold all the generated code.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _JVM_OPTIONS)
        .config(map=LIVE_SETTINGS)
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample dataset, large enough to distinguish a working learner from a broken one."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Small dataset covering every kind of edge-case row."""
    return town.write_tables(tmp_path_factory.mktemp("odd"), **town.edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Dataset with vocabularies and saved models, but no records or stream lines."""
    return town.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path) -> SharedPath:
    return SharedPath(spark, tmp_path)


@pytest.fixture
def settings(spark):
    """Yield a function that sets Spark config values for the duration of one test."""
    overridden_keys = []

    def set_conf(key: str, value: str) -> None:
        spark.conf.set(key, value)
        overridden_keys.append(key)

    yield set_conf
    for key in reversed(overridden_keys):
        spark.conf.unset(key)
