import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from plantlake import Lake, build_session
from tests.awkward import EdgeCaseTables
from tests.lakes import build_lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.driver.memory": "6g",
        # Tests run many tiny jobs, so favor fast JIT compilation over full optimization.
        "spark.driver.extraJavaOptions": (
            "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:+UseParallelGC "
            "-XX:ReservedCodeCacheSize=512m -XX:+UseTransparentHugePages"
        ),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables():
    return EdgeCaseTables(seed=2).tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables):
    return build_lake(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture
def awkward_lake(spark, awkward_dir, tmp_path):
    """Return a lake that reads the edge-case tables and writes to a per-test directory."""
    return Lake(spark, awkward_dir, tmp_path)


@pytest.fixture
def lake_of(spark, tmp_path):
    """Return a factory that builds a lake from tables given as lists of dicts."""
    return lambda **tables: Lake(spark, build_lake(tmp_path, **tables))


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf
