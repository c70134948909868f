import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

import tallymill
from tallymill.sinks import Warehouse
from tallymill.sources.tables import SCHEMAS
from tests.awkward_tables import EdgeCaseGenerator, make_arrow_table, write_tables


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """SparkSession in a time zone with DST. Results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config(
            "spark.executorEnv.PYTHONPATH", str(Path(tallymill.__file__).parent.parent)
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of raw tables with typical data."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Directory of raw tables large enough that sketch results are approximate."""
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of raw tables with edge-case data."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory of empty raw tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def table(spark):
    """Factory that builds a DataFrame from rows and a DDL schema or raw table name."""

    def make_df(schema_or_name: str, rows=()):
        return spark.createDataFrame(
            make_arrow_table(schema_or_name, rows),
            SCHEMAS.get(schema_or_name, schema_or_name),
        )

    return make_df
