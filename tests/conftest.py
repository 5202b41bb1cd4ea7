"""Fixtures shared by all tests."""

import os
import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.shops import generate_edge_case_shop, write_extracts
from tillhouse.session import build_session

pytest.register_assert_rewrite("tests.compare")

# The JVM's optimizing JIT compiler costs more time than it saves on thousands of tiny jobs.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a non-UTC zone with DST, since results must be time zone independent."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            # Without checksum files, a local write creates half as many files.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure: Callable[[dict[str, str]], None]) -> None:
    """Make small inputs run like large ones, with many partitions, many files and shuffle joins."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def jdbc_url(spark: SparkSession) -> str:
    """Return the URL of an empty in-memory Derby database in the driver JVM, with no log file."""
    system = spark._jvm.java.lang.System
    system.setProperty("derby.stream.error.method", "java.io.Writer.nullWriter")
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def _get_sample_dir(name: str) -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{data_dir}/{name}"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic extracts for a small shop."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the directory of extracts large enough to measure estimate and model accuracy."""
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of edge-case extracts with ties, nulls, duplicates and boundary values."""
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_shop(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of extracts with no rows."""
    return write_extracts(tmp_path_factory.mktemp("empty"))
