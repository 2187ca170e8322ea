import os
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables, write_tables
from tillstream.session import build_session
from tillstream.sources.store import Store

pytest.register_assert_rewrite("tests.compare", "tests.stores")

# Each example runs a Spark job, so use few examples with many rows each.
hypothesis.settings.register_profile(
    "spark", max_examples=8, deadline=None, database=None, derandomize=True
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with a large UTC offset to catch results that depend on the time zone."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
        ),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillstream tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("FATAL")
    return session


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def shop_folder() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_shop_folder() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def bare_store(spark: SparkSession, tmp_path: Path) -> Store:
    """Return a store whose tables have not been created."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def store(bare_store: Store) -> Store:
    return bare_store.create()
