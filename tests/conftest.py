import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from stormledger.session import build_session
from stormledger.sources.scratch import create_local_table
from stormledger.sources.workspace import Workspace
from tests.odd_tables import build_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Fail on codegen compilation errors instead of falling back to slower execution.
        "spark.sql.codegen.fallback": "false",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return build_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd_tables, tmp_path_factory) -> str:
    return write_tables(odd_tables, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def workspace(tmp_path) -> Workspace:
    return Workspace(str(tmp_path / "workspace"))


@pytest.fixture
def frame(spark) -> Callable:
    """Return a DataFrame factory that takes a schema and rows; non-tuples become one-column rows."""

    def create_df(schema: str, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return create_local_table(spark, rows, schema).frame

    return create_df


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
