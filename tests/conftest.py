"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from millrace.session import build_session
from tests.awkward_tables import write_edge_case_tables


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the largest dataset's directory, for models that need more rows to be evaluated."""
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(get_test_data_dir("sf0.001")), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["medium_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the regular tables and the small edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def table_dir(tmp_path: Path) -> Callable[[str, Sequence[dict]], str]:
    """Return a function that writes rows as a table in a temporary data directory; omitted columns are null."""

    def write_table(table_name: str, rows: Sequence[dict]) -> str:
        schema = pq.read_schema(f"{get_test_data_dir('sf0.001')}/{table_name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), tmp_path / f"{table_name}.parquet"
        )
        return str(tmp_path)

    return write_table
