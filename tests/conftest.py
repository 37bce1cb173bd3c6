import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.support import to_arrow_table, append_input_file
from zonewatt.session import create_session
from zonewatt.sources.inputs import INPUT_TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.python.unix.domain.socket.enabled": "true",
        # Results must not depend on the session time zone, so test in one with DST and a half-hour UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to realistic tables with enough rows for model training."""
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in INPUT_TABLES:
        append_input_file(data_dir, table_name, to_arrow_table(table_name, []))
    return str(data_dir)
