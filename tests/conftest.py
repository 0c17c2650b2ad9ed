import os
from pathlib import Path

import pytest

from postpulse.operators import joins
from postpulse.session import build_session
from postpulse.sources.tables import Warehouse
from tests.awkward import write_edge_case_tables
from tests.helpers import large_data_paths


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone far from UTC, with daylight saving, to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.at(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def inputs_are_large(monkeypatch):
    """Lower the large-input threshold so that small tables trigger pruning and hot key detection."""
    monkeypatch.setattr(joins, "LARGE_INPUT_BYTES", 0)


@pytest.fixture
def nothing_is_small(spark):
    with large_data_paths(spark):
        yield


@pytest.fixture(params=["sample", "awkward", "awkward-as-large"])
def data(request) -> str:
    """Return an input directory: sample data, edge-case data, or edge-case data with large-input code paths forced."""
    if request.param == "awkward-as-large":
        request.getfixturevalue("nothing_is_small")
    return request.getfixturevalue(
        "sample_data" if request.param == "sample" else "awkward_data"
    )
