import os
from pathlib import Path

import pytest

from tallyhouse.operators.skew import BROADCAST_BYTES_SETTING, HOT_ROWS_SETTING
from tallyhouse.sources.csv_files import LARGE_FILE_SETTING
from tests.awkward import generate_edge_case_tables
from tests.support import create_local_session, session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def crowded(spark):
    """Lower the hot-key and broadcast thresholds so small tables use the skew-handling and non-broadcast paths."""
    with session_settings(
        spark, {HOT_ROWS_SETTING: "20", BROADCAST_BYTES_SETTING: "0"}
    ):
        yield


@pytest.fixture
def long_files(spark):
    """Lower the file size threshold so nearly every file uses the large-file code path."""
    with session_settings(spark, {LARGE_FILE_SETTING: "12"}):
        yield


@pytest.fixture(params=["roomy", "crowded"])
def either_route(request):
    """Run a test once with the default thresholds and once with the lowered ones from `crowded`."""
    if request.param == "crowded":
        request.getfixturevalue("crowded")


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Run a test on the sample tables with default thresholds, then on the edge-case tables with `crowded` ones."""
    if request.param == "awkward":
        request.getfixturevalue("crowded")
    return request.getfixturevalue(f"{request.param}_dir")
