import os

import pytest

from tallymap.session import get_session
from tests.support.awkward import make_degenerate_geometry_tables
from tests.support.build import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # A time zone with daylight saving exposes any time arithmetic that depends on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def _sample_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the tables sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables():
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_tables():
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def lattice_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("lattice"), **make_degenerate_geometry_tables(seed=1)
    )


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request):
    """Return a directory of tables, parametrized over realistic sample data and edge cases."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
