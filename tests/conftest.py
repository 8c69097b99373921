from __future__ import annotations

import os

import pytest

from candor.session import build_session
from tests import odd_data
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Exclude the working directory from the workers' sys.path to verify they don't need the package.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            # Use a large UTC offset to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_data.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory in which all tables are empty except those of the saved model."""
    model_tables = {
        name: rows
        for name, rows in odd_data.tables().items()
        if name.startswith("model_")
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **model_tables)


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
