import os
from pathlib import Path

import pytest

from tests import markets
from tickerloom.session import get_local_session


@pytest.fixture(scope="session")
def spark():
    session = get_local_session(cores=8, memory="6g")
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_market() -> str:
    """Return the directory of realistic sample tables: forty tickers in ten lists."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory) -> str:
    """Return a directory of small tables that consist mostly of edge cases."""
    return markets.write_market_data(
        tmp_path_factory.mktemp("odd_market"), markets.make_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    return markets.write_market_data(tmp_path_factory.mktemp("empty_market"), {})
