import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tallyloom.session import build_session
from tests.helpers import LARGE_DATA_SETTINGS, changed_settings, write_feeds
from tests.messy import generate_messy_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the current test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def large_data_plans(settings):
    settings(LARGE_DATA_SETTINGS)


@pytest.fixture(params=["small-data plan", "large-data plan"])
def either_plan(request):
    if request.param == "large-data plan":
        request.getfixturevalue("large_data_plans")


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("messy"), **generate_messy_feeds(seed=1))


@pytest.fixture(params=["sample", "messy"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
