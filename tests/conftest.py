import os
from pathlib import Path

import pytest

from fedstar import Extracts, Identities, Load, get_session
from fedstar.queries.loads import LATEST_RUN
from tests import small_federation
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables() -> Path:
    """Return the folder that holds the generated tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder of the generated tables.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory) -> str:
    """Create an input folder with the hand-written rows from `small_federation`."""
    return write_inputs(tmp_path_factory.mktemp("small"), **small_federation.TABLES)


@pytest.fixture(scope="session")
def small_load(spark, small_dir) -> Load:
    """Return an initial load of the `small_federation` data, shared by all tests."""
    return Load(Identities(Extracts(spark, small_dir)), LATEST_RUN)


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
