"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests import hostile
from wardline.session import local_session


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    """Write tables with all kinds of dirty data in every column and a third of the rows on one hot key."""
    return hostile.write_tables(tmp_path_factory.mktemp("hostile"), **hostile.tables())


@pytest.fixture(scope="session")
def acceptable_dir(tmp_path_factory) -> str:
    return hostile.write_tables(
        tmp_path_factory.mktemp("acceptable"), **hostile.make_valid_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return hostile.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark settings for the duration of a test."""
    original_conf = {}

    def set_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Force large-data code paths: disable auto-broadcast and partition coalescing, and lower the hot-key threshold."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.wardline.hotKeyRows": 20,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
