import os
from pathlib import Path

import pytest

from linkloom.session import get_or_create_session
from linkloom.storage.files import Folder
from tests.helpers import connect_duckdb
from tests.odd_rows import write_edge_case_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return get_or_create_session("linkloom tests", settings)


@pytest.fixture(scope="session")
def data_folder():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshot(data_folder, tmp_path_factory):
    """Return the path to a copy of the smallest snapshot with edge-case rows added to every table."""
    snapshot_dir = tmp_path_factory.mktemp("snapshot")
    write_edge_case_snapshot(data_folder / "sf0.001", snapshot_dir)
    return str(snapshot_dir)


@pytest.fixture(scope="session")
def duck(snapshot):
    return connect_duckdb(snapshot)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
