"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from reelmill.operators.skew import HOT_KEY_ROWS_SETTING, TASK_ROWS_SETTING
from reelmill.plans.lake import Lake
from reelmill.session import session_builder
from tests import awkward
from tests.support import write_delivery


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a DST time zone, since results must not depend on the zone."""
    session = (
        session_builder("reelmill tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def everything_hot(spark):
    """Lower the hot-key threshold and disable auto-broadcast joins to simulate large data."""
    settings = {
        HOT_KEY_ROWS_SETTING: "10",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def task_rows(spark, everything_hot):
    """Lower the rows-per-task setting to a few hundred and yield its value."""
    rows_per_task = 200
    spark.conf.set(TASK_ROWS_SETTING, rows_per_task)
    yield rows_per_task
    spark.conf.unset(TASK_ROWS_SETTING)


@pytest.fixture(scope="session")
def site_dir():
    """Return the path to the sample dataset: three months of data from a small site."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    rows = awkward.user_rows(), awkward.video_rows(), awkward.event_rows()
    return write_delivery(folder, *rows, files=awkward.event_files())


@pytest.fixture(params=["site", "awkward rows"])
def data_dir(request):
    """Parametrize over the sample dataset and the edge-case dataset, the latter with hot keys."""
    if request.param == "site":
        return request.getfixturevalue("site_dir")
    request.getfixturevalue("everything_hot")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_delivery(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(tmp_path):
    """Create a data lake with empty landing directories."""
    lake = Lake(str(tmp_path / "data"))
    for dataset in ("users", "videos", "events"):
        Path(lake.folders(dataset).landing).mkdir(parents=True)
    return lake
