import os
from collections.abc import Callable, Iterator
from datetime import datetime

import pytest
from pyspark.sql import SparkSession

from nimbostar.session import build_session
from nimbostar.workspace import Folders, Workspace

# Dummy value for tests, not a real credential.
ACCESS_KEY = "not-a-real-key"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving time. Results must not depend on the time zone."""
    session = build_session(
        "nimbostar-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.executorEnv.NIMBOSTAR_ACCESS_KEY": ACCESS_KEY,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def snapshot_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def space(spark: SparkSession, tmp_path) -> Workspace:
    """Create an empty workspace in a folder whose name requires URI escaping."""
    return Workspace(
        spark,
        Folders.under(str(tmp_path / "trạm one+two")),
        load_time=datetime(2025, 3, 10, 1),
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def machine_in_new_york(spark: SparkSession) -> Iterator[None]:
    time_zone_class = spark._jvm.java.util.TimeZone
    original_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone("America/New_York"))
    yield
    time_zone_class.setDefault(original_zone)
