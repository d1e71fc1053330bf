import os
from functools import cache
from pathlib import Path

import pytest

from curbgrid.layers.zone_map import ZoneMap
from curbgrid.operators.lookup import BROADCAST_SETTING
from curbgrid.runtime import session_builder
from curbgrid.sources.tables import TRIPS
from curbgrid.sources.warehouse import Warehouse
from tests import town as made_up_town

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("curbgrid-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        # The suite runs hundreds of jobs too short to benefit from the JVM's optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        # Use a time zone with daylight saving to catch jobs that shift the trips' local timestamps.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    # Most queries index the same zones, so cache one ZoneMap per data directory.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ZoneMap, "read", staticmethod(cache(ZoneMap.read)))
        yield session


@pytest.fixture(scope="session")
def city() -> str:
    """Return the directory of the shared dataset of about 22,000 trips."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def town(tmp_path_factory) -> str:
    """Write the small edge-case dataset from ``tests.town`` and return its directory."""
    return made_up_town.write(tmp_path_factory.mktemp("town"), made_up_town.tables())


@pytest.fixture(scope="session")
def town_trips(spark, town):
    return TRIPS.read(spark, town)


@pytest.fixture(scope="session")
def town_zones(spark, town) -> ZoneMap:
    return ZoneMap.read(spark, town)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.open(spark, tmp_path.name, str(tmp_path / "lake"))


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(setting):
    """Disable broadcasting to exercise the code paths for large data."""
    setting(BROADCAST_SETTING, -1)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("nothing_is_small")
