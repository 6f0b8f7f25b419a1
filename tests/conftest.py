import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from regtrail import HistoryStore, start_session

# Each example runs Spark jobs, so use a few examples with many cases each and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            # Retry a failed task once to mimic a cluster.
            "spark.master": "local[*, 2]",
            "spark.sql.shuffle.partitions": "8",
            # Compilation dominates the many small jobs, so limit JIT work and enlarge code caches.
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


def pytest_addoption(parser) -> None:
    parser.addoption(
        "--tables", default="sf0.01", help="the folder in TEST_DATA_DIR to query"
    )


@pytest.fixture(scope="session")
def data_dir(data_root, pytestconfig) -> str:
    return str(data_root / pytestconfig.getoption("--tables", "sf0.01"))


@pytest.fixture(scope="session")
def large_data_dir(data_root) -> str:
    """Return the path of a dataset large enough for sketch estimation and model evaluation."""
    return str(data_root / "sf0.1")


@pytest.fixture
def store(spark, tmp_path) -> HistoryStore:
    return HistoryStore(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    previous_settings = []

    def set_conf(name: str, value: object) -> None:
        previous_settings.append((name, spark.conf.get(name, None)))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in reversed(previous_settings):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(configure) -> None:
    """Disable automatic broadcast joins to exercise the plans used for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
