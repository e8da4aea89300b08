import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cartcast.runtime import build_session
from tests.odd_shop import generate_edge_case_tables
from tests.support import SKEW_JOIN_CONF, configured, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a Spark session in a non-UTC time zone, since results must not depend on the session time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("cartcast tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Return the directory of the standard test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd() -> dict[str, list[tuple]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd)


@pytest.fixture(scope="session")
def empty_dir(odd, tmp_path_factory) -> str:
    """Return a directory with a saved model and otherwise empty tables."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), {"model_nodes": odd["model_nodes"]}
    )


@pytest.fixture(params=[{}, SKEW_JOIN_CONF], ids=["plain", "spread out"])
def either_plan(spark, request) -> Iterator[None]:
    """Run a test with the default config, then with one that simulates skewed keys and large lookup tables."""
    with configured(spark, request.param):
        yield
