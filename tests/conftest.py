"""Spark fixtures shared by all tests."""

import pytest

from playledger.session import create_local_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with DST, since results must be in UTC regardless."""
    session = create_local_session(
        overrides={"spark.sql.session.timeZone": "America/New_York"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so groups span multiple tasks even in tiny shuffles."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
