"""Shared Spark fixtures for the test suite."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import LARGE_SCALE_CONF, session_settings, get_or_create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return get_or_create_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(params=["small", "huge"])
def either_size(request, spark) -> Iterator[None]:
    """Run a test twice: with defaults, then with low thresholds that force large-table handling."""
    with session_settings(spark, LARGE_SCALE_CONF if request.param == "huge" else {}):
        yield
