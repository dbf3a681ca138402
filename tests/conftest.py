"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from smeltery.lake import Lake
from smeltery.operators import joins
from smeltery.session import PARALLEL_SMALL_WRITES, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "6g")
        .config(map=PARALLEL_SMALL_WRITES)
        # Tests repeatedly compile the same small plans; these two settings reuse generated code.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_ansi_mode(request, spark):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Treat every table as too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def executed(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written or collected during the test."""
    plans, dataframe_cls = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "write", property(capture_plan(dataframe_cls.write.fget))
    )
    monkeypatch.setattr(dataframe_cls, "collect", capture_plan(dataframe_cls.collect))
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield plans
