"""Shared fixtures for the SparkSession and staging directories."""

import pytest

from tests.event_log import SessionActivity
from tests.staged import EdgeCaseGenerator, stage
from tillhouse.session import SHARED_FOLDER_SETTING, build_session
from tillhouse.sources.warehouse import Warehouse

UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
}


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so test with one far from UTC.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxPlanStringLength": "20000",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()


@pytest.fixture
def spark(session):
    """Yield the shared SparkSession, then assert that the test ran no cross joins or row-at-a-time Python UDFs."""
    activity = SessionActivity(session)
    yield session
    assert not activity.operators() & UNSCALABLE_OPERATORS


@pytest.fixture(scope="session")
def awkward_tables():
    return EdgeCaseGenerator(seed=7).tables()


@pytest.fixture(scope="session")
def awkward(awkward_tables, tmp_path_factory):
    """Create a staging directory with edge-case data: nulls, ties, duplicates and hot keys."""
    return stage(tmp_path_factory.mktemp("awkward"), parts=2, **awkward_tables)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Create a staging directory with empty tables."""
    return stage(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
