"""Shared fixtures, including the Spark session and test data directories."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from demandcast.operators.skew import MIN_HOT_KEY_ROWS_SETTING
from demandcast.session import start_session
from demandcast.sources import folders, table
from tests import made_up


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.001", help="the folder under TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a daylight saving time zone and a low hot-key threshold."""
    session = start_session(
        "demandcast-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Thousands of tiny jobs run faster without the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            MIN_HOT_KEY_ROWS_SETTING: "100",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(request) -> str:
    """Return the path of the dataset selected by ``--sample`` (default: the smallest)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--sample"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small synthetic tables with edge cases: nulls, ties, duplicates, hot keys and missing hours."""
    return made_up.write_data_dir(tmp_path_factory.mktemp("odd"), made_up.odd_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a data directory in which every table is empty."""
    tables = {name: table.slice(0, 0) for name, table in made_up.odd_tables().items()}
    return made_up.write_data_dir(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def output(tmp_path) -> str:
    """Return a temporary path for a job's output directory."""
    return str(tmp_path / "output")


@pytest.fixture
def eager_compaction(monkeypatch):
    """Lower the compaction threshold to two appends so that short tests trigger it."""
    monkeypatch.setattr(table, "COMPACTION_FACTOR", 2)


@pytest.fixture
def rows_read(spark):
    """Return a function that runs an action and counts its input records, or shuffle read records if ``shuffles``."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_stage_records_read(stage_id: int, shuffles: bool) -> int:
        try:
            attempt = jvm_context.statusStore().lastStageAttempt(stage_id)
            return attempt.shuffleReadRecords() if shuffles else attempt.inputRecords()
        except Py4JJavaError as error:
            # In a long session the status store evicts skipped stages first, and those read no records.
            assert "NoSuchElementException" in str(error)
            return 0

    def count_records_read(action, shuffles: bool = False) -> int:
        job_group = uuid.uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        action()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return sum(get_stage_records_read(stage_id, shuffles) for stage_id in stage_ids)

    return count_records_read


@pytest.fixture
def stop_before(monkeypatch):
    """Return a function that injects a one-time failure before publishing a file whose path contains the given text."""
    original_publish = folders.publish_text
    pending_failures = []

    def publish_or_fail(spark, path, text):
        if pending_failures and pending_failures[0] in path:
            raise InterruptedError(f"stopped before {pending_failures.pop()}")
        original_publish(spark, path, text)

    monkeypatch.setattr(folders, "publish_text", publish_or_fail)
    return pending_failures.append
