"""Shared Spark session and test data fixtures."""

import pytest

from sheetmill.session import get_local_session
from tests.support.awkward import write_edge_case_tables
from tests.support.tables import get_sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "3",
    }
    session = get_local_session(4, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small tables made up mostly of edge cases and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Lower every size threshold so that small inputs exercise the large-scale code paths."""
    thresholds = {
        "jobs.payroll.SHUFFLED_WHOLE_ROWS": 0,
        "operators.partitioning.BAND_ROWS": 4,
        "operators.partitioning.LANE_ROWS": 2,
        "operators.partitioning.BROADCAST_BYTES": 0,
        "operators.components.TASK_EDGES": 3,
        "operators.workbook_groups.MAX_PAIRED_MEMBERS": 2,
        "sinks.sheet_files.CELLS_PER_FILE": 200,
        "sources.archives.WHOLE_ARCHIVE_BYTES": 0,
        "sources.files.FOLDERS_PER_PASS": 1,
        "sources.rosters.SPLIT_BYTES": 50,
        "sources.workbooks.SHARE_BYTES": 400,
        "sources.workbooks.CHUNK_BYTES": 200,
        "sources.workbooks.PACK_BYTES": 500,
        "storage.store.UNSLICED_ROWS": 0,
        "storage.store.FILE_ROWS": 50,
    }
    for name, value in thresholds.items():
        monkeypatch.setattr(f"sheetmill.{name}", value)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for name, value in spark_conf.items():
        spark.conf.set(name, value)
    yield
    for name in spark_conf:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "at_scale"])
def any_scale(request):
    """Run a test with both the default and the lowered size thresholds."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")
