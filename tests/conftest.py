from __future__ import annotations

import os

import pytest

from riskloom.operators.skew import MIN_SLICE_ROWS_SETTING
from riskloom.session import build_session, session_setting
from riskloom.sources.keyed_log import BUCKET_ROWS_SETTING, KeyedLog
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import INPUT_TABLES, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Generated code that is too large to compile should fail a test, not just run slowly.
        "spark.sql.codegen.fallback": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small tables with ties, nulls, duplicates and hot keys that each hold a third of the rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table in INPUT_TABLES:
        write_rows(table.path(data_dir), table, [])
    return data_dir


@pytest.fixture
def tiny_slices(spark):
    """Lower the minimum slice size so that hot keys with only a few dozen rows are split across tasks."""
    with session_setting(spark, MIN_SLICE_ROWS_SETTING, "4"):
        yield


@pytest.fixture
def files_looked_up(spark, monkeypatch):
    """Reduce the `KeyedLog` bucket size and record the files that lookups read."""
    input_files = set()
    original_lookup = KeyedLog.lookup

    def lookup_spy(*args):
        df = original_lookup(*args)
        input_files.update(df.inputFiles())
        return df

    monkeypatch.setattr(KeyedLog, "lookup", lookup_spy)
    with session_setting(spark, BUCKET_ROWS_SETTING, "4"):
        yield input_files


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
