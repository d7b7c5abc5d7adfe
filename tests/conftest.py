import os
from pathlib import Path

import pytest

from reelfit.operators import blocks
from reelfit.runtime.files import Location
from reelfit.runtime.session import build_session, session_settings
from reelfit.sources.inputs import InputTables
from tests import sample_data

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the generated tables at three sizes."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a small edge-case version of every input table and return the directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in sample_data.tables().items():
        sample_data.write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_inputs(spark, odd_dir) -> InputTables:
    return InputTables(spark, odd_dir)


@pytest.fixture
def no_broadcasts(spark):
    """Disable auto-broadcast joins and partition coalescing to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def small_blocks(monkeypatch):
    """Force one user block per core, regardless of row count."""
    monkeypatch.setattr(blocks, "_MIN_ROWS_PER_BLOCK", 1)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every table written during the test."""
    plans, write_table = [], Location.write_table

    def write_table_spy(location, df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_table(location, df, **options)

    monkeypatch.setattr(Location, "write_table", write_table_spy)
    return plans
