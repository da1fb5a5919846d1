from __future__ import annotations

import os

import pytest

from postflow.operators import skew
from postflow.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.building import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession with a non-UTC time zone to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    derby_log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    session._jvm.System.setProperty("derby.stream.error.file", str(derby_log_path))
    yield session
    session.stop()


@pytest.fixture
def small_keys_are_hot(monkeypatch):
    """Lower the hot-key threshold so that join keys are salted even on small inputs."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 5)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset (a few thousand rows per table)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to a sample dataset large enough for model evaluation."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    """Return the rows of the edge-case dataset, keyed by table name."""
    return generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    """Write the edge-case dataset to a temporary directory and return its path."""
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward)
