"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import nullcontext
from pathlib import Path

import pytest

from lampboard.session import temporary_setting
from lampboard.storage.scratch import materialize
from tests.helpers import write_landing, build_local_session
from tests.messy_tables import generate_messy_tables


@pytest.fixture(scope="session")
def spark():
    with build_local_session() as session:
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_landing(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture
def spark_settings(spark):
    """Override Spark SQL settings for one test. A value of None unsets the key."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    yield apply_settings
    apply_settings(original_settings)


@pytest.fixture
def block_bytes(spark, monkeypatch):
    """Set the input split size for text files, so that small files are split like large ones.

    Materialized tables keep their usual split size, or reading them would take thousands of tasks.
    The patch target below must match the name under which each module imports ``size_setting``.
    """

    def set_block_size(size: int) -> None:
        def patched_materialize(df, label):
            override = temporary_setting(
                spark, "spark.sql.files.maxPartitionBytes", str(size)
            )
            with override if label == "pieces" else nullcontext():
                return materialize(df, label)

        monkeypatch.setattr("lampboard.sources.blocks.materialize", patched_materialize)
        for module in ("sinks.csv_tables", "sources.json_files"):
            monkeypatch.setattr(f"lampboard.{module}.size_setting", lambda *_: size)

    return set_block_size


@pytest.fixture
def many_partitions(spark_settings):
    """Disable AQE partition coalescing so that small tables span several tasks, like large ones."""
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
