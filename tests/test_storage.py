"""Tests for scratch tables, versioned tables and work folders."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lampboard.errors import SchemaError, WorkFolderError
from lampboard.sources.landing import LandingZone
from lampboard.storage import scratch
from lampboard.storage.scratch import (
    CHECKPOINT_SETTING,
    IterationState,
    new_scratch_folder,
)
from lampboard.storage.versions import VersionedTable
from lampboard.storage.work_folder import WorkFolder
from tests.helpers import make_landing_table, to_sorted_tuples


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folder_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session(
        {CHECKPOINT_SETTING: "hdfs://shared/checkpoints/"}
    )
    assert new_scratch_folder(session, "x").startswith(
        "hdfs://shared/checkpoints/lampboard-"
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_folder(make_fake_cluster_session({}), "x")


def test_scratch_cleanup_preserves_folders_of_other_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    (tmp_path / "lampboard-of-another-run").mkdir()
    assert scratch.materialize(spark.range(3), "numbers").count() == 3
    scratch.remove_process_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["lampboard-of-another-run"]


def test_iteration_state_retains_only_latest_iteration(spark):
    state = IterationState("test")
    first_df, _ = state.save(spark.range(4), total=F.sum("id"))
    first_file = Path(urlparse(first_df.inputFiles()[0]).path)
    second_df, metrics = state.save(first_df.filter("id > 1"), total=F.sum("id"))
    assert (to_sorted_tuples(second_df), metrics) == ([(2,), (3,)], {"total": 5})
    assert not first_file.exists()


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "table [a]")
    with pytest.raises(FileNotFoundError):
        table.read()
    previous_df = table.replace(spark.range(2))
    with pytest.raises(InterruptedError), table.new() as path:
        spark.range(50).write.parquet(path)
        raise InterruptedError
    assert table.read().count() == 2

    table.replace(table.read().union(spark.range(1)))
    assert (table.read().count(), previous_df.count()) == (3, 2)


def test_completed_stage_is_not_rebuilt(spark, tmp_path):
    WorkFolder(spark, tmp_path).stage("numbers", lambda: spark.range(3))
    assert WorkFolder(spark, tmp_path).stage("numbers", pytest.fail).count() == 3


def test_rejects_stage_with_mismatched_parameters(spark, tmp_path):
    work_folder = WorkFolder(spark, tmp_path)
    work_folder.stage("numbers", lambda: spark.range(3), {"manifest": "表.csv"})
    assert (
        work_folder.stage("numbers", pytest.fail, {"manifest": "表.csv"}).count() == 3
    )
    with pytest.raises(WorkFolderError, match="other.csv"):
        work_folder.stage("numbers", pytest.fail, {"manifest": "other.csv"})


@pytest.mark.parametrize(
    "change",
    [
        lambda table: table.drop_columns("gr"),
        lambda table: table.append_column("extra", pa.array([], pa.int64())),
        lambda table: table.set_column(1, "id", pa.array([], pa.string())),
    ],
)
def test_rejects_feed_with_mismatched_schema(spark, tmp_path, change):
    pq.write_table(
        change(make_landing_table("api_rankings", [])),
        tmp_path / "api_rankings.parquet",
    )
    with pytest.raises(SchemaError, match="api_rankings"):
        LandingZone(spark, tmp_path).verified_table("api_rankings")
