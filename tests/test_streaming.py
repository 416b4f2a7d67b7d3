"""Tests that streaming results match batch results regardless of micro-batch boundaries or restarts."""

import json
import re
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from lampboard.plans.settings import RunSettings
from lampboard.streaming.hash_map import HashMapStream
from lampboard.streaming.intake import CrawlSessionStream, HourlyIntakeStream
from lampboard.streaming.records import (
    BestRecordStream,
    LampUpgradeStream,
    RecordStream,
)
from lampboard.streaming.registry import STREAM_JOBS
from lampboard.streaming.table import StreamTable, merge_latest_by_key
from lampboard.streaming.votes import NoteCountStream, PlayerNameStream
from tests.helpers import (
    assert_tables_equal,
    at,
    get_final_plan,
    write_landing,
    add_landing_file,
    make_landing_table,
    run_reference_sql,
    to_sorted_tuples,
)
from tests.messy_tables import generate_messy_tables


def run_in_pieces(spark, job: type, folder: Path, compact_after: int | None):
    """Run the job on three out-of-order input splits, failing and restarting after the second is stored.

    Static tables are fully written before the job starts.
    """
    streamed_tables = (
        ["remote_rows"] if job is HashMapStream else ["api_rankings", "detail_rankings"]
    )

    class FailingStream(job):
        def _table(self, *args, **kwargs):
            return super()._table(*args, **kwargs, compact_after=compact_after)

        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped before the checkpoint")

    tables = generate_messy_tables(seed=2)
    settings = RunSettings.ad_hoc(
        spark, write_landing(folder, **{**tables, **dict.fromkeys(streamed_tables)})
    )

    def write_split(split_index: int) -> None:
        for name in streamed_tables:
            add_landing_file(
                folder, name, make_landing_table(name, tables[name][split_index::3])
            )

    write_split(0)
    write_split(1)
    with pytest.raises(Exception, match="stopped before the checkpoint"):
        FailingStream(spark, settings, files_per_batch=1).catch_up()
    write_split(2)
    return job(spark, settings, files_per_batch=1).catch_up().toArrow()


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    submitted_runs = {}
    with ThreadPoolExecutor(6) as pool:
        for (name, job), compact_after in product(STREAM_JOBS.items(), [None, 1]):
            folder = tmp_path_factory.mktemp(name)
            future = pool.submit(run_in_pieces, spark, job, folder, compact_after)
            submitted_runs[name, compact_after] = future, folder
    return submitted_runs


@pytest.mark.parametrize("compact_after", [None, 1], ids=["plain", "after_a_snapshot"])
@pytest.mark.parametrize("name", STREAM_JOBS)
def test_restarted_stream_matches_batch_result(runs, name, compact_after):
    future, folder = runs[name, compact_after]
    assert_tables_equal(
        future.result(), run_reference_sql(f"stream_{name}", str(folder))
    )


@pytest.fixture
def arrive(spark, tmp_path):
    """Helper that ingests ``(minute, clear)`` rows for one player and board and returns a job's result."""
    settings = RunSettings.ad_hoc(spark, tmp_path)

    def ingest_fetches(job: type, *fetches: tuple) -> list[tuple]:
        rows = [
            ("h", 1, "p", clear, 1, 1, 1, 9, at(minutes=minute))
            for minute, clear in fetches
        ]
        add_landing_file(
            tmp_path, "api_rankings", make_landing_table("api_rankings", rows)
        )
        return to_sorted_tuples(job(spark, settings).catch_up())

    return ingest_fetches


def test_late_fetch_retracts_lamp_upgrade(arrive):
    assert arrive(LampUpgradeStream, (10, 2), (20, 4)) == [
        ("h", 1, at(minutes=20), 2, 4)
    ]
    assert arrive(LampUpgradeStream, (0, 4)) == []


def test_late_fetch_merges_two_sessions(arrive):
    assert len(arrive(CrawlSessionStream, (0, 1), (60, 1), (60, 1))) == 2
    assert arrive(CrawlSessionStream, (30, 1)) == [(at(), at(minutes=60), 3, 4)]


def test_running_stream_ingests_new_files(spark, tmp_path):
    def write_lamp_record(clear: int) -> None:
        rows = [("h", 1, "p", clear, 1, 1, 1, 9, at())]
        add_landing_file(
            tmp_path, "api_rankings", make_landing_table("api_rankings", rows)
        )

    write_lamp_record(1)
    job = BestRecordStream(spark, RunSettings.ad_hoc(spark, tmp_path))
    query = job.start(processingTime="1 second")
    try:
        for clear, expected_lamp in ((4, 4), (2, 4), (5, 5)):
            write_lamp_record(clear)
            query.processAllAvailable()
            assert to_sorted_tuples(job.result().select("lamp")) == [(expected_lamp,)]
    finally:
        query.stop()


def test_micro_batches_run_with_aqe_skew_join_enabled(spark, messy_dir):
    conf_keys = [
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.forceOptimizeSkewedJoin",
    ]
    conf_values = []

    class ConfCapturingStream(RecordStream):
        def fixed_tables(self):
            return {}

        def store(self, batch_df, batch_id):
            conf_values.extend(batch_df.sparkSession.conf.get(key) for key in conf_keys)

    ConfCapturingStream(spark, RunSettings.ad_hoc(spark, messy_dir)).catch_up()
    assert conf_values == ["true", "true"]


def test_compaction_and_batch_replay_preserve_rows(spark, tmp_path):
    table = StreamTable(
        spark,
        tmp_path,
        "id long, batch long",
        merge_latest_by_key("id"),
        compact_after=2,
    )
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 2, 3):
        changes_df = spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"{batch_id}L AS batch"
        )
        table.apply(changes_df, batch_id)
    assert to_sorted_tuples(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
    assert to_sorted_tuples(table.read(before_batch=2)) == [(0, 0), (1, 1), (2, 1)]
    assert to_sorted_tuples(table.read(only=spark.range(3, 4))) == [(3, 3)]
    active_dirs = list(map(Path, table.folders()))
    assert len(active_dirs) == 2
    for file in tmp_path.glob("piece=*/*.parquet"):
        if file.parent not in active_dirs:
            file.write_bytes(b"made unreadable on purpose")
    assert table.read().count() == 5


def test_lookup_uses_single_scan_with_partition_pruning(
    spark, spark_settings, tmp_path
):
    spark_settings({"spark.sql.maxMetadataStringLength": "100000"})
    table = StreamTable(
        spark, tmp_path, "id long", merge_latest_by_key("id"), 3, bucket=col("id") % 3
    )
    for batch_id, n_rows in [(0, 3), (1, 1), (2, 1), (2, 1), (3, 0), (4, 2)]:
        table.apply(spark.range(n_rows), batch_id)
    assert to_sorted_tuples(table.read()) == [(0,), (1,), (2,)]
    lookup_df = table.read(only=spark.range(1, 2))
    assert to_sorted_tuples(lookup_df) == [(1,)]
    (partition_filters,) = re.findall(
        r"PartitionFilters: \[(.*?)\]", get_final_plan(lookup_df)
    )
    assert "piece#" in partition_filters and re.search(
        r"bucket#\d+L = 1", partition_filters
    )


@pytest.mark.parametrize("job", [NoteCountStream, PlayerNameStream, HourlyIntakeStream])
def test_small_late_batch_reads_only_affected_state_buckets(spark, tmp_path, job):
    def ingest_rows(rows: list[tuple]):
        add_landing_file(
            landing_dir, "api_rankings", make_landing_table("api_rankings", rows)
        )
        return job(spark, settings).catch_up()

    landing_dir = tmp_path / "landing"
    work_dir = tmp_path / "work"
    settings = RunSettings.ad_hoc(
        spark, write_landing(landing_dir, api_rankings=None), work=str(work_dir)
    )
    ingest_rows([(f"h{n}", n, "p", 1, 1, 1, 1, 9, at(days=n)) for n in range(20)])
    late_rows = [("h3", 3, name, 1, 1, 1, 1, 8, at(days=3)) for name in "qq"]
    ingest_rows(late_rows)
    affected_buckets = {path.name for path in work_dir.glob("*/*/*-changes-1/bucket=*")}
    unaffected_files = [
        f
        for f in work_dir.glob("*/*/*/bucket=*/*.parquet")
        if f.parent.name not in affected_buckets
    ]
    assert len(affected_buckets) == 1 and len(unaffected_files) > 10
    for file in unaffected_files:
        file.write_bytes(b"made unreadable on purpose")
    assert_tables_equal(
        ingest_rows(late_rows),
        run_reference_sql(f"stream_{job.name}", str(landing_dir)),
    )
