"""Tests for collection with a fetch list too large to broadcast and with many write batches."""

import re
import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from lampboard.operators import bloom
from lampboard.operators.rankings import FETCH_KEY, get_latest_fetches, get_fetch_rows
from lampboard.plans.catalog import CatalogPlan
from lampboard.plans.collection import LeaderboardStore
from lampboard.plans.fetch_list import FetchList
from lampboard.plans.settings import RunSettings
from lampboard.schemas import ITEM_KEY, RANKINGS_SCHEMA
from lampboard.storage.growing import AppendOnlyTable
from lampboard.storage.scratch import materialize
from lampboard.storage.work_folder import WorkFolder
from tests.helpers import (
    assert_tables_equal,
    at,
    to_multiset,
    get_final_plan,
    write_multi_file_landing,
    run_reference_sql,
    to_sorted_tuples,
)
from tests.messy_tables import generate_messy_tables

N_ROWS = 60_000


@pytest.fixture
def no_broadcasts(spark_settings):
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.maxMetadataStringLength": "100000",
        }
    )


@pytest.fixture(scope="module")
def feed(spark):
    """Two fetches of 1,000 boards, skewed: a third of the rows duplicate one player on board 0."""
    row_id = col("id")
    is_duplicate = row_id % 3 == 0
    is_second_fetch = row_id >= N_ROWS / 2
    return spark.range(0, N_ROWS, 1, 48).select(
        when(row_id > 0, "api").otherwise("detail").alias("route"),
        when(row_id > 0, "").otherwise("course").alias("board_type"),
        when(is_duplicate, 0)
        .otherwise(row_id % 1_000)
        .cast("string")
        .alias("board_id"),
        when(is_duplicate, 0).otherwise(row_id).alias("player_id"),
        when(is_duplicate | is_second_fetch, at(days=1))
        .otherwise(at())
        .alias("fetched_at"),
    )


@pytest.fixture(scope="module")
def fetches(spark, feed):
    """Latest fetches for an item list of every second board, including some never fetched."""
    items = spark.range(0, 1_100, 2).selectExpr(
        "'bms' item_type", "string(id) item_id", "string(id) item_hash", "'api' route"
    )
    return get_latest_fetches(items, feed)


@pytest.mark.parametrize(
    ("max_words", "most_passing"), [(bloom.MAX_WORDS, 1_000), (50, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_passing
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    rows = spark.range(-20_000, 100_000).selectExpr(
        "id", "nullif(string(id % 7), '0') name"
    )
    bloom_filter = materialize(
        bloom.build_bloom_filter(rows.filter("id < 0"), 20_000), "filter"
    )
    matches = rows.filter(bloom.might_contain(bloom_filter, "id", "name"))
    assert matches.filter("id < 0").count() == 20_000
    assert matches.filter("id >= 0").count() <= most_passing
    assert len(bloom_filter.first().words) <= max_words


def test_empty_bloom_filter_matches_nothing(spark):
    bloom_filter = materialize(bloom.build_bloom_filter(spark.range(0), 0), "filter")
    assert spark.range(100).filter(bloom.might_contain(bloom_filter, "id")).isEmpty()


def test_batch_shuffles_only_prefiltered_rows_and_not_the_fetch_list(
    spark, no_broadcasts, feed, fetches, tmp_path
):
    work_folder = WorkFolder(spark, tmp_path / "it's work [1] 50%")
    rows = FetchList(work_folder, fetches).rows_in_batch(feed, n_batches=2)
    assert to_multiset(rows) == to_multiset(get_fetch_rows(fetches, feed))

    plan = get_final_plan(rows)
    above_exchange, below_exchange = plan.split("Exchange hashpartitioning")
    assert "SortMergeJoin" in above_exchange
    assert re.search(r"Filter .*xxhash64.*Subquery", below_exchange)
    assert re.search(r"Bucketed: true.*SelectedBucketsCount: 16 out of 16", plan)
    assert not spark.catalog.listTables(pattern="lampboard_*")

    FetchList(work_folder, fetches).rows_in_batch(feed, n_batches=2)
    assert {path.name for path in Path(work_folder.folder).glob("*/*.done")} == {
        "000001.done"
    }


def test_oversized_fetch_list_uses_one_bloom_filter_per_batch(
    spark, no_broadcasts, monkeypatch, feed, fetches
):
    match_counts = []

    def spy_likely_among(keys):
        predicate = bloom.likely_among(keys)
        match_counts.append(batch.filter(predicate).count())
        return predicate

    monkeypatch.setattr(bloom, "MAX_WORDS", 12)
    monkeypatch.setattr("lampboard.plans.fetch_list.likely_among", spy_likely_among)
    batch = feed.filter("int(board_id) < 100")
    rows = FetchList(WorkFolder.fresh(spark), fetches).rows_in_batch(
        batch, n_batches=10
    )
    expected = to_multiset(get_fetch_rows(fetches, batch))
    assert to_multiset(rows) == expected
    assert get_final_plan(rows).count("Exchange hashpartitioning") == 1

    n_unmatched = batch.count() - expected.total()
    n_single_filter_matches = batch.filter(
        bloom.likely_among(fetches.select(*FETCH_KEY))
    ).count()
    assert match_counts[0] - expected.total() < n_unmatched / 20
    assert n_single_filter_matches - expected.total() > n_unmatched / 2


def test_skewed_board_is_spread_across_buckets(spark, no_broadcasts, feed, fetches):
    rows = FetchList(WorkFolder.fresh(spark), fetches).rows_in_batch(feed, n_batches=1)
    partition_sizes = to_multiset(rows.select(spark_partition_id()))
    assert partition_sizes.total() > N_ROWS / 3
    assert max(partition_sizes.values()) < N_ROWS / 15


def test_interrupted_collection_resumes_with_existing_buckets(
    spark, no_broadcasts, spark_settings, tmp_path
):
    class InterruptedPlan(CatalogPlan):
        def feed_part(self, part, n_parts):
            if part == 2:
                raise InterruptedError
            return super().feed_part(part, n_parts)

    landing = write_multi_file_landing(
        tmp_path, generate_messy_tables(seed=3), n_files=6
    )
    settings = RunSettings.ad_hoc(spark, landing, batches=3)
    store = LeaderboardStore(WorkFolder(spark, settings.work))
    with pytest.raises(InterruptedError):
        store.complete(InterruptedPlan(spark, settings))
    spark_settings({"spark.sql.shuffle.partitions": "5"})
    collected = store.complete(CatalogPlan(spark, settings)).drop("origin")
    assert_tables_equal(collected, run_reference_sql("collect_rankings", landing))


def test_many_write_batches_are_read_in_a_single_scan(spark, spark_settings, tmp_path):
    spark_settings({"spark.sql.maxMetadataStringLength": "100000"})
    rows = spark.createDataFrame([("bms", "0", 1, "p", 3, 0, 0, 0, 9)], RANKINGS_SCHEMA)
    store = LeaderboardStore(WorkFolder(spark, tmp_path))
    store.replace(rows, rows.select(*ITEM_KEY), [0])
    # Copy the first write batch to create the rest; this is much faster than 600 more Spark jobs.
    for table_dir in (tmp_path / "leaderboards").iterdir():
        template = pq.read_table(next(table_dir.glob("piece=*")), partitioning=None)
        for n in range(1, 200):
            overrides = dict(
                lot=n, item_id=str(n % 50), pg=n, batch_no=n, precedence=n + 1
            )
            copy = pa.Table.from_pylist(
                [template.to_pylist()[0] | overrides], template.schema
            )
            partition = f"{n + 1:06d}-{n:x}"
            pq.write_to_dataset(copy, table_dir / f"piece={partition}")
            (table_dir / "_done" / partition).touch()

    items = spark.range(50).selectExpr("'bms' item_type", "string(id) item_id")
    current = store.complete(SimpleNamespace(items=items))
    assert to_sorted_tuples(current.select("pg")) == [(n,) for n in range(150, 200)]
    plan = get_final_plan(current)
    assert (
        len(re.findall("FileScan .*/leaderboards/", plan)) == 1 and "Union" not in plan
    )
    assert store.deliveries() == set(range(200))


def test_superseded_rows_are_excluded_and_fully_superseded_partitions_are_pruned(
    spark, no_broadcasts, tmp_path
):
    store = LeaderboardStore(WorkFolder(spark, tmp_path))
    for batch_no, item_ids in enumerate([range(100), range(300), range(0, 300, 3)]):
        records = [("bms", str(n), 1, "p", 3, batch_no, 0, 0, 9) for n in item_ids]
        rows = spark.createDataFrame(records * 2, RANKINGS_SCHEMA)
        store.replace(rows, rows.select(*ITEM_KEY).distinct(), [batch_no])
    # Deliberately corrupt these files so that the read fails unless they are pruned.
    for file in tmp_path.glob("leaderboards/rows/piece=000001-*/part-*"):
        file.write_text("damaged")
    items = spark.range(250).selectExpr("'bms' item_type", "string(id) item_id")
    current = store.complete(SimpleNamespace(items=items)).select("item_id", "pg")
    assert to_multiset(current) == {(str(n), 1 if n % 3 else 2): 2 for n in range(250)}


def test_write_batch_without_markers_is_ignored(spark, tmp_path):
    rows = spark.createDataFrame([("bms", "0", 1, "p", 3, 0, 0, 0, 9)], RANKINGS_SCHEMA)
    items = rows.select(*ITEM_KEY)
    store = LeaderboardStore(WorkFolder(spark, tmp_path))
    store.replace(rows, items, [0])
    with pytest.raises(Exception, match="stopped"):
        store.replace(
            rows.union(rows), items.filter(raise_error("stopped").isNull()), [1]
        )
    assert store.deliveries() == {0}
    assert store.complete(SimpleNamespace(items=items)).count() == 1


def test_partition_without_done_marker_is_skipped(spark, tmp_path):
    table = AppendOnlyTable(spark, tmp_path / "table [a]", spark.range(0).schema)
    assert table.read(table.labels()).isEmpty()
    first_partition = table.append(spark.range(2), "a")
    shutil.copytree(table.path(first_partition), table.path("000002-b"))
    table.append(spark.range(5, 6), "b")
    assert table.labels() == {"000001-a": "a", "000003-b": "b"}
    assert to_sorted_tuples(table.read(table.labels())) == [(0,), (1,), (5,)]
