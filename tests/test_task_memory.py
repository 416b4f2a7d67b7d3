"""Tests for which rows a task buffers in sorts and hash tables when auto-broadcast is disabled."""

import re

import pytest
from pyspark.sql import DataFrame

from lampboard.analytics import audiences
from lampboard.analytics.records import player_profiles
from lampboard.operators.records import (
    best_records,
    deduplicate_records,
    get_item_plays,
)
from lampboard.plans.fetch_list import FetchList
from lampboard.quality.warehouse import check_warehouse_integrity
from lampboard.schemas import ITEM_KEY
from lampboard.storage.scratch import materialize
from lampboard.storage.work_folder import WorkFolder
from tests.helpers import get_final_plan, to_sorted_tuples


@pytest.fixture(autouse=True)
def no_broadcasts(spark_settings):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def record(spark) -> DataFrame:
    """Synthetic records, including one duplicate key and two null player IDs."""
    return spark.sql(
        """VALUES ('bms', '1', 7L, 1, 9, 9, 0), ('bms', '1', 7L, 4, 1, 1, 0),
                  ('bms', '1', 8L, 1, 1, 1, 0), ('bms', '2', 7L, 3, 1, 1, 0),
                  ('bms', '1', NULL, 1, 1, 1, 0), ('bms', '1', NULL, 1, 1, 1, 0)
           AS record (item_type, item_id, player_id, clear, pg, gr, minbp)"""
    )


def test_integrity_check_avoids_sorts_and_player_level_joins(spark, record):
    item_df = spark.sql(
        "VALUES ('bms', '1', 10) AS item (item_type, item_id, num_notes)"
    )
    level_df = item_df.toDF(*ITEM_KEY, "table_name").limit(0)
    findings_df = check_warehouse_integrity(record, level_df, item_df)
    plan = get_final_plan(findings_df)
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
    assert not re.search(r"player_id#.*published#", plan)
    assert to_sorted_tuples(findings_df) == [
        ("hits_above_notes", "bms", "1", 1),
        ("record_without_item", "bms", "2", 1),
        ("record_without_player", "bms", "1", 2),
        ("repeated_record", "bms", "1", 1),
    ]


def test_fetched_records_are_sorted_once_before_upsert(spark, record, tmp_path):
    fetch_exprs = "item_type AS route", "item_type AS board_type", "item_id AS board_id"
    feed_df = record.selectExpr(
        "*", *fetch_exprs, "timestamp_seconds(minbp) AS fetched_at"
    )
    fetches_df = feed_df.drop("player_id", "clear", "pg", "gr", "minbp").distinct()
    fetched_records_df = FetchList(WorkFolder(spark, tmp_path), fetches_df).rows_in(
        feed_df.drop(*ITEM_KEY)
    )
    deduplicated_df = deduplicate_records(fetched_records_df)
    assert get_final_plan(deduplicated_df).count("Sort [") == 1
    assert to_sorted_tuples(deduplicated_df) == [
        ("bms", "1", 7, 4, 1, 1, 0),
        ("bms", "1", 8, 1, 1, 1, 0),
        ("bms", "2", 7, 3, 1, 1, 0),
    ]


def test_player_profiles_join_pass_rates_without_sorting_by_item(spark, record):
    player_df = spark.sql(
        "VALUES (7L, 'seven'), (8L, 'eight') AS player (player_id, name)"
    )
    profiles_df = player_profiles(get_item_plays(record), player_df, player_df.limit(0))
    assert "Sort [item_type#" not in get_final_plan(profiles_df)
    assert to_sorted_tuples(profiles_df) == [
        (7, "seven", 2, 0, 2, 0, "bms", "1", 0.5),
        (8, "eight", 1, 0, 0, 0, None, None, None),
    ]


def test_minhash_groups_by_band_only_for_multi_slice_players(spark, monkeypatch):
    plays_df = spark.range(30).selectExpr("id div 25 AS member", "id AS board")
    sizes_df = materialize(
        plays_df.groupBy("member").count().toDF("member", "size"), "sizes"
    )
    unsliced_df = audiences._minhash_buckets(plays_df, sizes_df, 2, 3)
    assert not re.search(r"keys=\[member#\w+, band#", get_final_plan(unsliced_df))
    monkeypatch.setattr(audiences, "SLICE_SIZE", 5)
    sliced_buckets = to_sorted_tuples(
        audiences._minhash_buckets(plays_df, sizes_df, 2, 3)
    )
    assert (
        sliced_buckets == to_sorted_tuples(unsliced_df)
        and len(set(sliced_buckets)) == 6
    )


def test_best_records_scan_stage_has_no_aggregate_or_sort(record):
    api_df = record.selectExpr(
        "*", "item_id AS item_hash", "20 AS num_notes", "clear AS fetched_at"
    )
    best_records_df = best_records(api_df)
    _, scan_plan = get_final_plan(best_records_df).split("Exchange hashpartitioning")
    assert not re.search("Aggregate|Sort", scan_plan)
    assert to_sorted_tuples(best_records_df) == [
        ("1", 7, 4, 27, 0, 4),
        ("1", 8, 1, 3, 0, 1),
        ("2", 7, 3, 3, 0, 3),
    ]
