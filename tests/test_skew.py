"""Data skew tests on a simulated cluster with auto-broadcast disabled and kilobyte-sized partitions."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    md5,
    pmod,
    spark_partition_id,
    timestamp_seconds,
    when,
    xxhash64,
)

from lampboard.analytics.boards import leaderboard_ranks
from lampboard.operators import catalog, hash_map, joins
from lampboard.plans.collection import get_current_rankings
from lampboard.schemas import ITEM_KEY
from tests.helpers import get_final_plan, to_sorted_tuples

N_ROWS = 60_000


@pytest.fixture(autouse=True)
def miniature_cluster(spark_settings):
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        }
    )


@pytest.fixture
def rows(spark) -> DataFrame:
    """Synthetic rows for 300 items, with a third of the rows belonging to a single item."""
    row_id = col("id")
    item_id = (
        when(row_id % 3 == 0, 1).otherwise(pmod(F.hash(row_id), 300) + 1).cast("string")
    )
    return spark.range(N_ROWS, numPartitions=16).select(
        lit("bms").alias("item_type"),
        item_id.alias("item_id"),
        md5(item_id).alias("item_hash"),
        xxhash64(row_id).alias("player_id"),
        md5(row_id.cast("string")).alias("title"),
        lit(0).alias("src_ord"),
        row_id.alias("row_ord"),
    )


def assert_partitions_balanced(df: DataFrame) -> None:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    assert len(partition_ids) == N_ROWS
    assert partition_ids.value_counts().max() < N_ROWS / 8


def test_join_summary_splits_skewed_key(rows):
    assert_partitions_balanced(
        joins.join_summary(rows, rows.groupBy("item_hash").count(), "item_hash")
    )


def test_semi_and_anti_joins_handle_skewed_keys(rows):
    assert_partitions_balanced(joins.semi_join(rows, rows, "item_hash"))
    assert_partitions_balanced(
        joins.anti_join(rows, rows.select(rows.title.alias("item_id")), "item_id")
    )


def test_current_rankings_split_skewed_board(rows):
    items_df = catalog.build_item_list(rows)
    feed_df = rows.select(
        lit("api").alias("route"),
        lit("").alias("board_type"),
        col("item_hash").alias("board_id"),
        timestamp_seconds(lit(0)).alias("fetched_at"),
        "player_id",
        col("title").alias("player_name"),
    )
    assert_partitions_balanced(get_current_rankings(items_df, feed_df))


def test_identity_reconciliation_splits_skewed_item(rows):
    entries_df = hash_map.deduplicate_entries(rows.withColumnRenamed("row_ord", "ord"))
    assert_partitions_balanced(hash_map.fill_ids(rows, entries_df))
    assert_partitions_balanced(hash_map.reconcile_identities(rows, entries_df))


def test_find_superseded_hashes_splits_skewed_item(rows):
    entries_df = rows.select(
        *ITEM_KEY, rows.title.alias("item_hash"), rows.row_ord.alias("ord")
    )
    expected = [
        (*item_key, current_hash, superseded_hash, revision)
        for *item_key, current_hash, history in to_sorted_tuples(
            hash_map.build_hash_history(entries_df)
        )
        for revision, superseded_hash in enumerate(history, 1)
    ]
    superseded_df = hash_map.find_superseded_hashes(entries_df)
    assert to_sorted_tuples(superseded_df) == sorted(expected)
    sorted_partition_files = [
        path for path in superseded_df.inputFiles() if "/sorted-" in path
    ]
    assert (
        max(
            pq.read_metadata(urlparse(path).path).num_rows
            for path in sorted_partition_files
        )
        < 7_500
    )


def test_leaderboard_ranks_split_skewed_board(rows):
    assert_partitions_balanced(
        leaderboard_ranks(rows.withColumn("score", pmod("player_id", 2000)))
    )


def test_item_list_applies_partial_window_limit_before_shuffle(rows):
    items_df = joins.semi_join(catalog.build_item_list(rows), rows, *ITEM_KEY)
    assert "row_number(), 1, Partial" in get_final_plan(items_df)


@pytest.mark.parametrize(
    "n_keys, broadcast", [(300, True), (joins.MAX_BROADCAST_KEYS + 1, False)]
)
def test_broadcasts_only_when_key_count_is_within_limit(spark, rows, n_keys, broadcast):
    keys_df = joins.broadcast_if_small(spark.range(300).toDF("row_ord"), n_keys)
    assert (
        "BroadcastHashJoin" in get_final_plan(rows.join(keys_df, "row_ord"))
    ) == broadcast
