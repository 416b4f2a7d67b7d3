"""Tests for per-task row counts on narrow tables under the library's default Spark configuration."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64
from lampboard.analytics.records import player_profiles, top_scores
from lampboard.operators.overlap import find_identical_sets
from lampboard.operators.records import best_records, upsert_records
from lampboard.quality.warehouse import check_warehouse_integrity
from lampboard.schemas import ITEM_KEY
from tests.helpers import get_final_plan

N_ROWS = 1_500_000


@pytest.fixture(autouse=True)
def one_busy_core(spark_settings):
    """Simulate a large input, where Spark has no idle cores to justify smaller partitions."""
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.minPartitionNum": "1",
            "spark.sql.files.minPartitionNum": "1",
        }
    )


@pytest.fixture
def record(spark) -> DataFrame:
    """Synthetic records for 300 items, with two thirds of the records belonging to a single item."""
    return spark.range(N_ROWS, numPartitions=16).selectExpr(
        "if(id < 0, 'course', 'bms') AS item_type",
        "string(if(id % 3 = 0, id div 3 % 300, 0)) AS item_id",
        "xxhash64(id) AS player_id",
        "id % 997 AS pg",
        "id % 991 AS gr",
    )


@pytest.fixture
def item(spark) -> DataFrame:
    rows = [("bms", str(n), "Song", 2000) for n in range(300)]
    return spark.createDataFrame(rows, [*ITEM_KEY, "title", "num_notes"])


def test_top_scores_use_skew_join(spark, record, item):
    player_df = spark.createDataFrame([(1, "one")], ["player_id", "name"])
    assert "skew=true" in get_final_plan(top_scores(record, item, player_df))


def test_integrity_check_uses_skew_join(record, item):
    level_df = item.withColumnRenamed("title", "table_name")
    assert "skew=true" in get_final_plan(
        check_warehouse_integrity(record, level_df, item)
    )


def test_large_scan_of_narrow_rows_is_split_across_tasks(spark, tmp_path):
    spark.range(4_000_000).select(xxhash64("id").alias("id")).write.parquet(
        f"{tmp_path}/ids"
    )
    partition_counts_df = (
        spark.read.parquet(f"{tmp_path}/ids").groupBy(spark_partition_id()).count()
    )
    assert max(n for _, n in partition_counts_df.collect()) < 2_500_000


def max_partition_rows(df: DataFrame) -> int:
    return max(n for _, n in df.groupBy(spark_partition_id()).count().collect())


def test_upsert_is_split_across_tasks(record):
    source_df = record.withColumns({"clear": lit(1), "minbp": lit(0)})
    assert (
        max_partition_rows(upsert_records(source_df.filter("pg = 0"), source_df))
        < 0.6 * N_ROWS
    )


def test_find_identical_sets_is_split_across_tasks(record):
    memberships_df = record.filter("pg < 500").selectExpr(
        "player_id AS member", "player_id AS group"
    )
    assert max_partition_rows(find_identical_sets(memberships_df, 1)) < 0.3 * N_ROWS


def test_player_profiles_use_skew_join(spark, record):
    player_df = spark.createDataFrame([(1, "one")], ["player_id", "name"])
    plays_df = record.withColumn("passed", col("pg") > 500)
    assert "skew=true" in get_final_plan(
        player_profiles(plays_df, player_df, player_df)
    )


def test_best_records_aggregation_is_split_across_tasks(record):
    api_df = record.withColumnRenamed("item_id", "item_hash")
    api_df = api_df.withColumns(
        dict.fromkeys(["clear", "minbp", "num_notes", "fetched_at"], lit(1))
    )
    assert max_partition_rows(best_records(api_df)) < 0.6 * N_ROWS
