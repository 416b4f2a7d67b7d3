"""Tests for report edge cases that only occur when a group spans multiple partitions."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from lampboard.analytics.levels import table_overlap


def test_correlation_is_null_for_table_with_constant_level(spark, many_partitions):
    table_id = col("id") % 30
    item_index = floor(col("id") / 30)
    level = spark.range(30 * 400).select(
        lit("bms").alias("item_type"),
        (item_index + 1).cast("string").alias("item_id"),
        table_id.cast("string").alias("table_name"),
        when(table_id == 0, item_index)
        .otherwise(table_id)
        .cast("string")
        .alias("level"),
    )
    pairs = table_overlap(
        level.filter(F.hash("item_id", "table_name") % 5 != 0)
    ).collect()
    assert len(pairs) == 30 * 29 // 2
    assert {pair.correlation for pair in pairs} == {None}
