"""Tests comparing sketch-based estimates with exact counts."""

import pytest
from pyspark.sql.functions import col, lit

from lampboard.analytics import boards, sketches
from lampboard.queries import reports
from lampboard.schemas import PUBLISHED_SCHEMAS


@pytest.fixture(params=["small_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_sketch_of_large_audience_is_compact_and_accurate(spark):
    record_df = spark.range(300_000).select(
        lit("bms").alias("item_type"),
        lit("1").alias("item_id"),
        col("id").alias("player_id"),
    )
    sketch_df = sketches.build_audience_sketches(record_df)
    level_df = spark.createDataFrame(
        [("bms", "1", "A", "1")], PUBLISHED_SCHEMAS["level"]
    )
    assert len(sketch_df.first().audience) < 9000
    estimate = sketches.estimate_level_audience(sketch_df, level_df).first().est_players
    assert estimate == pytest.approx(3e5, rel=0.04)
