"""Tests for scratch table cleanup and the limit on heavy hitters selected for broadcast."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import ceil, col

from lampboard.llm.frames import Scratch, heavy_hitter_condition, store


def get_table_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_removes_intermediate_tables_on_failure_and_keeps_results(spark):
    with pytest.raises(InterruptedError), Scratch(spark) as scratch:
        intermediate_df = scratch.store(spark.range(5), "step")
        result = store(intermediate_df.filter("id > 1"), "result")
        raise InterruptedError
    assert not get_table_folder(intermediate_df).exists()
    assert result.count() == 3
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert get_table_folder(result).is_relative_to(urlparse(checkpoint_dir).path)


@pytest.mark.parametrize("at_most", [0, 500, 6_000, 10_000])
def test_heavy_hitter_condition_selects_most_frequent_rows_up_to_limit(spark, at_most):
    counts_df = spark.range(10_000).withColumn("count", ceil(5_000 / (col("id") + 1)))
    is_heavy_hitter = heavy_hitter_condition(counts_df, "id", at_most)
    assert 0.9 * at_most <= counts_df.filter(is_heavy_hitter).count() <= at_most
    assert counts_df.filter(~is_heavy_hitter & (col("id") < at_most / 2)).isEmpty()
