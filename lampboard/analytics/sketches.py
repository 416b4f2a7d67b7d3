"""Approximate distinct player counts from HyperLogLog sketches, mergeable without a record scan."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from lampboard.analytics.levels import LEVEL_KEY, distinct_listings, explode_table_pairs
from lampboard.functions.missing import all_not_null
from lampboard.operators.records import RECORD_KEY
from lampboard.schemas import ITEM_KEY

# 2**13 registers: at most 8 KB per sketch, with a standard error of about 1.2%.
HLL_LG_CONFIG_K = 13


def build_audience_sketches(
    record: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K
) -> DataFrame:
    """Build one HLL sketch of player ids (``audience``) per item."""
    records_by_item = record.filter(all_not_null(*RECORD_KEY)).groupBy(*ITEM_KEY)
    return records_by_item.agg(
        hll_sketch_agg("player_id", lg_config_k).alias("audience")
    )


def estimate_level_audience(sketches: DataFrame, level: DataFrame) -> DataFrame:
    """Estimate the number of distinct players per level and per table."""
    return (
        distinct_listings(level)
        .join(sketches, ITEM_KEY)
        .groupingSets([LEVEL_KEY, ["table_name"]], *LEVEL_KEY)
        .agg(
            when(grouping("level") == 0, "level").otherwise("table").alias("scope"),
            hll_sketch_estimate(hll_union_agg("audience")).alias("est_players"),
        )
        .select("scope", *LEVEL_KEY, "est_players")
    )


def estimate_audience_overlap(sketches: DataFrame, level: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of tables with plays."""
    table_sketches = (
        level.join(sketches, ITEM_KEY)
        .groupBy("table_name")
        .agg(hll_union_agg("audience").alias("audience"))
        .agg(sort_array(collect_list(struct("table_name", "audience"))).alias("tables"))
    )
    size_a = hll_sketch_estimate("a.audience")
    size_b = hll_sketch_estimate("b.audience")
    union_size = hll_sketch_estimate(hll_union("a.audience", "b.audience"))
    intersection_size = greatest(
        least(size_a + size_b - union_size, size_a, size_b, union_size), lit(0)
    )
    return explode_table_pairs(table_sketches, "tables").select(
        col("a.table_name").alias("table_a"),
        col("b.table_name").alias("table_b"),
        union_size.alias("est_union"),
        intersection_size.alias("est_shared"),
    )
