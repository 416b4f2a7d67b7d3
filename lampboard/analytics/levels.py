"""Reports per level and per difficulty table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from lampboard.functions.levels import has_valid_item_id, level_number
from lampboard.functions.missing import all_not_null
from lampboard.functions.results import lamp_counts
from lampboard.operators.joins import join_summary, union_all
from lampboard.operators.records import get_item_plays
from lampboard.schemas import ITEM_KEY
from lampboard.storage.scratch import materialize

LEVEL_KEY = ["table_name", "level"]
SCOPE_KEY = ["scope", *LEVEL_KEY]


def distinct_listings(level: DataFrame) -> DataFrame:
    """Return one row per item, table and level, excluding null item keys."""
    return (
        level.filter(all_not_null(*ITEM_KEY)).select(*ITEM_KEY, *LEVEL_KEY).distinct()
    )


def _explode_item_scopes(level: DataFrame) -> DataFrame:
    """Explode each item into one row per grouping ``key``: its levels, its tables and overall."""
    scope = col("scope")
    key = struct(
        scope,
        when(scope != "all", col("table_name")).alias("table_name"),
        when(scope == "level", col("level")).alias("level"),
    )
    return (
        level.filter(all_not_null(*ITEM_KEY))
        .withColumn("scope", explode(lit(["level", "table", "all"])))
        .select(*ITEM_KEY, key.alias("key"))
        .distinct()
    )


def level_clear_rates(record: DataFrame, level: DataFrame) -> DataFrame:
    """Count items, plays (see ``get_item_plays``), passes and players by level, table and overall.

    A rollup would count an item once per listing, so items are deduplicated within each group.
    Plays and passes are pre-aggregated per item. Only the distinct player count has to fan out to
    every group, and those rows are shuffled with a surrogate group id instead of the string keys.
    """
    item_scopes = _explode_item_scopes(level)
    groups = item_scopes.groupBy("key").agg(count("*").alias("n_items"))
    groups = materialize(
        groups.withColumn("group", monotonically_increasing_id()), "groups"
    )
    group_items = materialize(
        item_scopes.join(groups, "key").select(*ITEM_KEY, "group"), "members"
    )

    item_counts = (
        get_item_plays(record)
        .groupBy(*ITEM_KEY)
        .agg(count("*").alias("n_plays"), count_if("passed").alias("n_passed"))
    )
    player_counts = (
        record.join(group_items, ITEM_KEY)
        .groupBy("group")
        .agg(count_distinct("player_id").alias("n_players"))
    )
    partial_counts = union_all(
        [join_summary(group_items, item_counts, ITEM_KEY), player_counts]
    )
    keyed_counts = partial_counts.join(groups.select("group", "key.*"), "group")
    # Emit the overall row even when no items are listed.
    overall_row = level.sparkSession.range(1).select(lit("all").alias("scope"))
    count_cols = ["n_items", "n_plays", "n_passed", "n_players"]
    return (
        union_all([groups.select("key.*", "n_items"), keyed_counts, overall_row])
        .groupBy(*SCOPE_KEY)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_cols))
        .withColumn("pass_rate", try_divide("n_passed", "n_plays"))
    )


def player_level_progress(lamps: DataFrame, level: DataFrame) -> DataFrame:
    """Count each player's lamps (see ``get_best_item_lamps``) and unplayed items per level.

    A player has few lamps per level, so map-side aggregation would only widen the rows. They are
    shuffled unaggregated, with a surrogate level id instead of the string keys.
    """
    listings = distinct_listings(level.filter(col("level").isNotNull()))
    groups = listings.groupBy(*LEVEL_KEY).agg(count("*").alias("n_items"))
    groups = materialize(
        groups.withColumn("group", monotonically_increasing_id()), "groups"
    )
    group_items = listings.join(groups, LEVEL_KEY).select(*ITEM_KEY, "group")
    counts = struct(*lamp_counts(col("lamp"))).alias("counts")
    return (
        lamps.join(group_items, ITEM_KEY)
        .repartition("player_id", "group")
        .groupBy("player_id", "group")
        .agg(counts, count("*").alias("n_played"))
        .join(groups, "group")
        .withColumn("n_unplayed", col("n_items") - col("n_played"))
        .select("player_id", *LEVEL_KEY, "n_items", "counts.*", "n_unplayed")
    )


def explode_table_pairs(df: DataFrame, array_col: str) -> DataFrame:
    """Explode ``array_col``, a sorted array with one element per difficulty table, into pairs.

    Each pair is returned as columns ``a`` and ``b``, in array order. The number of pairs is bounded
    by the size of the manually maintained manifest.
    """
    remaining_tables = F.slice(array_col, col("place") + 2, size(array_col))
    return (
        df.select("*", posexplode(array_col).alias("place", "a"))
        .withColumn("b", explode(remaining_tables))
        .drop(array_col, "place")
    )


def table_overlap(level: DataFrame) -> DataFrame:
    """Compute item overlap and level correlation for each pair of tables that share items."""
    item_levels = (
        level.filter(has_valid_item_id(col("item_type"), col("item_id")))
        .groupBy(*ITEM_KEY, "table_name")
        .agg(F.max(level_number(col("level"))).alias("number"))
    )
    item_tables = item_levels.groupBy(*ITEM_KEY).agg(
        sort_array(collect_list(struct("table_name", "number"))).alias("tables")
    )
    both_rated = col("a.number").isNotNull() & col("b.number").isNotNull()
    x = when(both_rated, col("a.number"))
    y = when(both_rated, col("b.number"))
    pairs = (
        explode_table_pairs(item_tables, "tables")
        .groupBy(
            col("a.table_name").alias("table_a"), col("b.table_name").alias("table_b")
        )
        .agg(
            count("*").alias("n_shared"),
            count_if(both_rated).alias("n_rated"),
            _correlation(x, y).alias("correlation"),
        )
    )
    table_sizes = item_levels.groupBy("table_name").count()
    jaccard = col("n_shared") / (col("size_a") + col("size_b") - col("n_shared"))
    return (
        pairs.join(table_sizes.toDF("table_a", "size_a"), "table_a")
        .join(table_sizes.toDF("table_b", "size_b"), "table_b")
        .withColumn("jaccard", jaccard)
        .select("table_a", "table_b", "n_shared", "jaccard", "n_rated", "correlation")
    )


def _correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null if either column is constant.

    Constants are detected with min and max, since rounding can give them a tiny nonzero variance.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))))


def level_calibration(level: DataFrame, item_ratings: DataFrame) -> DataFrame:
    """Compute the mean, min and max of the measured item ``rating`` for each level."""
    return (
        distinct_listings(level.filter(col("level").isNotNull()))
        .join(item_ratings, ITEM_KEY)
        .groupBy(*LEVEL_KEY)
        .agg(
            count("*").alias("n_rated"),
            avg("rating").alias("mean_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
    )
