"""Rivals: players who frequently rank close to each other on leaderboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lag,
    least,
    sequence,
    struct,
)

from lampboard.analytics.boards import filter_scored
from lampboard.operators.ordering import top_n_per_key, with_position

ROWS_PER_BUCKET = 10_000


def build_matchups(
    best_records: DataFrame, reach: int = 3, stretch_length: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Pair the players (``ahead``, ``behind``) at most ``reach`` positions apart on each board.

    Rows are sorted globally and split into buckets of ``stretch_length`` rows, so a hot board
    doesn't cause partition skew. The last ``reach`` rows of each bucket are replicated into the
    next one to capture pairs that cross the boundary.
    """
    if stretch_length < reach:
        raise ValueError("A stretch must be at least as long as the reach")
    entries = filter_scored(best_records).select("item_hash", "score", "player_id")
    ranked = with_position(entries, ["item_hash", desc("score"), "player_id"])
    primary_bucket = expr(f"position div {stretch_length}")
    last_bucket = expr(f"(position + {reach}) div {stretch_length}")
    bucket_window = Window.partitionBy("stretch").orderBy("position")
    preceding_rows = [
        lag(struct(*entries.columns), offset).over(bucket_window)
        for offset in range(1, reach + 1)
    ]
    return (
        ranked.withColumn("stretch", explode(sequence(primary_bucket, last_bucket)))
        .withColumn("before", array(*preceding_rows))
        .filter(col("stretch") == primary_bucket)
        .withColumn("other", explode("before"))
        .filter(col("other.item_hash") == col("item_hash"))
        .select(
            col("other.player_id").alias("ahead"),
            col("player_id").alias("behind"),
            (col("other.score") == col("score")).alias("drawn"),
        )
    )


def find_top_rivals(
    matchups: DataFrame, top_k: int = 3, min_matchups: int = 2
) -> DataFrame:
    """Return each player's most frequent opponents in ``matchups``, with head-to-head results."""
    ahead = col("ahead")
    behind = col("behind")
    has_winner = ~col("drawn")
    head_to_head = (
        matchups.groupBy(
            least(ahead, behind).alias("a"), greatest(ahead, behind).alias("b")
        )
        .agg(
            count("*").alias("n_meetings"),
            count_if(has_winner & (ahead < behind)).alias("a_wins"),
            count_if(has_winner & (ahead > behind)).alias("b_wins"),
        )
        .filter(col("n_meetings") >= min_matchups)
    )
    both_directions = [
        struct(
            col(player).alias("player_id"),
            col(rival).alias("rival_id"),
            "n_meetings",
            col(f"{player}_wins").alias("wins"),
            col(f"{rival}_wins").alias("losses"),
        )
        for player, rival in (("a", "b"), ("b", "a"))
    ]
    rivals = head_to_head.select(inline(array(*both_directions))).withColumn(
        "draws", col("n_meetings") - col("wins") - col("losses")
    )
    return top_n_per_key(rivals, ["player_id"], [desc("n_meetings"), "rival_id"], top_k)
