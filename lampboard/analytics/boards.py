"""Per-board ranks and statistics, computed from the output of ``best_records``.

A popular board can have any number of players, but at most twice its note count in distinct scores.
Rankings and exact statistics are therefore computed on score counts rather than player rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lag,
    median,
    percentile,
    percentile_approx,
    stddev_pop,
    when,
)

from lampboard.functions.results import is_pass, lamp_counts
from lampboard.operators.joins import join_summary

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def filter_scored(best_records: DataFrame) -> DataFrame:
    """Return the best records with a non-null score."""
    return best_records.filter(col("score").isNotNull())


def with_ranks(best_records: DataFrame) -> DataFrame:
    """Add each score's ``rank``, ``percentile`` and ``gap`` to the next higher one on its board."""
    board_window = Window.partitionBy("item_hash")
    score_desc_window = board_window.orderBy(desc("score"))
    n_better = F.sum("count").over(score_desc_window) - col("count")
    n_players = F.sum("count").over(board_window)
    score_ranks = (
        filter_scored(best_records)
        .groupBy("item_hash", "score")
        .count()
        .select(
            "item_hash",
            "score",
            (n_better + 1).alias("rank"),
            n_players.alias("n_players"),
            ((n_players - n_better) / n_players).alias("percentile"),
            (lag("score").over(score_desc_window) - col("score")).alias("gap"),
        )
    )
    return filter_scored(best_records).join(score_ranks, ["item_hash", "score"])


def leaderboard_ranks(best_records: DataFrame) -> DataFrame:
    """Rank the players on each board. As with SQL ``RANK``, ties share a rank and leave a gap."""
    return with_ranks(best_records).select(
        "item_hash", "player_id", "score", "rank", "n_players", "percentile", "gap"
    )


def board_statistics(best_records: DataFrame) -> DataFrame:
    """Compute player counts by lamp, the pass rate and score statistics for each board.

    The medians are exact. Spark computes them with one counter per distinct value.
    """
    return best_records.groupBy("item_hash").agg(
        count("*").alias("n_players"),
        *lamp_counts(col("lamp")),
        avg(is_pass(col("lamp")).cast("int")).alias("pass_rate"),
        avg("score").alias("mean_score"),
        median("score").alias("median_score"),
        stddev_pop("score").alias("stddev_score"),
        median("minbp").alias("median_minbp"),
    )


def find_score_outliers(
    best_records: DataFrame, min_players: int = 20, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return scores more than ``iqr_multiplier`` IQRs below their board's Q1 or above its Q3."""
    quartiles = (
        filter_scored(best_records)
        .groupBy("item_hash")
        .agg(count("*").alias("n"), percentile("score", [0.25, 0.75]).alias("q"))
        .filter(col("n") >= min_players)
        .select("item_hash", col("q")[0].alias("q1"), col("q")[1].alias("q3"))
    )
    score = col("score")
    q1 = col("q1")
    q3 = col("q3")
    margin = (q3 - q1) * iqr_multiplier
    side = when(score > q3 + margin, "high").when(score < q1 - margin, "low")
    return (
        join_summary(filter_scored(best_records), quartiles, "item_hash")
        .select("item_hash", "player_id", "score", "q1", "q3", side.alias("side"))
        .filter(col("side").isNotNull())
    )


def score_quantiles(best_records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate score ``QUANTILES`` per board, within a relative rank error of ``1 / accuracy``."""
    estimates = percentile_approx("score", list(QUANTILES.values()), accuracy)
    quantile_cols = (estimates[i].alias(name) for i, name in enumerate(QUANTILES))
    return (
        filter_scored(best_records)
        .groupBy("item_hash")
        .agg(count("*").alias("n_players"), *quantile_cols)
    )
