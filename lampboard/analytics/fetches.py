"""Player churn between fetches, truncated download detection and refetch prioritization."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc_nulls_first,
    floor,
    greatest,
    lag,
    lit,
    struct,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from lampboard.operators.ordering import with_position
from lampboard.operators.rankings import BOARD_KEY, FETCH_KEY, map_items_to_boards
from lampboard.storage.scratch import materialize

# Weight of the global growth rate prior. A board's own growth rate gets equal weight once it has
# been observed for this many row-hours: 100 rows for 10 days.
PRIOR_WEIGHT_ROW_HOURS = 24_000
# A complete download has at least this percentage of its board's peak player count.
MIN_COMPLETE_PERCENT = 90


def summarize_board_fetches(feed: DataFrame) -> DataFrame:
    """Return ``fetched_at`` and ``n_rows`` for each board's ``first`` and ``last`` fetch."""
    row_counts = feed.groupBy(*FETCH_KEY).agg(count("*").alias("n_rows"))
    fetch = struct("fetched_at", "n_rows")
    return row_counts.groupBy(*BOARD_KEY).agg(
        F.min(fetch).alias("first"), F.max(fetch).alias("last")
    )


def _hours_between(start: Column, end: Column) -> Column:
    return floor((unix_seconds(end) - unix_seconds(start)) / 3600)


def build_refetch_plan(items: DataFrame, feed: DataFrame) -> DataFrame:
    """Rank the listed items' boards by refetch priority, numbered from 0.

    A rate-limited collector makes about one request per second, so a nightly run may not cover all
    boards. Boards that were never fetched come first, then those with the most expected new rows as
    of the feed's latest fetch. The estimate extrapolates each board's growth rate, smoothed towards
    the global rate for boards with little history.
    """
    fetch_summary = materialize(summarize_board_fetches(feed), "board-spans")
    first, last = col("first"), col("last")
    rows_added = greatest(last.n_rows - first.n_rows, lit(0))
    row_hours = first.n_rows * _hours_between(first.fetched_at, last.fetched_at)
    global_rate = fetch_summary.agg(
        zeroifnull(try_divide(F.sum(rows_added), F.sum(row_hours)))
    ).scalar()
    growth_rate = (rows_added + global_rate * PRIOR_WEIGHT_ROW_HOURS) / (
        row_hours + PRIOR_WEIGHT_ROW_HOURS
    )
    age_hours = _hours_between(
        last.fetched_at, fetch_summary.agg(F.max(last.fetched_at)).scalar()
    )
    forecast = fetch_summary.select(
        *BOARD_KEY,
        last.fetched_at.alias("last_fetched_at"),
        last.n_rows.alias("n_rows"),
        floor(growth_rate * last.n_rows * age_hours).alias("expected_new_rows"),
    )
    boards = (
        map_items_to_boards(items)
        .select(*BOARD_KEY)
        .dropna()
        .distinct()
        .join(forecast, BOARD_KEY, "left")
    )
    priority_order = [
        desc_nulls_first("expected_new_rows"),
        "last_fetched_at",
        *BOARD_KEY,
    ]
    return with_position(boards, priority_order)


def _is_truncated(least_percent: int) -> Column:
    n_players = col("n_players")
    running_max = F.max(n_players).over(
        Window.partitionBy(*BOARD_KEY).orderBy("fetched_at")
    )
    return (100 * n_players < least_percent * running_max) & (
        n_players < running_max - 1
    )


def judge_fetches(
    feed: DataFrame, least_percent: int = MIN_COMPLETE_PERCENT
) -> DataFrame:
    """Return one row per fetch in ``feed``, with a ``cut_off`` flag for truncated downloads.

    Boards only grow, apart from occasional closed accounts. A fetch is truncated if it has less
    than ``least_percent`` of the players in the board's largest earlier fetch and is short by more
    than one player.
    """
    player_counts = feed.groupBy(*FETCH_KEY).agg(
        count_distinct("player_id").alias("n_players")
    )
    return player_counts.select(
        *FETCH_KEY, _is_truncated(least_percent).alias("cut_off")
    )


def fetch_churn(
    feed: DataFrame, least_percent: int = MIN_COMPLETE_PERCENT
) -> DataFrame:
    """Count the players who joined and left between consecutive fetches of each board.

    A board's first fetch is omitted. Players rarely leave a leaderboard, so many departures suggest
    a truncated download. ``cut_off`` flags the fetches that a refresh would hold back, using the
    same rule as ``judge_fetches``. Window partitions hold at most one row per fetch of a board.
    """
    player_window = Window.partitionBy(*BOARD_KEY, "player_id").orderBy("fetched_at")
    cohorts = (
        feed.filter(col("player_id").isNotNull())
        .select(*FETCH_KEY, "player_id")
        .distinct()
        .withColumn("last_seen", lag("fetched_at").over(player_window))
        .groupBy(*FETCH_KEY, "last_seen")
        .agg(count("*").alias("size"))
    )
    fetches = cohorts.groupBy(*FETCH_KEY).agg(
        F.sum("size").alias("n_players"),
        F.max(struct("last_seen", "size")).alias("freshest"),
    )
    board_window = Window.partitionBy(*BOARD_KEY).orderBy("fetched_at")
    prev_fetch = col("before")
    latest_cohort = col("freshest")
    n_retained = when(
        latest_cohort.last_seen == prev_fetch.fetched_at, latest_cohort["size"]
    ).otherwise(0)
    return (
        fetches.withColumn(
            "before", lag(struct("fetched_at", "n_players")).over(board_window)
        )
        .withColumn("cut_off", _is_truncated(least_percent))
        .filter(prev_fetch.isNotNull())
        .select(
            *FETCH_KEY,
            prev_fetch.fetched_at.alias("previous_fetched_at"),
            "n_players",
            (col("n_players") - n_retained).alias("n_joined"),
            (prev_fetch.n_players - n_retained).alias("n_left"),
            "cut_off",
        )
    )
