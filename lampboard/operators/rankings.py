"""Derive the current leaderboard of each listed item from the two leaderboard feeds.

A *board* is one leaderboard in one feed; a *fetch* is all rows of a board with one ``fetched_at``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from lampboard.functions.missing import blank_to_null, all_not_null
from lampboard.functions.results import CLEAR_LABELS, clear_code, notes_from_max_score
from lampboard.operators.catalog import API_ROUTE, DETAIL_ROUTE
from lampboard.operators.joins import filter_by_keys, join_summary
from lampboard.operators.votes import count_votes, majority_vote
from lampboard.schemas import ITEM_KEY, PUBLISHED_SCHEMAS, RESULT_COLUMNS

# Both feeds share this join key, so a single join covers both. The API feed has no board type.
BOARD_KEY = ["route", "board_type", "board_id"]
FETCH_KEY = [*BOARD_KEY, "fetched_at"]


def conform_api_feed(api_df: DataFrame) -> DataFrame:
    """Rename the API feed's columns to the common schema, leaving values unchanged."""
    return api_df.select(
        "item_hash",
        col("id").alias("player_id"),
        col("name").alias("player_name"),
        *RESULT_COLUMNS,
        col("notes").alias("num_notes"),
        "fetched_at",
    )


def conform_detail_feed(
    detail_df: DataFrame, clear_labels: Sequence[str] = CLEAR_LABELS
) -> DataFrame:
    """Conform the detail feed, converting clear labels to codes and max scores to note counts."""
    return detail_df.select(
        *ITEM_KEY,
        col("id").alias("player_id"),
        col("name").alias("player_name"),
        clear_code(col("clear"), clear_labels).alias("clear"),
        "pg",
        "gr",
        "minbp",
        notes_from_max_score(col("max_score")).alias("num_notes"),
        "fetched_at",
    )


def union_feeds(
    api_df: DataFrame, detail_df: DataFrame, clear_labels: Sequence[str] = CLEAR_LABELS
) -> DataFrame:
    """Conform and union both feeds, keyed by ``BOARD_KEY``. Also supports streaming DataFrames."""
    value_cols = [
        "player_id",
        "player_name",
        *RESULT_COLUMNS,
        "num_notes",
        "fetched_at",
    ]
    api_rows = conform_api_feed(api_df).select(
        lit(API_ROUTE), lit(""), "item_hash", *value_cols
    )
    detail_rows = conform_detail_feed(detail_df, clear_labels).select(
        lit(DETAIL_ROUTE), *ITEM_KEY, *value_cols
    )
    return api_rows.union(detail_rows).toDF(*BOARD_KEY, *value_cols)


def map_items_to_boards(items: DataFrame) -> DataFrame:
    """Map each item key to a single board key, based on the item's ``route``."""
    is_api_route = col("route") == API_ROUTE
    return items.select(
        *ITEM_KEY,
        "route",
        when(is_api_route, "").otherwise(col("item_type")).alias("board_type"),
        when(is_api_route, col("item_hash"))
        .otherwise(col("item_id"))
        .alias("board_id"),
    )


def get_latest_fetches(items: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the latest fetch of each item's board; ``fetched_at`` is null if there is none.

    ``n_landed`` is the board's row count across all fetches.
    """
    latest_df = feed.groupBy(*BOARD_KEY).agg(
        F.max("fetched_at").alias("fetched_at"), count("*").alias("n_landed")
    )
    return join_summary(map_items_to_boards(items), latest_df, BOARD_KEY, "left")


def get_fetch_rows(
    fetches: DataFrame, feed: DataFrame, join_keys: Sequence[str] = FETCH_KEY
) -> DataFrame:
    """Return the feed rows (or per-fetch aggregates) that match ``fetches``, keyed by item.

    Uses a join rather than a window over each board, so that Spark can split skewed boards.
    """
    value_cols = [name for name in feed.columns if name not in join_keys]
    return feed.join(fetches, list(join_keys)).select(*ITEM_KEY, *value_cols)


def filter_finished(df: DataFrame, markers: DataFrame) -> DataFrame:
    """Keep rows whose item has a completion marker, even if the item's hash has since changed."""
    return filter_by_keys(df, markers.select(*ITEM_KEY).distinct())


def filter_unfinished(df: DataFrame, markers: DataFrame) -> DataFrame:
    """Keep rows whose item has no completion marker."""
    return filter_by_keys(df, markers.select(*ITEM_KEY).distinct(), "left_anti")


def with_partial_row_counts(
    pending_items: DataFrame, cached_rankings: DataFrame
) -> DataFrame:
    """Add ``n_partial_rows``, the number of rows an interrupted run wrote for each pending item."""
    row_counts = cached_rankings.groupBy(*ITEM_KEY).agg(
        count("*").alias("n_partial_rows")
    )
    return pending_items.join(row_counts, ITEM_KEY, "left").fillna(
        {"n_partial_rows": 0}
    )


def count_note_votes(rankings: DataFrame) -> DataFrame:
    """Count rows per item and reported note count."""
    return count_votes(rankings, ITEM_KEY, "num_notes")


def note_counts(votes: DataFrame) -> DataFrame:
    """Pick each item's most frequent note count from the output of ``count_note_votes``."""
    winners = majority_vote(
        votes.filter(all_not_null(*ITEM_KEY)), ITEM_KEY, "num_notes"
    )
    return winners.select(*ITEM_KEY, "num_notes")


def build_item_table(items: DataFrame, note_counts: DataFrame) -> DataFrame:
    """Build the item table from items that have a leaderboard, with their resolved note counts."""
    return items.join(note_counts, ITEM_KEY).select(*PUBLISHED_SCHEMAS["item"].names)


def count_name_votes(rankings: DataFrame) -> DataFrame:
    """Count rows per player and name. Blank names are treated as null."""
    names_df = rankings.filter(col("player_id").isNotNull()).withColumn(
        "name", blank_to_null(col("player_name"))
    )
    return count_votes(names_df, ["player_id"], "name")


def build_player_table(rankings: DataFrame) -> DataFrame:
    """Build the player table, using each player's most frequent name."""
    return majority_vote(count_name_votes(rankings), ["player_id"], "name").select(
        *PUBLISHED_SCHEMAS["player"].names
    )


def build_record_table(rankings: DataFrame) -> DataFrame:
    """Drop the item and player attribute columns. Rows are not filtered or deduplicated."""
    return rankings.select(*PUBLISHED_SCHEMAS["record"].names)
