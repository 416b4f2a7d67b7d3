"""Coverage checks for feed data omitted because the warehouse uses one board per listed item."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, isnull, lit, when

from lampboard.analytics.fetches import summarize_board_fetches
from lampboard.operators.catalog import API_ROUTE
from lampboard.operators.joins import semi_join, join_summary, anti_join, union_all
from lampboard.operators.rankings import (
    BOARD_KEY,
    FETCH_KEY,
    map_items_to_boards,
    get_latest_fetches,
)
from lampboard.schemas import ITEM_KEY
from lampboard.storage.scratch import materialize

_OTHER_HASH = "other_hash"
_OTHER_FEED = "other_feed"


def find_uncollected_boards(
    items: DataFrame, lookup: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the boards not used by any listed item, with their item key and latest fetch.

    ``reason`` is ``unknown_hash`` if the lookup has no item for the board, ``unlisted`` if no table
    lists its item, and ``other_hash`` or ``other_feed`` if the item uses a different board.
    """
    is_api_board = col("route") == API_ROUTE
    board_lookup = lookup.select(
        lit(API_ROUTE).alias("route"), col("item_hash").alias("board_id"), *ITEM_KEY
    )
    boards = (
        anti_join(summarize_board_fetches(feed), map_items_to_boards(items), *BOARD_KEY)
        .join(board_lookup, ["route", "board_id"], "left")
        .withColumn(
            "item_type",
            when(is_api_board, col("item_type")).otherwise(col("board_type")),
        )
        .withColumn(
            "item_id", when(is_api_board, col("item_id")).otherwise(col("board_id"))
        )
    )
    reason = (
        when(col("item_id").isNull(), "unknown_hash")
        .when(col("own_route").isNull(), "unlisted")
        .when(col("own_route") == col("route"), _OTHER_HASH)
        .otherwise(_OTHER_FEED)
    )
    item_routes = items.select(*ITEM_KEY, col("route").alias("own_route"))
    return join_summary(boards, item_routes, ITEM_KEY, "left").select(
        *BOARD_KEY, *ITEM_KEY, reason.alias("reason"), "last.*"
    )


def find_orphaned_players(
    items: DataFrame, uncollected_boards: DataFrame, feed: DataFrame
) -> DataFrame:
    """Count, per listed item, the players who appear only on its ``uncollected_boards``.

    When a chart is revised its hash changes, and the records under the old hash drop out of the
    warehouse. ``n_stranded`` counts the orphaned players and ``n_published`` counts the rest.
    """
    alternate_boards = materialize(
        uncollected_boards.filter(col("reason").isin(_OTHER_HASH, _OTHER_FEED)), "spare"
    )
    collected_fetches = get_latest_fetches(
        semi_join(items, alternate_boards, *ITEM_KEY), feed
    )
    fetches = union_all([collected_fetches, alternate_boards]).select(
        *ITEM_KEY, *FETCH_KEY, isnull("reason").alias("own")
    )
    is_published = col("published")
    return (
        feed.filter(col("player_id").isNotNull())
        .join(materialize(fetches, "fetches"), FETCH_KEY)
        .groupBy(*ITEM_KEY, "player_id")
        .agg(bool_or("own").alias("published"))
        .groupBy(*ITEM_KEY)
        .agg(
            count_if(is_published).alias("n_published"),
            count_if(~is_published).alias("n_stranded"),
        )
        .filter(col("n_stranded") > 0)
    )
