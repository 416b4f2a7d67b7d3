"""Tests for the crawl planning reports, using synthetic cases with hand-computed results."""

import pytest

from lampboard.analytics import fetches
from lampboard.operators.rankings import union_feeds
from lampboard.quality import coverage
from lampboard.schemas import LANDING_SCHEMAS
from tests.helpers import at, to_sorted_tuples

ITEMS_SCHEMA = "item_type string, item_id string, item_hash string, route string"


@pytest.fixture
def feed_of(spark):
    """Factory for a combined feed from ``(board, day, players)``; a board is a hash or item key."""

    def make_feed(*fetch_specs: tuple):
        api_rows, detail_rows = [], []
        for board, day, players in fetch_specs:
            if isinstance(board, str):
                api_rows += [
                    (board, n, "p", 3, 1, 1, 1, 9, at(days=day)) for n in players
                ]
            else:
                detail_rows += [
                    (*board, n, "p", "HARD", 1, 1, 1, 18, at(days=day)) for n in players
                ]
        return union_feeds(
            spark.createDataFrame(api_rows, LANDING_SCHEMAS["api_rankings"]),
            spark.createDataFrame(detail_rows, LANDING_SCHEMAS["detail_rankings"]),
        )

    return make_feed


def test_refetch_plan_prioritizes_unfetched_then_fastest_growing_boards(spark, feed_of):
    feed = feed_of(
        ("growing", 0, range(100)),
        ("growing", 10, range(200)),
        ("still", 0, range(100)),
        ("still", 10, range(100)),
        ("fresh", 20, range(500)),
    )
    boards = ["fresh", "still", "growing", "growing", "never"]
    items = [("bms", str(n), board, "api") for n, board in enumerate(boards)]
    items.append(("bms", None, None, "detail"))
    plan = fetches.build_refetch_plan(spark.createDataFrame(items, ITEMS_SCHEMA), feed)
    actual = to_sorted_tuples(plan.select("position", "board_id", "expected_new_rows"))
    assert [row[:2] for row in actual] == list(
        enumerate(["never", "growing", "still", "fresh"])
    )
    assert [row[2] for row in actual[1:]] == pytest.approx([150, 25, 0], abs=1)


def test_truncated_fetch_appears_as_players_leaving_and_rejoining(feed_of):
    feed = feed_of(("h", 0, [1, 2, 3, 3, None]), ("h", 1, [1]), ("h", 2, [1, 2, 3, 4]))
    churn = fetches.fetch_churn(feed).select(
        "fetched_at", "n_players", "n_joined", "n_left"
    )
    assert to_sorted_tuples(churn) == [(at(days=1), 1, 0, 2), (at(days=2), 4, 3, 0)]


def test_reports_uncollected_board_reasons_and_orphaned_player_counts(spark, feed_of):
    feed = feed_of(
        ("current", 1, [1, 2]),
        ("revised", 0, [9]),
        ("revised", 1, [2, 3]),
        (("bms", "1"), 1, [3, 4, None]),
        ("other", 1, [5]),
        ("stray", 1, [6]),
    )
    items = spark.createDataFrame([("bms", "1", "current", "api")], ITEMS_SCHEMA)
    lookup_rows = [
        ("current", "bms", "1"),
        ("revised", "bms", "1"),
        ("other", "course", "1"),
    ]
    uncollected = coverage.find_uncollected_boards(
        items, spark.createDataFrame(lookup_rows, LANDING_SCHEMAS["hash_lookup"]), feed
    )
    assert to_sorted_tuples(uncollected.select("board_id", "reason", "n_rows")) == [
        ("1", "other_feed", 3),
        ("other", "unlisted", 1),
        ("revised", "other_hash", 2),
        ("stray", "unknown_hash", 1),
    ]
    assert to_sorted_tuples(
        coverage.find_orphaned_players(items, uncollected, feed)
    ) == [("bms", "1", 2, 2)]


def test_churn_flags_the_same_truncated_fetches_as_refresh(feed_of):
    sizes = [70, 63, 62, 9, 8]
    feed = feed_of(*(("h", day, range(size)) for day, size in enumerate(sizes)))
    for percent, flags in (
        (90, [False, True, True, True]),
        (12, [False, False, False, True]),
    ):
        expected = [(at(days=day), flag) for day, flag in enumerate(flags, 1)]
        for report_fn in (fetches.fetch_churn, fetches.judge_fetches):
            assert (
                to_sorted_tuples(
                    report_fn(feed, percent).select("fetched_at", "cut_off")
                )[-4:]
                == expected
            )
