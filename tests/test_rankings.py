"""Tests for ranking collection, voting and grading, with synthetic players and hand-computed results."""

import pytest
from pyspark.errors import SparkRuntimeException

from lampboard.operators import grades, rankings, records
from lampboard.plans.collection import get_current_rankings
from lampboard.schemas import LANDING_SCHEMAS, PUBLISHED_SCHEMAS
from tests.helpers import at, to_sorted_tuples

ITEMS_SCHEMA = "item_type string, item_id string, item_hash string, route string"
RECORDS_SCHEMA = "item_type string, item_id string, player_id long, clear long"


def test_each_item_uses_latest_fetch_from_exactly_one_feed(spark):
    api_rows = [
        ("h", 1, "gone", 5, 1, 1, 1, 10, at(days=0)),
        ("h", 2, "kept", 6, 1, 1, 1, 10, at(days=1)),
        ("h", 2, "kept", 6, 1, 1, 1, 10, at(days=1)),
        ("unlisted", 3, "x", 1, 1, 1, 1, 10, at(days=2)),
    ]
    detail_rows = [
        ("bms", "1", 4, "other feed", "HARD", 1, 1, 1, 20, at(days=9)),
        ("bms", "2", 5, "no fallback", "HARD", 1, 1, 1, 20, at(days=0)),
        ("course", "1", None, "anon", "PERFECT", 1, 1, 1, 21, at(days=0)),
    ]
    items = [
        ("bms", "1", "h", "api"),
        ("bms", "2", "quiet", "api"),
        ("course", "1", None, "detail"),
    ]
    feed = rankings.union_feeds(
        spark.createDataFrame(api_rows, LANDING_SCHEMAS["api_rankings"]),
        spark.createDataFrame(detail_rows, LANDING_SCHEMAS["detail_rankings"]),
    )
    assert to_sorted_tuples(
        get_current_rankings(spark.createDataFrame(items, ITEMS_SCHEMA), feed)
    ) == [
        ("bms", "1", 2, "kept", 6, 1, 1, 1, 10),
        ("bms", "1", 2, "kept", 6, 1, 1, 1, 10),
        ("course", "1", None, "anon", 5, 1, 1, 1, 10),
    ]


def test_note_count_is_mode_with_ties_broken_by_smallest_value(spark):
    reported_counts = {
        ("bms", "1"): [500, 500, 500, 3],
        ("course", "1"): [10, 9],
        ("bms", "2"): [None, None, 0],
        ("bms", "3"): [None],
        ("bms", None): [7],
    }
    rows = [
        (*item, notes) for item, values in reported_counts.items() for notes in values
    ]
    df = spark.createDataFrame(rows, "item_type string, item_id string, num_notes long")
    assert to_sorted_tuples(rankings.note_counts(rankings.count_note_votes(df))) == [
        ("bms", "1", 500),
        ("bms", "2", 0),
        ("bms", "3", None),
        ("course", "1", 9),
    ]


def test_player_name_is_mode_with_ties_broken_by_smallest_code_point(spark):
    names_by_player = {
        1: ["b", "b", "a"],
        2: ["😀", "ｱ"],
        3: ["", "", None, "NA"],
        4: ["", None],
        None: ["x"],
    }
    rows = [
        (player, name) for player, names in names_by_player.items() for name in names
    ]
    df = spark.createDataFrame(rows, "player_id long, player_name string")
    assert to_sorted_tuples(rankings.build_player_table(df)) == [
        (1, "b"),
        (2, "ｱ"),
        (3, "NA"),
        (4, None),
    ]


@pytest.fixture
def graded(spark):
    levels = [
        ("course", "1", "Single", "9"),
        ("course", "2", "Single", "10"),
        ("course", "2", "Single", "10"),
        ("course", "2", "Double", "03"),
        ("course", "3", "Single", "master"),
        ("course", "1", "Songs", "★50"),
    ]
    dan_flags = [
        *[("Single", True)] * 2,
        ("Double", False),
        ("Double", True),
        ("Songs", False),
    ]
    return grades.grade_levels(
        spark.createDataFrame(levels, PUBLISHED_SCHEMAS["level"]),
        spark.createDataFrame(dan_flags, "name string, is_dan boolean"),
    )


@pytest.mark.parametrize("strict", [False, True])
def test_grade_is_numerically_highest_level_passed(spark, graded, strict):
    rows = [
        ("course", "1", 1, 3),
        ("course", "2", 1, 5),
        ("course", "1", 2, 4),
        ("course", "2", 2, 2),
        ("course", "3", 2, 2),
        ("bms", "2", 3, 5),
        ("course", "2", 4, None),
        ("course", "3", None, 5),
    ]
    actual = grades.compute_player_grades(
        spark.createDataFrame(rows, RECORDS_SCHEMA), graded, strict
    )
    assert to_sorted_tuples(actual) == [
        (1, "Double", 3),
        (1, "Single", 10),
        (2, "Single", 9),
    ]


def test_passed_non_integer_level_raises_only_in_strict_mode(spark, graded):
    passed = spark.createDataFrame([("course", "3", 1, 3)], RECORDS_SCHEMA)
    assert grades.compute_player_grades(passed, graded).isEmpty()
    with pytest.raises(SparkRuntimeException, match="'Single' .* course 3 .* 'master'"):
        grades.compute_player_grades(passed, graded, strict=True).collect()


def test_reverting_to_earlier_values_creates_new_history_version(spark):
    clear_by_day = {0: 3, 1: 3, 3: None, 4: 3}
    rows = [
        ("h", 1, "p", clear, 5, None, 0, 9, at(days=day))
        for day, clear in clear_by_day.items()
    ]
    rows.append(("h", 1, "p", 2, 9, 9, 0, 9, at(days=1)))
    api_feed = rankings.conform_api_feed(
        spark.createDataFrame(rows, LANDING_SCHEMAS["api_rankings"])
    )
    history = records.build_record_history(api_feed).select(
        "valid_from", "valid_to", "clear", "n_fetches"
    )
    assert to_sorted_tuples(history) == [
        (at(days=0), at(days=3), 3, 2),
        (at(days=3), at(days=4), None, 1),
        (at(days=4), None, 3, 1),
    ]
