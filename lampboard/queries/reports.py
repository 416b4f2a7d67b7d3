"""Reports on leaderboards, levels, players and grades."""

from pyspark.sql import DataFrame, SparkSession

from lampboard.analytics import boards, courses, grades, levels, records, rivals
from lampboard.operators.records import get_best_item_lamps, get_item_plays
from lampboard.plans.catalog import CatalogPlan
from lampboard.plans.star import Star, get_graded_rankings, build_grades_from_feeds
from lampboard.queries.collection import best_records, conform_ranking
from lampboard.schemas import RESULT_COLUMNS
from lampboard.sources.landing import LandingZone
from lampboard.storage.scratch import materialize


def leaderboard_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rank, percentile and score gap on each leaderboard.

    The gap is the number of points to the next higher score. Tied scores share all three values.
    """
    return boards.leaderboard_ranks(best_records(spark, data_dir))


def board_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lamp counts, pass rate and score statistics per leaderboard.

    Each player counts once, with their best results, regardless of the number of fetches.
    """
    return boards.board_statistics(best_records(spark, data_dir))


def score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the outlier scores on each leaderboard.

    Outliers may indicate automated or corrupt plays. Small leaderboards are excluded.
    """
    return boards.find_score_outliers(best_records(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four approximate score percentiles per leaderboard.

    Players can use them as targets. Each value is an observed score, not an interpolation.
    """
    return boards.score_quantiles(best_records(spark, data_dir))


def nearest_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's top three rivals with their head-to-head results.

    A rival is someone who repeatedly ranks within three positions on the same leaderboards.
    """
    return rivals.find_top_rivals(rivals.build_matchups(best_records(spark, data_dir)))


def course_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each course's stage charts and count the players who passed both course and chart.

    This shows which stages are also practised as standalone charts.
    """
    lookup = LandingZone(spark, data_dir).table("hash_lookup")
    return courses.course_stages(lookup, conform_ranking(spark, data_dir))


def wide_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a denormalized table of records with their item and player attributes.

    Analysts can query it without joins, which would fan out on items with multiple listings.
    """
    star = Star.ad_hoc(spark, data_dir).stored(
        "player_name", *RESULT_COLUMNS, "num_notes"
    )
    denormalized = records.denormalize_records(
        star.record, star.item, star.player, star.level
    )
    return star.plan.work.table("wide_records").replace(denormalized)


def top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players for each published item.

    A score counts only if its hits are consistent with the item's most frequent note count. Ties
    are broken by the lower player id.
    """
    star = Star.ad_hoc(spark, data_dir).stored("player_name", "pg", "gr", "num_notes")
    return records.top_scores(
        star.rankings, materialize(star.item, "items"), star.player
    )


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each player's activity, passes, grades and rarest pass.

    The rarest pass is the item with the lowest pass rate among those the player has passed.
    """
    star = Star.ad_hoc(spark, data_dir).stored("player_name", "clear")
    return records.player_profiles(get_item_plays(star.rankings), star.player, star.dan)


def level_clear_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute play counts and pass rates per level, per difficulty table and overall.

    This shows whether difficulty increases with level. An item counts once in each total.
    """
    star = Star.ad_hoc(spark, data_dir).stored("clear")
    return levels.level_clear_rates(star.rankings, star.level)


def player_level_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's lamps and unplayed items per level.

    Players use this to track their progress through a difficulty table.
    """
    star = Star.ad_hoc(spark, data_dir)
    return levels.player_level_progress(get_best_item_lamps(star.record), star.level)


def table_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item overlap and level agreement for each pair of difficulty tables.

    This shows which tables are near-duplicates and which have levels that map to each other.
    """
    return levels.table_overlap(CatalogPlan.ad_hoc(spark, data_dir).levels)


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players who hold, reach and skip to each grade.

    This shows players how rare their grade is, and table authors where grades are unevenly spaced.
    """
    plan = CatalogPlan.ad_hoc(spark, data_dir)
    return grades.grade_distribution(get_graded_rankings(plan), plan.graded)


def clear_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's pass rate by player grade.

    Players can use it to find items they are likely to pass at their grade.
    """
    star = Star.ad_hoc(spark, data_dir).stored("clear")
    return grades.clear_rate_by_grade(get_item_plays(star.rankings), star.dan)


def grade_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the grades of one grade table to those of another.

    The mapping is based on players who hold a grade in both tables.
    """
    return grades.grade_crosswalk(
        build_grades_from_feeds(CatalogPlan.ad_hoc(spark, data_dir))
    )
