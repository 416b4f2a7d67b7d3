"""Queries for collecting leaderboards, resuming a collection and tracking record history."""

from pyspark.sql import DataFrame, SparkSession

from lampboard.analytics import grades
from lampboard.operators import rankings, records
from lampboard.plans.catalog import CatalogPlan
from lampboard.plans.collection import LeaderboardStore
from lampboard.plans.record_archive import archive_records
from lampboard.plans.star import Star, get_graded_rankings
from lampboard.sources.landing import LandingZone
from lampboard.storage.scratch import materialize
from lampboard.storage.work_folder import WorkFolder


def conform_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fetches of the API feed, conformed to the common column names."""
    return rankings.conform_api_feed(LandingZone(spark, data_dir).table("api_rankings"))


def conform_detail_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fetches of the detail feed with clear codes and note counts.

    This makes its rows interchangeable with API rows. An unknown label is treated as a failed play.
    """
    return rankings.conform_detail_feed(
        LandingZone(spark, data_dir).table("detail_rankings")
    )


def collect_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current leaderboard of every listed item to a new work folder and return the rows.

    Each item uses the latest fetch of a single board, with no fallback to another hash or feed, to
    avoid double-counting records.
    """
    plan = CatalogPlan.ad_hoc(spark, data_dir)
    return LeaderboardStore(plan.work).complete(plan).drop("origin")


def pending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items the interrupted run left unfinished, with their partial row counts.

    This shows the work remaining for a restart. An item is finished only if it has a completion
    marker.
    """
    plan = CatalogPlan.ad_hoc(spark, data_dir)
    items = plan.items.select("item_type", "item_id", "item_hash", "route")
    pending = rankings.filter_unfinished(items, plan.landing.table("completed_items"))
    return rankings.with_partial_row_counts(
        pending, plan.landing.table("cached_rankings")
    )


def resume_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reuse the interrupted run's finished leaderboards and collect the rest from the feeds.

    Rows without a completion marker may be a partial write, so they are dropped. ``origin`` records
    the source of each row.
    """
    plan = CatalogPlan.ad_hoc(spark, data_dir)
    store = LeaderboardStore(plan.work)
    store.take_over(plan.landing)
    return store.complete(plan)


def grade_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grades that differ between a fresh collection and the resumed run.

    This shows the impact on players of resuming an interrupted run instead of starting over.
    """
    plan = CatalogPlan.ad_hoc(spark, data_dir)
    completion_markers = plan.landing.table("completed_items")
    fresh = materialize(get_graded_rankings(plan), "rankings")
    cached = rankings.filter_finished(
        plan.landing.table("cached_rankings"), completion_markers
    )
    resumed = rankings.filter_unfinished(fresh, completion_markers).unionByName(cached)
    return grades.grade_changes(Star(plan, resumed).dan, Star(plan, fresh).dan)


def record_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current records into the interrupted run's finished records.

    Players who drop off a leaderboard are retained. The result has one row per item and player,
    with the merge outcome in ``action``.
    """
    star = Star.ad_hoc(spark, data_dir)
    landing = star.plan.landing
    archive = star.plan.work.table("records")
    existing_records = rankings.filter_finished(
        landing.table("cached_rankings"), landing.table("completed_items")
    )
    archive.replace(records.deduplicate_records(existing_records))
    return archive_records(archive, star.record)


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of every API record to a history table and return it.

    This supports point-in-time lookups of a player's result. A version stays open even if the
    record is missing from a later fetch.
    """
    history = records.build_record_history(conform_ranking(spark, data_dir))
    return WorkFolder.fresh(spark).table("record_history").replace(history)


def best_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's best lamp, score and miss count per board of the API feed.

    This cleaned, aggregated view of all fetches is the input to the board reports and the models.
    """
    return records.best_records(conform_ranking(spark, data_dir))
