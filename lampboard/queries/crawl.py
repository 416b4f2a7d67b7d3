"""Queries for crawl planning: refetch priority, truncated fetches and unused boards."""

from pyspark.sql import DataFrame, SparkSession

from lampboard.analytics import fetches
from lampboard.plans.catalog import CatalogPlan
from lampboard.quality import coverage


def _get_uncollected_boards(plan: CatalogPlan) -> DataFrame:
    return coverage.find_uncollected_boards(
        plan.items, plan.landing.table("hash_lookup"), plan.feed
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boards of listed items, ranked by refetch priority."""
    plan = CatalogPlan.ad_hoc(spark, data_dir)
    return fetches.build_refetch_plan(plan.items, plan.feed)


def fetch_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players who joined and left each board between fetches, and flag truncated fetches."""
    return fetches.fetch_churn(CatalogPlan.ad_hoc(spark, data_dir).feed)


def uncollected_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched boards that the warehouse doesn't use, with the reason for each."""
    return _get_uncollected_boards(CatalogPlan.ad_hoc(spark, data_dir))


def stranded_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per listed item, the players who appear only on its uncollected boards."""
    plan = CatalogPlan.ad_hoc(spark, data_dir)
    return coverage.find_orphaned_players(
        plan.items, _get_uncollected_boards(plan), plan.feed
    )
