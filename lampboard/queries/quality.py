"""Data quality checks for the landed inputs and the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lampboard.operators.joins import union_all
from lampboard.plans.catalog import CatalogPlan
from lampboard.plans.collection import LeaderboardStore, get_current_rankings
from lampboard.plans.star import Star, get_graded_rankings, count_note_votes_from_feeds
from lampboard.quality import feeds, tables, titles, warehouse
from lampboard.queries.collection import conform_detail_feed, conform_ranking
from lampboard.schemas import FEED_TABLES
from lampboard.sources.directory import scan_directory
from lampboard.sources.landing import LandingZone
from lampboard.storage.scratch import materialize, new_scratch_folder

# Sentinel values that the feeds and their spreadsheet exports use for an unknown name or count.
FEED_PLACEHOLDERS = ("", " ", "NA", "N/A", "nan", "null", -1, 65535)


def load_identity_claims(plan: CatalogPlan) -> DataFrame:
    """Load the hash-to-item mappings from the stored map, the lookup feed and the catalog."""
    lookup = plan.landing.table("hash_lookup")
    return tables.get_identity_claims(plan.stored_entries, lookup, plan.catalog)


def source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each manifest and directory source can be loaded, with any failure reason.

    Run this before a build: a strict build fails if any source it uses is not ``ok``.
    """
    plan = CatalogPlan.ad_hoc(spark, data_dir)
    directory = scan_directory(plan.landing.table("directory_pages"))
    remote_rows = plan.landing.raw_rows("remote_rows")
    local_lines = plan.landing.raw_rows("local_lines")
    return tables.check_sources(plan.manifest, directory, remote_rows, local_lines)


def grade_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grade table listings, flagging those that fail a strict run or award no grade.

    An error in a grade table affects many players' grades, so each listing includes its passes.
    """
    plan = CatalogPlan.ad_hoc(spark, data_dir)
    return tables.check_grade_tables(plan.graded, get_graded_rankings(plan))


def placeholder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the leaderboard tables.

    Counts cover both the default and the feed-specific placeholders, so consumers can tell which
    values to treat as unknown.
    """
    landing = LandingZone(spark, data_dir)
    return union_all(
        feeds.count_missing(landing.table(name), FEED_PLACEHOLDERS).select(
            lit(name).alias("table_name"), "*"
        )
        for name in (*FEED_TABLES, "cached_rankings")
    )


def catalog_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing values per difficulty table and the effect of reconciliation on them.

    Use it to find tables with missing or incorrect ids and hashes.
    """
    plan = CatalogPlan.ad_hoc(spark, data_dir)
    return tables.check_catalog_completeness(plan.catalog, plan.updated_map)


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conflicting mappings for hashes assigned to more than one item.

    Stored entries are never looked up again, so this check is how stale entries are detected.
    """
    plan = CatalogPlan.ad_hoc(spark, data_dir)
    return tables.find_identity_conflicts(load_identity_claims(plan), plan.updated_map)


def title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an item by fuzzy title match for each listing not identified by id or hash.

    Titles are normalized for case, whitespace and Unicode compatibility forms, and may differ by
    one edit. Suggestions are for manual review; no job applies them.
    """
    return titles.match_titles(CatalogPlan.ad_hoc(spark, data_dir).reconciled)


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the API feed and return the quarantined rows with their rejection reasons.

    Valid rows are written alongside the quarantine. A feed whose columns don't match the declared
    schema is rejected.
    """
    api_feed = LandingZone(spark, data_dir).verified_table("api_rankings")
    _, quarantine = feeds.validate_feed(
        api_feed, new_scratch_folder(spark, "validated-feed")
    )
    return quarantine


def feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the API and detail feeds on the items present in both.

    An item switches feeds once its hash is known. This shows how the switch affects its records.
    """
    api_feed = conform_ranking(spark, data_dir)
    detail_feed = conform_detail_feed(spark, data_dir)
    return feeds.compare_feeds(
        LandingZone(spark, data_dir).table("hash_lookup"), api_feed, detail_feed
    )


def player_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of players who appear under more than one name.

    The player table keeps one name per player. This shows the others and when they were used.
    """
    return feeds.find_player_aliases(CatalogPlan.ad_hoc(spark, data_dir).feed)


def note_count_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items with conflicting note counts and their two most frequent values.

    Similar frequencies suggest that two versions of a chart share one identity.
    """
    votes = count_note_votes_from_feeds(CatalogPlan.ad_hoc(spark, data_dir))
    return warehouse.find_note_count_conflicts(materialize(votes, "note-votes"))


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the published tables for missing keys, duplicate keys and invalid hit counts.

    The tables are published unfiltered, so consumers need to know which items are affected.
    """
    star = Star.ad_hoc(spark, data_dir).stored("pg", "gr", "num_notes")
    return warehouse.check_warehouse_integrity(
        star.rankings, star.level, materialize(star.item, "items")
    )


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between the tables of a resumed run and a fresh run."""
    plan = CatalogPlan.ad_hoc(spark, data_dir)
    fresh_rankings = materialize(
        get_current_rankings(plan.items, plan.feed), "rankings"
    )
    store = LeaderboardStore(plan.work)
    store.take_over(plan.landing)
    resumed_rankings = store.complete(plan)
    return warehouse.diff_releases(
        Star(plan, resumed_rankings).tables(), Star(plan, fresh_rankings).tables()
    )
