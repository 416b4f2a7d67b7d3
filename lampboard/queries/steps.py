"""Intermediate steps of the aggregation pipeline, exposed as queries for debugging."""

from pyspark.sql import DataFrame, SparkSession

from lampboard.functions import missing
from lampboard.operators import grades, hash_map, rankings
from lampboard.operators.catalog import missing_hash_last_order
from lampboard.operators.ordering import with_position
from lampboard.plans.catalog import CatalogPlan
from lampboard.plans.star import Star, get_graded_rankings, count_note_votes_from_feeds
from lampboard.plans.warehouse import item_order
from lampboard.schemas import CATALOG_COLUMNS, CATALOG_ORDER, ITEM_KEY
from lampboard.sinks.hash_lists import read_hash_lists


def is_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the null and placeholder values in each catalog row."""
    return missing.flag_empty_cells(
        CatalogPlan.ad_hoc(spark, data_dir).catalog, CATALOG_COLUMNS
    )


def blank_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with null strings replaced by empty strings."""
    return missing.fill_null_strings(CatalogPlan.ad_hoc(spark, data_dir).catalog)


def complete_identity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog rows that have a type, an id and a hash."""
    return hash_map.filter_complete_identities(
        CatalogPlan.ad_hoc(spark, data_dir).catalog
    )


def distinct_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog listings per distinct hash."""
    return hash_map.count_listings_per_hash(CatalogPlan.ad_hoc(spark, data_dir).catalog)


def new_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog hashes missing from the stored map."""
    plan = CatalogPlan.ad_hoc(spark, data_dir)
    return hash_map.find_unknown_hashes(
        hash_map.count_listings_per_hash(plan.catalog), plan.stored_entries
    )


def hash_list_json_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the new hashes as JSON arrays and read them back."""
    return read_hash_lists(
        spark, CatalogPlan.ad_hoc(spark, data_dir).export_new_hashes()
    )


def fill_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in the catalog's ids using only the stored map."""
    plan = CatalogPlan.ad_hoc(spark, data_dir)
    return hash_map.fill_ids(
        plan.catalog, hash_map.deduplicate_entries(plan.stored_entries)
    )


def fill_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in the catalog's hashes using only the stored map."""
    plan = CatalogPlan.ad_hoc(spark, data_dir)
    return hash_map.fill_hashes(
        plan.catalog, hash_map.deduplicate_entries(plan.stored_entries)
    )


def hash_first_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the reconciled listings by deduplication priority, with missing hashes last."""
    return with_position(
        CatalogPlan.ad_hoc(spark, data_dir).reconciled, missing_hash_last_order()
    )


def item_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all listed items, including unplayed ones, by type and then by numeric id."""
    return with_position(CatalogPlan.ad_hoc(spark, data_dir).items, item_order())


def route_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each listed item to its source feed and leaderboard."""
    return rankings.map_items_to_boards(CatalogPlan.ad_hoc(spark, data_dir).items)


def union_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both feeds in a common schema."""
    return CatalogPlan.ad_hoc(spark, data_dir).feed


def item_num_notes_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently reported note count for each item."""
    return rankings.note_counts(
        count_note_votes_from_feeds(CatalogPlan.ad_hoc(spark, data_dir))
    )


def cleared_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the current records to passes."""
    return grades.filter_passes(Star.ad_hoc(spark, data_dir).record)


def grade_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grade table listings with their levels parsed as numbers."""
    grade_listings = CatalogPlan.ad_hoc(spark, data_dir).graded
    return grade_listings.select(*CATALOG_ORDER, "dan_name", *ITEM_KEY, "level", "dan")


def record_grade_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pass on a graded item to the grade level it awards."""
    plan = CatalogPlan.ad_hoc(spark, data_dir)
    graded_passes = grades.join_passes_to_grades(get_graded_rankings(plan), plan.graded)
    return graded_passes.select(*ITEM_KEY, "player_id", "dan_name", "level", "dan")
