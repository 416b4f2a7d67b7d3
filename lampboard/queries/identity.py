"""Queries that build the catalog, maintain the hash map and reconcile the two."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lampboard.operators import catalog, hash_map
from lampboard.parallel import run_concurrently
from lampboard.plans import map_jobs
from lampboard.plans.catalog import CatalogPlan
from lampboard.plans.settings import RunSettings
from lampboard.schemas import CATALOG_COLUMNS, CATALOG_ORDER, ITEM_KEY


def _build_initial_map(plan: CatalogPlan) -> DataFrame:
    pages = plan.landing.table("directory_pages")
    rows = plan.landing.raw_rows("remote_rows")
    return map_jobs.bootstrap_map(pages, rows, plan.work, plan.stored_map)


def merge_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all tables in the manifest into one catalog.

    Downstream steps start from these rows, whose order is defined by ``src_ord`` and ``row_ord``.
    Ids and hashes are not yet reconciled.
    """
    return CatalogPlan.ad_hoc(spark, data_dir).catalog


def resolve_new_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site's lookup result for each catalog hash missing from the stored map.

    The hashes are also exported as lookup requests for a collector. Unresolved hashes, often
    typos, are written to a separate table.
    """
    plan = CatalogPlan.ad_hoc(spark, data_dir)
    lookups = plan.lookups
    run_concurrently(spark, [plan.export_new_hashes, plan.report_unresolved])
    return lookups


def update_hash_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the catalog's new hashes to the stored map and return the result.

    Items with a known hash can use the fast feed, and each hash only needs one lookup. The update
    is append-only: existing entries never change.
    """
    return map_jobs.update_map(spark, RunSettings.ad_hoc(spark, data_dir))


def bootstrap_hash_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an initial hash map from the directory's tables.

    Rows with both an id and a hash let a new installation skip most lookups. A duplicate hash takes
    its item from the last row and its position from the first.
    """
    return _build_initial_map(CatalogPlan.ad_hoc(spark, data_dir))


def seed_and_update_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a new installation's map, then append the entries that required a lookup.

    The update reads the JSON written by the bootstrap. ``origin`` records each entry's source.
    """
    settings = RunSettings.ad_hoc(spark, data_dir, seed_map=None)
    _build_initial_map(CatalogPlan(spark, settings))
    entries = hash_map.renumber_entries(
        map_jobs.update_map(spark, settings), hash_map.MAP_ORDER
    )
    origin = when(col("is_new"), "lookup").otherwise("directory")
    return entries.select(
        "item_hash", *ITEM_KEY, origin.alias("origin"), col("ord").alias("position")
    )


def catalog_hash_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hash map from the catalog's id and hash pairs, and also write it as JSON.

    It uses neither a stored map nor site lookups, so it reflects only the source tables.
    """
    plan = CatalogPlan.ad_hoc(spark, data_dir)
    entries = hash_map.build_map_from_catalog(plan.catalog, CATALOG_ORDER)
    plan.stored_map.replace_by_json(entries, CATALOG_ORDER)
    return entries


def merge_hash_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert other collectors' maps into the stored map and return the result.

    Later documents take precedence, but a hash keeps its original position. ``action`` records the
    merge outcome for each hash.
    """
    plan = CatalogPlan.ad_hoc(spark, data_dir)
    documents = plan.landing.table("map_documents")
    merged = map_jobs.merge_documents(documents, plan.work, plan.stored_map)
    return merged.withColumnRenamed("ord", "position")


def invert_hash_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and previous hashes of each item in the stored map.

    A chart gets a new hash whenever it is revised. Only the current hash is collected.
    """
    stored_entries = CatalogPlan.ad_hoc(spark, data_dir).stored_entries
    return hash_map.build_hash_history(hash_map.deduplicate_entries(stored_entries))


def superseded_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored hash that was superseded by a later hash of the same item.

    Join on ``older_hash`` to map links and records with an old hash to the current leaderboard.
    """
    stored_entries = CatalogPlan.ad_hoc(spark, data_dir).stored_entries
    return hash_map.find_superseded_hashes(hash_map.deduplicate_entries(stored_entries))


def reconcile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with ids and hashes filled in from the updated map.

    All listings of an item end up with the same identity. The map takes precedence over the source
    tables, so a downloaded row can also be reclassified as a course.
    """
    return CatalogPlan.ad_hoc(spark, data_dir).reconciled


def fill_ids_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in ids using only the stored map, then keep the first listing of each item.

    This gives a quick item list when the site is unavailable. Rows without an id are deduplicated
    to one row per item type.
    """
    plan = CatalogPlan.ad_hoc(spark, data_dir)
    filled = hash_map.fill_ids(
        plan.catalog, hash_map.deduplicate_entries(plan.stored_entries)
    )
    return catalog.get_first_listings(filled).select(
        *CATALOG_COLUMNS, "table_name", *CATALOG_ORDER
    )


def item_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listed item, with the source feed of its leaderboard.

    An item can appear in many tables but must be collected only once.
    """
    return CatalogPlan.ad_hoc(spark, data_dir).items
