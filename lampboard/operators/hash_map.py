"""Maintain the map from content hash to item and reconcile catalogs against it.

A map is a DataFrame ``(item_hash, item_type, item_id, ord)``. Order matters because an item with
several hashes uses the last as its current hash. As in a Python dict, upserting an existing hash
replaces its item and preserves its position.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from lampboard.functions.missing import all_non_empty
from lampboard.operators.joins import join_summary, anti_join, union_all
from lampboard.operators.ordering import rank_within_key, with_position
from lampboard.schemas import IDENTITY_COLUMNS, ITEM_KEY
from lampboard.sources.parsing import filter_readable

# Entries added by the same update share an ``ord``, which avoids global row numbering.
MAP_ORDER = ["ord", "item_hash"]


def deduplicate_entries(
    df: DataFrame, order: Sequence[str] = ("ord",), within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by hash, keeping the last row's item and first row's position by ``order``."""
    sort_key = struct(*order)
    return (
        df.groupBy(*within, "item_hash")
        .agg(
            max_by(struct(*ITEM_KEY), sort_key).alias("item"),
            F.min(sort_key).alias("place"),
        )
        .select(*within, "item_hash", "item.*", "place.*")
    )


def get_document_entries(parsed: DataFrame) -> DataFrame:
    """Return one entry per document and hash from the output of ``parse_map_documents``."""
    return deduplicate_entries(
        filter_readable(parsed), order=["pos"], within=["doc_ord"]
    )


def filter_complete_identities(catalog: DataFrame) -> DataFrame:
    """Return the rows with a non-empty type, id and hash."""
    return catalog.filter(all_non_empty(IDENTITY_COLUMNS))


def build_map_from_catalog(catalog: DataFrame, order: Sequence[str]) -> DataFrame:
    """Build a map from the catalog rows with complete identities, applied in ``order``."""
    return deduplicate_entries(filter_complete_identities(catalog), order)


def renumber_entries(entries: DataFrame, order: Sequence[str]) -> DataFrame:
    """Set ``ord`` to each entry's contiguous, zero-based position by ``order``."""
    return (
        with_position(entries, order).drop("ord").withColumnRenamed("position", "ord")
    )


def _select_filled_hashes(catalog: DataFrame) -> DataFrame:
    return catalog.filter(all_non_empty(["item_hash"])).select("item_hash")


def count_listings_per_hash(catalog: DataFrame) -> DataFrame:
    """Count the catalog listings for each non-empty hash."""
    return (
        _select_filled_hashes(catalog)
        .groupBy("item_hash")
        .agg(count("*").alias("n_listings"))
    )


def find_unknown_hashes(hashes: DataFrame, stored_map: DataFrame) -> DataFrame:
    """Return the rows of ``hashes`` that are not in the stored map."""
    return anti_join(hashes, stored_map, "item_hash")


def resolve_hashes(
    stored_map: DataFrame, catalog: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Return one row per hash in the map or catalog, with its item, ``ord`` and ``n_listings``.

    Hashes missing from the map are flagged ``is_new``. Only these are looked up, so stored entries
    never change. Hashes unknown to the site have a null item and ``resolved`` set to false.
    """
    item = struct(*ITEM_KEY)
    is_new = col("ord").isNull()
    hashes = (
        union_all(
            [
                stored_map.select(*IDENTITY_COLUMNS, "ord"),
                _select_filled_hashes(catalog),
            ]
        )
        .groupBy("item_hash")
        .agg(
            max_by(item, "ord").alias("entry"),
            F.min("ord").alias("ord"),
            count_if(is_new).alias("n_listings"),
        )
    )
    responses = lookup.select(col("item_hash").alias("asked"), item.alias("answer"))
    next_ord = stored_map.agg(zeroifnull(F.max("ord") + 1)).scalar()
    resolved_item = coalesce("entry", "answer")
    return hashes.join(
        responses, is_new & (col("item_hash") == col("asked")), "left"
    ).select(
        "item_hash",
        *(resolved_item[name].alias(name) for name in ITEM_KEY),
        coalesce("ord", next_ord).alias("ord"),
        is_new.alias("is_new"),
        "n_listings",
        resolved_item.isNotNull().alias("resolved"),
    )


def get_updated_entries(hashes: DataFrame) -> DataFrame:
    """Return the updated map from ``resolve_hashes``, with new entries after the stored ones."""
    return hashes.filter("resolved").select("item_hash", *ITEM_KEY, "ord", "is_new")


def get_lookup_results(hashes: DataFrame) -> DataFrame:
    """Return the hashes that ``resolve_hashes`` looked up, with the site's result, if any."""
    return hashes.filter("is_new").select(
        "item_hash", "n_listings", "resolved", *ITEM_KEY
    )


def merge_maps(stored_map: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert document entries into a map and renumber it. Later documents take precedence.

    ``action`` records whether each hash was ``inserted``, ``updated`` or ``unchanged``.
    """
    item = struct(*ITEM_KEY).alias("item")
    existing = stored_map.select(
        "item_hash", item, lit(False).alias("received"), col("ord").alias("pos")
    )
    updates = incoming.select(
        "item_hash", item, lit(True).alias("received"), "doc_ord", "pos"
    )
    sort_key = struct("received", "doc_ord", "pos")
    merged = (
        existing.unionByName(updates, allowMissingColumns=True)
        .groupBy("item_hash")
        .agg(
            max_by("item", sort_key).alias("item"),
            max_by("item", when(~col("received"), col("pos"))).alias("before"),
            F.min(sort_key).alias("place"),
        )
    )
    action = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == col("item"), "unchanged")
        .otherwise("updated")
    )
    entries = merged.select("item_hash", "item.*", action.alias("action"), "place.*")
    order = ["received", "doc_ord", "pos", "item_hash"]
    return renumber_entries(entries, order).select(
        "item_hash", *ITEM_KEY, "action", "ord"
    )


def invert_map(entries: DataFrame) -> DataFrame:
    """Return each item's current hash, taken from its last entry in map order."""
    return entries.groupBy(*ITEM_KEY).agg(
        F.max(struct(*MAP_ORDER))["item_hash"].alias("item_hash")
    )


def build_hash_history(entries: DataFrame) -> DataFrame:
    """Return each item's current hash and the ``older_hashes`` it supersedes, in map order.

    All hashes of an item are collected into one array. Use ``find_superseded_hashes`` if an item
    may have millions.
    """
    hashes = col("hashes")
    return (
        entries.groupBy(*ITEM_KEY)
        .agg(sort_array(collect_list(struct(*MAP_ORDER)))["item_hash"].alias("hashes"))
        .select(
            *ITEM_KEY,
            element_at(hashes, -1).alias("item_hash"),
            F.slice(hashes, 1, size(hashes) - 1).alias("older_hashes"),
        )
    )


def find_superseded_hashes(entries: DataFrame) -> DataFrame:
    """Return one row per ``older_hash`` of an item, with the ``item_hash`` that supersedes it.

    ``revision`` numbers an item's hashes from 1 in map order. A hot key, such as a placeholder item
    that much of the map points to, is split across as many tasks as needed.
    """
    current = invert_map(entries).withColumnRenamed("item_hash", "current_hash")
    superseded = join_summary(entries, current, ITEM_KEY).filter(
        "item_hash <> current_hash"
    )
    return rank_within_key(superseded, ITEM_KEY, MAP_ORDER, "revision").select(
        *ITEM_KEY,
        col("current_hash").alias("item_hash"),
        col("item_hash").alias("older_hash"),
        "revision",
    )


def fill_ids(catalog: DataFrame, entries: DataFrame) -> DataFrame:
    """Set the item key of each row whose hash is in the map, overwriting any existing key."""
    mapped = entries.select("item_hash", struct(*ITEM_KEY).alias("mapped"))
    item = coalesce("mapped", struct(*ITEM_KEY))
    joined = join_summary(catalog, mapped, "item_hash", "left")
    return joined.withColumns({name: item[name] for name in ITEM_KEY}).select(
        *catalog.columns
    )


def fill_hashes(catalog: DataFrame, entries: DataFrame) -> DataFrame:
    """Set the current hash on each row whose item is in the map, overwriting any existing hash."""
    current = invert_map(entries).withColumnRenamed("item_hash", "current_hash")
    joined = join_summary(catalog, current, ITEM_KEY, "left")
    filled = joined.withColumn("item_hash", coalesce("current_hash", "item_hash"))
    return filled.select(*catalog.columns)


def reconcile_identities(catalog: DataFrame, entries: DataFrame) -> DataFrame:
    """Fill ids and then hashes, so that a superseded hash is replaced with the current one."""
    return fill_hashes(fill_ids(catalog, entries), entries)
