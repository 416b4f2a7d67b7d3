"""Data quality checks for the difficulty tables: load status, completeness and conflicts."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from lampboard.functions.levels import has_valid_item_id
from lampboard.functions.missing import EMPTY_TEXTS, NAN_TEXT, all_non_empty, is_empty
from lampboard.operators.catalog import with_source_status
from lampboard.operators.grades import filter_passes
from lampboard.operators.hash_map import reconcile_identities
from lampboard.operators.joins import join_summary, union_all
from lampboard.schemas import CATALOG_COLUMNS, CATALOG_ORDER, IDENTITY_COLUMNS, ITEM_KEY
from lampboard.sources.local_tables import parse_local_lines
from lampboard.sources.remote_tables import parse_remote_rows

_REMOTE, _LOCAL = "remote", "local"


def check_sources(
    manifest: DataFrame,
    directory: DataFrame,
    remote_rows: DataFrame,
    local_lines: DataFrame,
) -> DataFrame:
    """Return the status of every source in the manifest or the directory, including unused ones."""
    manifest_sources = manifest.filter(col("resolved_path").isNotNull()).select(
        when(col("is_url"), _REMOTE).otherwise(_LOCAL).alias("kind"),
        col("resolved_path").alias("source"),
        lit(True).alias("listed"),
    )
    directory_sources = directory.select(
        lit(_REMOTE).alias("kind"),
        col("url").alias("source"),
        lit(False).alias("listed"),
    )
    sources = (
        manifest_sources.unionByName(directory_sources)
        .groupBy("kind", "source")
        .agg(
            bool_or("listed").alias("in_manifest"),
            bool_or(~col("listed")).alias("in_directory"),
        )
    )
    remote = remote_rows.withColumnRenamed("url", "source").withColumn(
        "kind", lit(_REMOTE)
    )
    local = local_lines.withColumnRenamed("path", "source").withColumn(
        "kind", lit(_LOCAL)
    )
    parsed = parse_remote_rows(remote).unionByName(parse_local_lines(local))
    return with_source_status(sources, parsed, ["kind", "source"]).select(
        "kind",
        "source",
        "status",
        "n_rows",
        "n_unreadable",
        "in_manifest",
        "in_directory",
    )


def check_grade_tables(grade_listings: DataFrame, records: DataFrame) -> DataFrame:
    """Return each grade table listing with its pass count and validation status.

    Listings with the status ``blocking`` cause a strict run to fail.
    """
    pass_counts = (
        filter_passes(records)
        .groupBy(*ITEM_KEY)
        .agg(count_distinct("player_id").alias("n_passed"))
    )
    listing_key = ["dan_name", *ITEM_KEY]
    conflicts = grade_listings.groupBy(*listing_key).agg(
        (F.min("dan") < F.max("dan")).alias("conflicting")
    )
    is_non_integer = col("dan").isNull()
    has_passes = col("n_passed").isNotNull()
    status = (
        when(is_non_integer & has_passes, "blocking")
        .when(is_non_integer, "not_integer")
        .when(~has_valid_item_id(col("item_type"), col("item_id")), "unidentified")
        .when(col("conflicting"), "conflicting")
        .when(~has_passes, "never_passed")
        .otherwise("ok")
    )
    listings = join_summary(grade_listings, pass_counts, ITEM_KEY, "left")
    return join_summary(listings, conflicts, listing_key, "left").select(
        *CATALOG_ORDER,
        *listing_key,
        "level",
        zeroifnull("n_passed").alias("n_passed"),
        status.alias("status"),
    )


def check_catalog_completeness(catalog: DataFrame, map_entries: DataFrame) -> DataFrame:
    """Count, per table, the empty values and the rows backfilled or corrected by ``map_entries``."""
    original_cols = {name: f"stated_{name}" for name in CATALOG_COLUMNS}
    reconciled = reconcile_identities(
        catalog.withColumns({old: col(new) for new, old in original_cols.items()}),
        map_entries,
    )
    before_and_after = [
        (col(original_cols[name]), col(name)) for name in IDENTITY_COLUMNS
    ]
    is_overwritten = reduce(
        or_, (~is_empty(old) & (old != new) for old, new in before_and_after)
    )
    return reconciled.groupBy("table_name").agg(
        count("*").alias("n_rows"),
        *(
            count_if(is_empty(col(old))).alias(f"empty_{name.removeprefix('item_')}")
            for name, old in original_cols.items()
        ),
        count_if(all_non_empty(original_cols[name] for name in IDENTITY_COLUMNS)).alias(
            "complete_before"
        ),
        count_if(all_non_empty(IDENTITY_COLUMNS)).alias("complete_after"),
        count_if(is_overwritten).alias("n_overwritten"),
    )


def get_identity_claims(
    stored_map: DataFrame, lookup: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each distinct hash-to-item mapping with its map and catalog counts and a lookup flag."""
    sources = {"map": stored_map, "lookup": lookup, "catalog": catalog}
    mappings = union_all(
        df.select(*IDENTITY_COLUMNS, lit(name).alias("witness"))
        for name, df in sources.items()
    )
    source = col("witness")
    return (
        mappings.filter(all_non_empty(IDENTITY_COLUMNS, [*EMPTY_TEXTS, NAN_TEXT]))
        .groupBy("item_hash", *ITEM_KEY)
        .agg(
            count_if(source == "map").alias("n_map"),
            count_if(source == "catalog").alias("n_catalog"),
            bool_or(source == "lookup").alias("in_lookup"),
        )
    )


def find_identity_conflicts(claims: DataFrame, map_entries: DataFrame) -> DataFrame:
    """Return the ``get_identity_claims`` rows that conflict on a hash, flagging the one in the map."""
    conflicting_hashes = claims.groupBy("item_hash").count().filter(col("count") > 1)
    resolved_items = map_entries.select("item_hash", struct(*ITEM_KEY).alias("ruling"))
    return join_summary(
        claims,
        conflicting_hashes.join(resolved_items, "item_hash", "left"),
        "item_hash",
    ).select(
        *claims.columns, col("ruling").eqNullSafe(struct(*ITEM_KEY)).alias("in_force")
    )
