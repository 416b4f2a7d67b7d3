"""Combine difficulty tables into one catalog and derive the item and level tables from it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, when, zeroifnull

from lampboard.functions.missing import NAN_TEXT, is_empty
from lampboard.operators.joins import join_summary, union_all
from lampboard.operators.ordering import first_per_key
from lampboard.schemas import (
    CATALOG_COLUMNS,
    CATALOG_ORDER,
    IDENTITY_COLUMNS,
    ITEM_KEY,
    PUBLISHED_SCHEMAS,
)
from lampboard.sources.local_tables import parse_local_lines
from lampboard.sources.parsing import filter_readable
from lampboard.sources.remote_tables import parse_remote_rows

API_ROUTE, DETAIL_ROUTE = "api", "detail"
SOURCE_OK = "ok"


def deduplicate_manifest(manifest: DataFrame) -> DataFrame:
    """Return one row per table name, with its first entry's position and last entry's source."""
    return (
        manifest.filter((col("name") != "") & col("resolved_path").isNotNull())
        .groupBy(col("name").alias("table_name"))
        .agg(
            F.min("src_ord").alias("src_ord"),
            max_by("resolved_path", "src_ord").alias("source"),
            max_by("is_url", "src_ord").alias("is_url"),
        )
    )


def load_tables(
    tables: DataFrame,
    remote_rows: DataFrame,
    local_lines: DataFrame,
    payload_keys: Mapping[str, str] | None = None,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse the rows of ``tables`` and tag each with its table, keeping unreadable rows.

    ``tables`` is the output of ``deduplicate_manifest``. The join runs first, so rows from unlisted
    sources are never parsed.
    """
    is_url, source = col("is_url"), col("source")
    remote = remote_rows.join(tables, (col("url") == source) & is_url)
    local = local_lines.join(tables, (col("path") == source) & ~is_url)
    lineage_cols = [*CATALOG_ORDER, "table_name"]
    return parse_remote_rows(
        remote.select(*lineage_cols, "payload"), payload_keys
    ).unionByName(
        parse_local_lines(local.select(*lineage_cols, "header", "line"), headers)
    )


def union_catalogs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames into a catalog, for tables that are not loaded from a URL or file.

    Each must have a ``row_ord`` column. Catalog columns are cast to string, and missing ones are
    filled with null.
    """
    if not tables:
        tables = {"": SparkSession.active().range(0).toDF("row_ord")}
    return union_all(
        table.select(
            lit(src_ord).cast("long").alias("src_ord"),
            col("row_ord").cast("long"),
            lit(table_name).alias("table_name"),
            *(
                (col(name) if name in table.columns else lit(None))
                .cast("string")
                .alias(name)
                for name in CATALOG_COLUMNS
            ),
        )
        for src_ord, (table_name, table) in enumerate(tables.items())
    )


def with_source_status(
    sources: DataFrame, parsed: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add ``status``, ``n_rows`` and ``n_unreadable`` to ``sources``, from their ``parsed`` rows.

    The status is ``missing`` if the source has no rows, ``unreadable`` if any row is unreadable,
    ``incomplete`` if all levels or all titles are null, and ``ok`` otherwise.
    """
    source_stats = parsed.groupBy(*on).agg(
        count("*").alias("n_rows"),
        count_if(~col("readable")).alias("n_unreadable"),
        ((count("level") > 0) & (count("title") > 0)).alias("described"),
    )
    status = (
        when(col("n_rows").isNull(), "missing")
        .when(col("n_unreadable") > 0, "unreadable")
        .when(~col("described"), "incomplete")
        .otherwise(SOURCE_OK)
    )
    return sources.join(source_stats, list(on), "left").select(
        *sources.columns,
        status.alias("status"),
        zeroifnull("n_rows").alias("n_rows"),
        zeroifnull("n_unreadable").alias("n_unreadable"),
    )


def filter_valid_source_rows(source_status: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the rows of directory entries with status ``ok``, dropping other sources entirely."""
    valid_sources = source_status.filter(col("status") == SOURCE_OK).select(
        "page_no", "pos", "url"
    )
    valid_rows = join_summary(filter_readable(parsed), valid_sources, "url")
    return valid_rows.select("page_no", "pos", "url", "row_ord", *CATALOG_COLUMNS)


def missing_hash_last_order() -> list[Column | str]:
    """Return sort keys for catalog order, with rows that have no hash sorted last."""
    return [is_empty(col("item_hash"), [""]), *CATALOG_ORDER]


def feed_for_item(item_hash: Column) -> Column:
    """Choose an item's feed: the fast API requires a hash, while detail pages need only an id."""
    return when(is_empty(item_hash, ["", NAN_TEXT]), DETAIL_ROUTE).otherwise(API_ROUTE)


def get_first_listings(catalog: DataFrame) -> DataFrame:
    """Return each item's first row in catalog order."""
    return first_per_key(catalog, ITEM_KEY, CATALOG_ORDER)


def build_item_list(catalog: DataFrame) -> DataFrame:
    """Return each item's first listing, preferring those with a hash, and add its ``route``."""
    return first_per_key(catalog, ITEM_KEY, missing_hash_last_order()).select(
        *IDENTITY_COLUMNS,
        "title",
        feed_for_item(col("item_hash")).alias("route"),
        *CATALOG_ORDER,
    )


def build_level_table(catalog: DataFrame) -> DataFrame:
    """Project the catalog onto the ``level`` schema, without filtering or deduplicating."""
    return catalog.select(*PUBLISHED_SCHEMAS["level"].names)
