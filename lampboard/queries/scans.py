"""Queries that scan the landed sources and round-trip the exchange formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lampboard.plans import map_jobs
from lampboard.plans.catalog import CatalogPlan
from lampboard.plans.stored_map import StoredMap
from lampboard.schemas import ITEM_KEY, RANKINGS_SCHEMA
from lampboard.sinks.csv_tables import read_csv, write_csv
from lampboard.sources.landing import LandingZone
from lampboard.sources.local_tables import parse_local_lines
from lampboard.sources.parsing import filter_readable, filter_unreadable
from lampboard.sources.remote_tables import parse_remote_rows
from lampboard.storage.scratch import new_scratch_folder
from lampboard.storage.work_folder import WorkFolder


def _quarantine_unreadable(parsed: DataFrame, *position: str) -> DataFrame:
    work_folder = WorkFolder.fresh(parsed.sparkSession)
    staged = work_folder.stage("parsed_rows", lambda: parsed)
    work_folder.table("quarantine").replace(filter_unreadable(staged, *position))
    return filter_readable(staged)


def manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest entries with resolved paths and typed flags.

    This shows where a run would read each table from, before any entry overrides another.
    """
    return CatalogPlan.ad_hoc(spark, data_dir).manifest


def local_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all local tables, returning readable records and quarantining the rest.

    These files are edited by hand, so columns are matched by header name, missing columns are null
    and values are neither trimmed nor cast.
    """
    lines = LandingZone(spark, data_dir).raw_rows("local_lines")
    return _quarantine_unreadable(parse_local_lines(lines), "path", "row_ord")


def remote_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all downloaded tables, returning readable rows and quarantining the rest.

    JSON keys vary by table author, so only id, hash, level and title are extracted. Rows that were
    landed more than once are deduplicated.
    """
    rows = LandingZone(spark, data_dir).raw_rows("remote_rows")
    return _quarantine_unreadable(parse_remote_rows(rows), "url", "row_ord")


def directory_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the directory's URLs in order, flagging those on the configured host as selected.

    The selected URLs seed the initial hash map. Unreadable pages are logged and quarantined.
    """
    pages = LandingZone(spark, data_dir).table("directory_pages")
    return map_jobs.list_directory(pages, WorkFolder.fresh(spark))


def tolerant_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows of the directory's selected tables, skipping corrupt tables.

    These are third-party tables, so one malformed row excludes its table without failing the job.
    """
    landing = LandingZone(spark, data_dir)
    pages = landing.table("directory_pages")
    rows = landing.raw_rows("remote_rows")
    return map_jobs.load_directory_tables(pages, rows, WorkFolder.fresh(spark))


def map_document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid entries of the hash maps supplied by other collectors.

    A duplicate hash within a document keeps its last value and its first position. Malformed
    documents and entries are quarantined.
    """
    documents = LandingZone(spark, data_dir).table("map_documents")
    return map_jobs.read_documents(documents, WorkFolder.fresh(spark))


def hash_map_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored map as JSON and read it back with each entry's position.

    The round trip must preserve order, because an item's last entry determines its current hash.
    """
    exported_map = StoredMap(spark, new_scratch_folder(spark, "map-export"))
    map_jobs.export_map(CatalogPlan.ad_hoc(spark, data_dir).stored_map, exported_map)
    return exported_map.read().select(
        "item_hash", *ITEM_KEY, col("ord").alias("position")
    )


def rankings_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cached leaderboards as CSV and read them back.

    Player names can contain quotes, line breaks and values such as ``NA``. All are preserved; only
    empty strings become null.
    """
    folder = new_scratch_folder(spark, "rankings-csv")
    write_csv(LandingZone(spark, data_dir).table("cached_rankings"), folder)
    return read_csv(spark, folder, RANKINGS_SCHEMA)
