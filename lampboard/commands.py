"""CLI command handlers. Each handler's docstring is used as its help text."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from lampboard.errors import InputError
from lampboard.operators.hash_map import count_listings_per_hash, find_unknown_hashes
from lampboard.plans import map_jobs, record_archive, warehouse
from lampboard.plans.catalog import CatalogPlan
from lampboard.plans.collection import LeaderboardStore
from lampboard.plans.package import ReleasePackage, package_release
from lampboard.plans.refresh import refresh_warehouse
from lampboard.plans.settings import RunSettings
from lampboard.plans.stored_map import StoredMap
from lampboard.plans.warehouse import Release
from lampboard.quality import feeds
from lampboard.quality.warehouse import diff_releases
from lampboard.queries.registry import discover_queries
from lampboard.sinks.hash_lists import write_hash_file
from lampboard.sources.directory import read_directory
from lampboard.sources.landing import LandingZone
from lampboard.sources.manifest import read_manifest
from lampboard.storage.versions import VersionedTable, VersionedFolder
from lampboard.storage.work_folder import WorkFolder
from lampboard.streaming.registry import STREAM_JOBS


def build(spark: SparkSession, args: Namespace) -> None:
    """Publish the five tables and update the hash map, resuming from an existing work folder."""
    output_headers = {}
    for table, column, header in args.output_header:
        output_headers.setdefault(table, {})[column] = header
    settings = RunSettings(
        landing=args.landing,
        manifest=args.manifest,
        hash_map=args.hash_map,
        work=args.work,
        seed_map=args.seed_map,
        strict=not args.lenient,
        base=args.base,
        payload_keys=dict(args.payload_key),
        headers=dict(args.header),
        batches=args.batches,
        output_headers=output_headers,
    )
    if args.take_over_cache:
        LeaderboardStore(WorkFolder(spark, args.work)).take_over(
            LandingZone(spark, args.landing)
        )
    print(warehouse.build_warehouse(spark, settings, args.output).path)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply newly delivered leaderboards to an existing warehouse and republish it."""
    settings = RunSettings.from_file(args.parameters)
    print(refresh_warehouse(spark, settings, args.output, args.delivery).path)


def update_map(spark: SparkSession, args: Namespace) -> None:
    """Look up the listed tables' unknown hashes and add them to the hash map."""
    settings = RunSettings.from_file(args.parameters)
    map_jobs.update_map(spark, settings)
    print(StoredMap.at(spark, settings.hash_map).location())


def new_hashes(spark: SparkSession, args: Namespace) -> None:
    """Write the listed tables' unknown hashes as one JSON array, for a collector to look up."""
    plan = CatalogPlan(spark, RunSettings.from_file(args.parameters))
    with VersionedFolder(spark, args.output).new(".json") as path:
        write_hash_file(
            find_unknown_hashes(
                count_listings_per_hash(plan.catalog), plan.stored_entries
            ),
            path,
        )
    print(path)


def bootstrap_map(spark: SparkSession, args: Namespace) -> None:
    """Build the initial hash map from a directory of difficulty tables."""
    output_map = StoredMap.at(spark, args.output)
    work_folder = WorkFolder(spark, args.work)
    stage_params = {"directory": args.directory}
    map_jobs.bootstrap_map(
        work_folder.stage(
            "pages", lambda: read_directory(spark, args.directory), stage_params
        ),
        LandingZone(spark, args.landing).raw_rows("remote_rows"),
        work_folder,
        output_map,
        args.marker,
        dict(args.payload_key),
    )
    print(output_map.location())


def merge_maps(spark: SparkSession, args: Namespace) -> None:
    """Upsert the landed maps of other collectors into the hash map."""
    stored_map = StoredMap.at(spark, args.hash_map)
    documents = LandingZone(spark, args.landing).table("map_documents")
    map_jobs.merge_documents(documents, WorkFolder(spark, args.work), stored_map)
    print(stored_map.location())


def import_map(spark: SparkSession, args: Namespace) -> None:
    """Upsert another collector's map file into the hash map."""
    stored_map = StoredMap.at(spark, args.hash_map)
    map_jobs.merge_file(args.map_file, WorkFolder(spark, args.work), stored_map)
    print(stored_map.location())


def export_map(spark: SparkSession, args: Namespace) -> None:
    """Export the hash map as JSON for another collector to import."""
    output_map = StoredMap(spark, args.output)
    map_jobs.export_map(
        StoredMap.at(spark, args.hash_map), output_map, args.single_file
    )
    print(output_map.location())


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the latest release's items, players and grades in sorted order."""
    release = Release.latest(spark, args.releases)
    tables = (release.table(name) for name in ("item", "player", "dan"))
    manifest = read_manifest(spark, args.manifest)
    options = {"numeric_ids": not args.text_ids, "headers": release.headers}
    print(warehouse.export_in_order(*tables, manifest, args.output, **options).path)


def package(spark: SparkSession, args: Namespace) -> None:
    """Package the latest release and the hash map as six files with an inventory."""
    release = Release.latest(spark, args.releases)
    stored_map = StoredMap.at(spark, args.hash_map)
    print(package_release(release, stored_map, args.output).path)


def verify_package(spark: SparkSession, args: Namespace) -> None:
    """Verify a package's files against its inventory."""
    ReleasePackage(spark, args.package).verify()


def diff(spark: SparkSession, args: Namespace) -> None:
    """Compare the latest release with the previous one, row by row."""
    paths = VersionedFolder(spark, args.releases).complete()
    if len(paths) < 2:
        raise InputError(f"{args.releases} holds fewer than two releases")
    old_tables, new_tables = (Release(spark, path).tables() for path in paths[-2:])
    _show_or_write(diff_releases(old_tables, new_tables), args.output)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest release's records into an archive table, without deleting any."""
    table = VersionedTable(spark, args.output)
    record_archive.archive_records(
        table, Release.latest(spark, args.releases).table("record")
    )
    print(table.current())


def validate_feed(spark: SparkSession, args: Namespace) -> None:
    """Split the API feed into accepted rows and quarantined invalid rows."""
    feeds.validate_feed(
        LandingZone(spark, args.landing).verified_table("api_rankings"), args.output
    )
    print(VersionedFolder(spark, args.output).current())


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job once over the available data, or repeatedly at an interval."""
    settings = RunSettings.from_file(args.parameters)
    job = STREAM_JOBS[args.name](spark, settings, args.files_per_batch)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        _show_or_write(job.catch_up(), args.output)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a landing folder."""
    _show_or_write(discover_queries()[args.name](spark, args.landing), args.output)


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        df.show()
        return
    table = VersionedTable(df.sparkSession, output_path)
    table.replace(df)
    print(table.current())
