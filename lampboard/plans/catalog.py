"""First phase of a run: build the reconciled catalog and its items from the manifest."""

import hashlib
import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lampboard.errors import SourceError
from lampboard.operators import catalog, grades, hash_map
from lampboard.operators.joins import semi_join, union_all
from lampboard.operators.rankings import union_feeds
from lampboard.plans.settings import RunSettings
from lampboard.plans.stored_map import StoredMap
from lampboard.schemas import CATALOG_ORDER, FEED_TABLES, ITEM_KEY
from lampboard.sinks.hash_lists import write_hash_lists
from lampboard.sources.csv_files import read_records
from lampboard.sources.landing import LandingZone
from lampboard.sources.manifest import read_manifest
from lampboard.sources.parsing import filter_readable, filter_unreadable
from lampboard.storage import files
from lampboard.storage.versions import VersionedFolder
from lampboard.storage.work_folder import WorkFolder

log = logging.getLogger(__name__)

_CATALOG_PARAMETERS = ("landing", "manifest", "base", "payload_keys", "headers")


class CatalogPlan:
    """The DataFrames that a run derives from its difficulty tables.

    Each is built lazily. Those with several consumers are checkpointed as stages in the work
    folder, so they are computed once per run, even across restarts.
    """

    def __init__(self, spark: SparkSession, settings: RunSettings):
        self.spark = spark
        self.settings = settings
        self.landing = LandingZone(spark, settings.landing)
        self.work = WorkFolder(spark, settings.work)
        self.stored_map = StoredMap.at(spark, settings.hash_map, settings.seed_map)

    @classmethod
    def ad_hoc(cls, spark: SparkSession, landing_path: str) -> "CatalogPlan":
        """Create a plan with ``RunSettings.ad_hoc`` settings."""
        return cls(spark, RunSettings.ad_hoc(spark, landing_path))

    @cached_property
    def mapped(self) -> WorkFolder:
        """The work subfolder for stages that depend on the stored map.

        There is one per map version. Otherwise a rerun would overwrite entries that other runs
        have added since, or publish tables that are inconsistent with the map.
        """
        version = hashlib.sha256(str(self.stored_map.location()).encode()).hexdigest()[
            :12
        ]
        return WorkFolder(self.spark, self.work.path(f"map-{version}"))

    @cached_property
    def manifest(self) -> DataFrame:
        """The parsed manifest."""
        return read_manifest(self.spark, self.settings.manifest, self.settings.base)

    @cached_property
    def catalog(self) -> DataFrame:
        """All readable rows of the tables in the manifest.

        In strict mode this raises ``SourceError`` unless every listed table loads in full.
        """
        return filter_readable(self._loaded)

    @cached_property
    def stored_entries(self) -> DataFrame:
        """The map entries stored before this run."""
        return self.stored_map.read()

    @cached_property
    def lookups(self) -> DataFrame:
        """Catalog hashes missing from the stored map, with the site's lookup result, if any."""
        return hash_map.get_lookup_results(self._hashes)

    @cached_property
    def updated_map(self) -> DataFrame:
        """The stored map with the newly resolved hashes appended."""
        return hash_map.get_updated_entries(self._hashes)

    @cached_property
    def reconciled(self) -> DataFrame:
        """The catalog with ids and hashes filled in from the updated map."""
        # Access these outside the stage, so that a resumed run also validates the upstream stages.
        listings, entries = self.catalog, self.updated_map
        return self.mapped.stage(
            "reconciled", lambda: hash_map.reconcile_identities(listings, entries)
        )

    @cached_property
    def items(self) -> DataFrame:
        """One row per listed item, with its route."""
        return catalog.build_item_list(self.reconciled)

    @cached_property
    def levels(self) -> DataFrame:
        """The level table."""
        return catalog.build_level_table(self.reconciled)

    @cached_property
    def graded(self) -> DataFrame:
        """The reconciled listings of the grade tables.

        The result is small, but Spark only has accurate size statistics once it is materialized.
        Without them, joining to it would shuffle all records.
        """
        return self.mapped.stage(
            "grade_levels", lambda: grades.grade_levels(self.reconciled, self.manifest)
        )

    @cached_property
    def graded_items(self) -> DataFrame:
        """The ``items`` that appear in a grade table."""
        return self.mapped.stage(
            "graded_items", lambda: semi_join(self.items, self.graded, *ITEM_KEY)
        )

    @cached_property
    def feed(self) -> DataFrame:
        """The union of both leaderboard feeds."""
        return union_feeds(
            *map(self.landing.table, FEED_TABLES), self.settings.clear_labels
        )

    def feed_part(self, part_index: int, n_parts: int) -> DataFrame:
        """Read one of ``n_parts`` subsets of the ``feed`` files, without scanning the others."""
        api_df, detail_df = (
            self.landing.table_part(name, part_index, n_parts) for name in FEED_TABLES
        )
        return union_feeds(api_df, detail_df, self.settings.clear_labels)

    def store_items(self) -> None:
        """Checkpoint ``items`` as a stage, for jobs that read it several times."""
        self.items = self.mapped.stage("items", lambda: self.items)

    def report_skipped(self) -> None:
        """Log the tables that a non-strict run skipped or loaded only partially.

        Their unreadable rows are written to the ``quarantine`` side table.
        """
        errors = [] if self.settings.strict else self._source_faults(self._loaded)
        for error in errors:
            log.warning("Difficulty table %s", error)
        if errors:
            unreadable_df = filter_unreadable(
                self._loaded, "table_name", *CATALOG_ORDER
            )
            self.work.table("quarantine").replace(unreadable_df)

    def report_unresolved(self) -> None:
        """Write the hashes the site could not resolve to the ``unresolved_hashes`` side table."""
        unresolved_df = self.lookups.filter(~col("resolved")).select(
            "item_hash", "n_listings"
        )
        self.work.table("unresolved_hashes").replace(unresolved_df)

    def export_new_hashes(self) -> str:
        """Write the new hashes as JSON arrays for a collector to look up, and return the folder."""
        with VersionedFolder(self.spark, self.work.path("new_hashes")).new() as folder:
            write_hash_lists(self.lookups, folder)
        return folder

    @cached_property
    def _tables(self) -> DataFrame:
        return catalog.deduplicate_manifest(self.manifest)

    @cached_property
    def _loaded(self) -> DataFrame:
        parameters = {
            name: getattr(self.settings, name) for name in _CATALOG_PARAMETERS
        }
        return self.work.stage("catalog", self._load, parameters, self._check_sources)

    @cached_property
    def _hashes(self) -> DataFrame:
        listings = self.catalog
        lookup_df = self.landing.table("hash_lookup")
        return self.mapped.stage(
            "hashes",
            lambda: hash_map.resolve_hashes(self.stored_entries, listings, lookup_df),
        )

    def _load(self) -> DataFrame:
        return catalog.load_tables(
            self._tables,
            self.landing.raw_rows("remote_rows"),
            self._local_lines(),
            self.settings.payload_keys,
            self.settings.headers,
        )

    def _check_sources(self, loaded_df: DataFrame) -> None:
        if self.settings.strict and (errors := self._source_faults(loaded_df)):
            raise SourceError("; ".join(errors))

    def _source_faults(self, loaded_df: DataFrame) -> list[str]:
        """Return source error messages, at most one per line of the hand-maintained manifest."""
        status_df = catalog.with_source_status(self._tables, loaded_df, ["src_ord"])
        failed_sources = status_df.filter(col("status") != catalog.SOURCE_OK).collect()
        failed_sources.sort(key=lambda row: row.src_ord)
        return [
            f"{row.source} ({row.table_name}) is {row.status}" for row in failed_sources
        ]

    def _local_lines(self) -> DataFrame:
        """Read each local table's records from the landing zone, falling back to its file."""
        # Safe to collect: there is at most one path per line of the hand-maintained manifest.
        paths = {row.source for row in self._tables.filter(~col("is_url")).collect()}
        sources = []
        if self.landing.has("local_lines"):
            landed_df = self.landing.table("local_lines").filter(
                col("path").isin(sorted(paths))
            )
            paths -= {row.path for row in landed_df.select("path").distinct().collect()}
            sources.append(self.landing.raw_rows("local_lines"))
        existing_paths = [
            path for path in sorted(paths) if files.is_file(self.spark, path)
        ]
        if existing_paths or not sources:
            sources.append(read_records(self.spark, existing_paths))
        return union_all(sources)
