"""Checkpointed leaderboard collection that lets an interrupted run resume."""

import hashlib
import posixpath
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, explode, lit, max_by
from pyspark.sql.types import StructType

from lampboard.operators.joins import filter_by_keys, union_all
from lampboard.operators.key_sets import KeySet
from lampboard.operators.rankings import get_latest_fetches
from lampboard.plans.catalog import CatalogPlan
from lampboard.plans.fetch_list import FetchList
from lampboard.schemas import FEED_TABLES, ITEM_KEY, MARKERS_SCHEMA, RANKINGS_SCHEMA
from lampboard.sources.landing import BYTES_PER_BATCH, LandingZone
from lampboard.storage.growing import AppendOnlyTable
from lampboard.storage.work_folder import WorkFolder


def get_current_rankings(items: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the rows of each item's latest fetch."""
    work = WorkFolder.fresh(feed.sparkSession)
    return FetchList(work, get_latest_fetches(items, feed)).rows_in(feed)


class LeaderboardStore:
    """Stores leaderboards in a work folder as batches of rows and completion markers.

    The ``lot`` column identifies the batch. Rows are visible only if their item has a marker in
    the same batch, so partially written leaderboards are ignored and a retry needs no cleanup. An
    item's first batch stays current until one written by ``replace`` supersedes it.

    All batches share one rows table and one markers table, so query plans don't grow with the
    number of batches. A batch whose items have all been replaced is no longer read.
    """

    def __init__(self, work: WorkFolder):
        def make_table(name: str, columns_ddl: str) -> AppendOnlyTable:
            schema = StructType.fromDDL(f"{columns_ddl}, lot long")
            return AppendOnlyTable(work.spark, work.path("leaderboards", name), schema)

        self._spark = work.spark
        self._rows = make_table("rows", RANKINGS_SCHEMA.toDDL())
        self._markers = make_table(
            "markers", f"{MARKERS_SCHEMA.toDDL()}, precedence int"
        )
        self._deliveries = make_table("deliveries", "batch_no long")

    def lots(self) -> list[str]:
        """Return the names of committed batches (those with stored markers), oldest first."""
        return list(self._markers.labels().values())

    def take_over(self, landing: LandingZone) -> None:
        """Import an interrupted run's rows and markers from the landing zone, unchanged."""
        batch_name = _make_batch_name(uuid.uuid4())
        _append_batch(self._rows, landing.table("cached_rankings"), batch_name)
        self._seal(batch_name, landing.table("completed_items"))

    def replace(
        self, rankings: DataFrame, items: DataFrame, delivery_ids: Iterable[int]
    ) -> None:
        """Replace the full leaderboards of ``items`` and record ``delivery_ids`` as processed."""
        batch_name = _make_batch_name(uuid.uuid4())
        delivery_id_col = explode(lit(sorted(delivery_ids)).cast("array<long>")).alias(
            "batch_no"
        )
        _append_batch(self._rows, rankings, batch_name)
        _append_batch(
            self._deliveries,
            self._spark.range(0, 1, 1, 1).select(delivery_id_col),
            batch_name,
        )
        self._seal(
            batch_name,
            items.withColumn("finished_at", current_timestamp()),
            replaces=True,
        )

    def deliveries(self) -> set[int]:
        """Return the delivery ids committed by ``replace``."""
        return {
            row.batch_no
            for row in _read_batches(self._deliveries, self.lots()).collect()
        }

    def complete(self, plan: CatalogPlan) -> DataFrame:
        """Collect the unfinished items of ``plan`` and return the rows of all of its items.

        ``origin`` is ``cache`` for previously finished items and ``feed`` for the rest. If all
        items are already finished, the feeds aren't read.
        """
        dfs, items = [], plan.items
        if batch_names := self.lots():
            current_batch = max_by("lot", "precedence").alias("lot")
            markers = (
                _read_batches(self._markers, batch_names)
                .groupBy(*ITEM_KEY)
                .agg(current_batch)
            )
            finished_keys = KeySet(
                filter_by_keys(markers, items.select(*ITEM_KEY)), "finished"
            )
            active_ids = {
                row.lot
                for row in finished_keys.table.select("lot").distinct().collect()
            }
            active_batches = {
                name for name in batch_names if int(name, 16) in active_ids
            }
            cached_df = finished_keys.rows_inside(
                _read_batches(self._rows, active_batches), self._keys_in(active_batches)
            )
            dfs.append(cached_df.withColumn("origin", lit("cache")))
            items = filter_by_keys(items, finished_keys.table.drop("lot"), "left_anti")
        if not batch_names or not items.isEmpty():
            new_df = _read_batches(
                self._rows, [self._collect(plan, items, len(batch_names))]
            )
            dfs.append(new_df.withColumn("origin", lit("feed")))
        return union_all(dfs).drop("lot")

    def _keys_in(self, batch_names: set[str]) -> DataFrame:
        """Return a superset of the (item key, ``lot``) pairs that have rows in the given batches.

        A batch written in sub-batches contains only items that it has markers for, so its markers
        are read instead of its rows.
        """
        unsplit_batches = batch_names & set(self._rows.labels().values())
        sources = _read_batches(self._rows, unsplit_batches), _read_batches(
            self._markers, batch_names - unsplit_batches
        )
        return union_all(source.select(*ITEM_KEY, "lot") for source in sources)

    def _collect(
        self, plan: CatalogPlan, items: DataFrame, sequence_number: int
    ) -> str:
        """Store the latest fetches of ``items`` as batch ``sequence_number`` and return its name.

        A first, column-pruned scan of the feeds lists the fetches. The second is split into
        sub-batches of whole files, so it reads each row once however many there are. The batch
        name is deterministic, so a restart reuses the list and any sub-batches already written.
        """
        work = WorkFolder(self._spark, plan.mapped.path(f"lot-{sequence_number}"))
        fetch_list = FetchList(work, get_latest_fetches(items, plan.feed))
        n_sub_batches = (
            plan.settings.batches
            or plan.landing.size(FEED_TABLES) // BYTES_PER_BATCH + 1
        )
        batch_name = _make_batch_name(
            posixpath.basename(plan.mapped.folder), sequence_number, n_sub_batches
        )
        written_labels = set(self._rows.labels().values())
        for sub_batch in range(n_sub_batches):
            if f"{batch_name}-{sub_batch}" not in written_labels:
                df = fetch_list.rows_in_batch(
                    plan.feed_part(sub_batch, n_sub_batches), n_sub_batches
                )
                _append_batch(self._rows, df, batch_name, f"-{sub_batch}")
        self._seal(
            batch_name,
            fetch_list.fetches.withColumn("finished_at", current_timestamp()),
        )
        return batch_name

    def _seal(
        self, batch_name: str, markers: DataFrame, replaces: bool = False
    ) -> None:
        """Commit a batch, with the highest precedence so far if ``replaces``, else the lowest."""
        sequence_number = len(self.lots()) + 1
        precedence = lit(sequence_number if replaces else -sequence_number)
        _append_batch(
            self._markers, markers.withColumn("precedence", precedence), batch_name
        )


def _make_batch_name(*components: object) -> str:
    """Hash ``components`` to a hex string whose value fits in the integer ``lot`` column."""
    return hashlib.sha256(repr(components).encode()).hexdigest()[:15]


def _append_batch(
    table: AppendOnlyTable, df: DataFrame, batch_name: str, suffix: str = ""
) -> None:
    table.append(
        df.withColumn("lot", lit(int(batch_name, 16)).cast("long")), batch_name + suffix
    )


def _read_batches(table: AppendOnlyTable, batch_names: Iterable[str]) -> DataFrame:
    requested_names = set(batch_names)
    labels = table.labels()
    return table.read(
        segment
        for segment in labels
        if labels[segment].partition("-")[0] in requested_names
    )
