"""Incrementally refresh an existing warehouse from a new crawl, skipping unchanged boards."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lampboard.analytics.fetches import judge_fetches
from lampboard.operators.joins import semi_join, prune_scan, union_all
from lampboard.operators.key_sets import KeySet
from lampboard.operators.rankings import (
    BOARD_KEY,
    FETCH_KEY,
    get_latest_fetches,
    union_feeds,
)
from lampboard.plans.catalog import CatalogPlan
from lampboard.plans.collection import LeaderboardStore
from lampboard.plans.fetch_list import FetchList
from lampboard.plans.settings import RunSettings
from lampboard.plans.star import Star
from lampboard.plans.warehouse import Release, publish
from lampboard.schemas import INCOMING_TABLES
from lampboard.storage.scratch import materialize
from lampboard.storage.work_folder import WorkFolder

log = logging.getLogger(__name__)


def refresh_warehouse(
    spark: SparkSession,
    settings: RunSettings,
    output: str,
    deliveries: Iterable[int] | None = None,
) -> Release:
    """Apply the landed ``deliveries`` (all by default) to the warehouse built with ``settings``.

    Each board with incoming rows uses its latest non-truncated fetch, which may be an earlier one.
    Incoming rows from truncated fetches are quarantined in ``cut_off_rows``. Each delivery is
    applied only once, and order doesn't matter because boards are evaluated against all applied
    deliveries. The new release keeps the previous headers and becomes current once fully written.
    """
    headers = Release.latest(spark, output).headers
    plan = CatalogPlan(spark, settings)
    plan.store_items()
    store = LeaderboardStore(plan.work)
    batch_numbers = union_all(
        plan.landing.table(name).select("batch_no") for name in INCOMING_TABLES
    )
    landed = {row.batch_no for row in batch_numbers.distinct().collect()}
    applied = store.deliveries()
    if (
        pending := (landed if deliveries is None else landed & set(deliveries))
        - applied
    ):
        log.info("Applying the deliveries %s", sorted(pending))
        _apply_deliveries(plan, store, pending, applied)
    return publish(spark, Star(plan, store.complete(plan)).tables(), output, headers)


def _apply_deliveries(
    plan: CatalogPlan, store: LeaderboardStore, pending: set[int], applied: set[int]
) -> None:
    incoming = _read_incoming(plan, pending).dropna(subset=BOARD_KEY)
    affected_boards = KeySet(incoming.select(*BOARD_KEY).distinct(), "touched-boards")
    if applied:
        incoming = incoming.unionByName(
            affected_boards.narrow_down(_read_incoming(plan, applied))
        )
    existing_rows = affected_boards.narrow_down(
        prune_scan(plan.feed, affected_boards.table, "board_id")
    )
    history = materialize(existing_rows, "earlier-fetches").unionByName(incoming)
    # Drop the few unaffected boards left in the history here, after aggregating to one row per fetch.
    fetch_status = semi_join(
        judge_fetches(history, plan.settings.least_percent),
        affected_boards.table,
        *BOARD_KEY,
    )
    fetch_status = materialize(fetch_status, "judged-fetches")

    quarantine = plan.work.table("cut_off_rows")
    truncated_rows = semi_join(incoming, fetch_status.filter("cut_off"), *FETCH_KEY)
    if quarantine.current():
        truncated_rows = truncated_rows.unionByName(
            affected_boards.rows_outside(quarantine.read())
        )
    quarantine.replace(truncated_rows)

    latest_fetches = get_latest_fetches(
        plan.items, fetch_status.filter(~col("cut_off"))
    )
    fetch_list = FetchList(
        WorkFolder.fresh(plan.work.spark), latest_fetches.dropna(subset="fetched_at")
    )
    store.replace(fetch_list.rows_in(history), fetch_list.fetches, pending)


def _read_incoming(plan: CatalogPlan, deliveries: set[int]) -> DataFrame:
    in_deliveries = col("batch_no").isin(sorted(deliveries))
    api, detail = (
        plan.landing.table(name).filter(in_deliveries) for name in INCOMING_TABLES
    )
    return union_feeds(api, detail, plan.settings.clear_labels)
