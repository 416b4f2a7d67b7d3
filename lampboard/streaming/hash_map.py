"""Streaming job that registers unknown hashes as difficulty tables are downloaded."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from lampboard.operators.hash_map import (
    count_listings_per_hash,
    deduplicate_entries,
    find_unknown_hashes,
)
from lampboard.operators.joins import union_all
from lampboard.plans.stored_map import StoredMap
from lampboard.sources.remote_tables import PAYLOAD_KEYS, parse_payloads
from lampboard.streaming.job import StreamJob
from lampboard.streaming.table import StreamTable, merge_latest_by_key


class HashMapStream(StreamJob):
    """Append each incoming hash that the site can resolve to a copy of the stored map.

    Unresolved hashes are recorded in a separate table and retried the next time they arrive.
    New entries are ordered after existing ones, as in a batch update.
    """

    name = "hash_map"

    @cached_property
    def entries(self) -> StreamTable:
        """The map entries. Each hash is inserted only once, so batches need no merging."""
        schema = "item_hash string, item_type string, item_id string, status string, ord long"
        return self._table("entries", lambda df: df, schema)

    @cached_property
    def kept_map(self) -> StoredMap:
        """The ``entries`` as a stored map, whose directory can serve as a run's ``seed_map``."""
        return StoredMap(self.spark, self.plan.work.path(self.name, "map"))

    @cached_property
    def unresolved(self) -> StreamTable:
        """The hashes for which a lookup has failed."""
        return self._table(
            "unresolved", merge_latest_by_key("item_hash"), "item_hash string"
        )

    def changes(self) -> DataFrame:
        key = {**PAYLOAD_KEYS, **self.plan.settings.payload_keys}["item_hash"]
        return parse_payloads(self._landed("remote_rows"), {"item_hash": key}).select(
            "item_hash"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_first = batch_id == 0
        known_df = (
            self.plan.stored_entries
            if is_first
            else self.entries.read(before_batch=batch_id)
        )
        unknown_df = find_unknown_hashes(count_listings_per_hash(batch_df), known_df)
        lookup_df = self.plan.landing.table("hash_lookup")
        joined_df = self._keep_for_batch(
            unknown_df.join(lookup_df, "item_hash", "left")
        )
        is_resolved = col("item_id").isNotNull()
        next_ord = known_df.agg(zeroifnull(F.max("ord") + 1)).scalar()
        new_df = joined_df.filter(is_resolved).withColumns(
            {"status": lit("registered"), "ord": next_ord}
        )
        self.entries.apply(
            union_all([self._stored_map(), new_df]) if is_first else new_df, batch_id
        )
        self.unresolved.apply(joined_df.filter(~is_resolved), batch_id)
        self.kept_map.replace_by_parts(self.entries.folders())

    def result(self) -> DataFrame:
        if self.entries.is_new():
            return self._stored_map().drop("ord")
        entries_df = self.entries.read().drop("ord")
        unresolved_df = find_unknown_hashes(self.unresolved.read(), entries_df)
        return union_all(
            [entries_df, unresolved_df.withColumn("status", lit("unresolved"))]
        )

    def _stored_map(self) -> DataFrame:
        return deduplicate_entries(self.plan.stored_entries).withColumn(
            "status", lit("stored")
        )
