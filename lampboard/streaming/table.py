"""Merge-on-read Parquet sink for streaming jobs, storing one change set per micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, floor, lit, pmod, unix_seconds, xxhash64
from pyspark.sql.types import StructField, StructType

from lampboard.operators.joins import rebalance_by_key
from lampboard.operators.ordering import first_per_key
from lampboard.schemas import INTEGER
from lampboard.storage.growing import AppendOnlyTable
from lampboard.storage.scratch import IterationState

MergeFunction = Callable[[DataFrame], DataFrame]


def merge_latest_by_key(*keys: str) -> MergeFunction:
    """Return an upsert merge function that keeps each key's row from the latest batch."""
    return lambda df: first_per_key(df, keys, [desc("batch_id")])


def bucket_by_hash(key: str, n_buckets: int = 64) -> Column:
    """Return a hash bucket for lookups by ``key``. A table's bucket count must never change."""
    return pmod(xxhash64(key), lit(n_buckets))


def bucket_by_day(timestamp_col: str) -> Column:
    """Return a daily bucket for lookups by ``timestamp_col``."""
    return floor(unix_seconds(timestamp_col) / 86_400)


class StreamTable:
    """A merge-on-read table that stores batches as partitions and combines them with ``merge_fn``.

    The cost of a batch therefore scales with its changes, not with the table size. ``bucket`` is
    an optional integer expression derived from the lookup keys. It subpartitions each batch so
    that lookups benefit from partition pruning. Once there are more than ``compact_after``
    batches, they are compacted into a snapshot; None disables compaction. Writes are idempotent:
    a batch that Spark replays after a restart counts only once.

    Changes are shuffled by bucket unless ``clustered`` indicates they are already clustered by it.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: StructType | str,
        merge_fn: MergeFunction,
        compact_after: int | None = 20,
        bucket: Column | None = None,
        clustered: bool = False,
    ):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._columns = schema.names
        self._partitions = {} if bucket is None else {"bucket": bucket}
        metadata_fields = (
            StructField(name, INTEGER) for name in ("batch_id", *self._partitions)
        )
        self._table = AppendOnlyTable(
            spark, table_dir, StructType([*schema, *metadata_fields])
        )
        self._merge = merge_fn
        self._compact_after = compact_after
        self._clustered = clustered
        self._touched = IterationState("touched-groups")

    def apply(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Write and return a batch's changes, which must already be merged within the batch."""
        part = self._append(changes_df, "changes", batch_id)
        if self._compact_after and len(self._pieces()) > self._compact_after:
            self._append(self.read(), "snapshot", batch_id)
        return self._table.read([part]).select(*self._columns)

    def apply_to_groups(
        self, changes_df: DataFrame, batch_id: int, keys: Sequence[str]
    ) -> DataFrame:
        """Like ``apply``, but return all rows of the changed groups, as identified by ``keys``.

        The changed keys are materialized first so that Spark knows how small they are. It can
        then filter earlier batches during the scan and shuffle only the matching rows.
        """
        written_df = self.apply(changes_df, batch_id)
        if batch_id == 0:
            return written_df
        changed_keys_df, _ = self._touched.save(written_df.select(*keys).distinct())
        return self.read(only=changed_keys_df)

    def read(
        self, before_batch: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was ``before_batch`` or for just the keys in ``only``."""
        parts = self._pieces(before_batch)
        df = self._table.read(parts)
        if only is not None:
            for name, bucket_expr in self._partitions.items():
                bucket_ids = [
                    n for (n,) in only.select(bucket_expr).distinct().collect()
                ]
                df = df.filter(col(name).isin(bucket_ids))
            df = df.join(only, only.columns, "left_semi")
        df = df.drop(*self._partitions)
        return (self._merge(df) if len(parts) > 1 else df).select(*self._columns)

    def folders(self) -> list[str]:
        """Return the Parquet directories that ``read`` merges."""
        return list(map(self._table.path, self._pieces()))

    def is_new(self) -> bool:
        """Return True if no batch has been written yet."""
        return not self._table.labels()

    def _append(self, df: DataFrame, part_type: str, batch_id: int) -> str:
        df = df.withColumns(
            {"batch_id": lit(batch_id).cast("long"), **self._partitions}
        )
        if part_type == "snapshot" or not self._clustered:
            for name in self._partitions:
                df = rebalance_by_key(df, name)
        return self._table.append(df, f"{part_type}-{batch_id}", *self._partitions)

    def _pieces(self, before_batch: int | None = None) -> list[str]:
        """Return the latest snapshot and the latest attempt of each subsequent batch."""
        parts, snapshot_batch_id = {}, -1
        for part, label in self._table.labels().items():
            part_type, batch_id = label.split("-")
            if before_batch is not None and int(batch_id) >= before_batch:
                break
            if part_type == "snapshot":
                parts = {batch_id: part}
                snapshot_batch_id = int(batch_id)
            elif int(batch_id) > snapshot_batch_id:
                parts[batch_id] = part
        return list(parts.values())
