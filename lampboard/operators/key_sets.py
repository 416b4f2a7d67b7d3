"""Filter a large table by a set of keys without shuffling the whole table.

A small key set is broadcast. For a large one, Bloom filters classify nearly every row map-side, and
only the undecided rows go through a join. The result is exact either way; an undersized filter just
sends more rows to the join.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from lampboard.operators.bloom import likely_among
from lampboard.operators.joins import filter_by_keys
from lampboard.session import size_setting
from lampboard.storage import files
from lampboard.storage.scratch import new_scratch_folder, write_table


def fits_broadcast(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` is within Spark's auto-broadcast join threshold."""
    return files.get_size_bytes(spark, path) <= size_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold"
    )


class KeySet:
    """A ``table``, materialized once, whose ``on`` columns (all by default) form a set of keys.

    Matching is null-safe. DataFrames to be filtered must have the key columns, with the same types.
    """

    def __init__(self, table: DataFrame, label: str, on: Sequence[str] = ()):
        path = new_scratch_folder(table.sparkSession, label)
        self.table = write_table(table, path)
        self._keys = self.table.select(*(on or table.columns))
        self._is_short = fits_broadcast(table.sparkSession, path)

    def thin_out(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` for a join with ``table``, keeping matches and a few false positives.

        If ``table`` is small enough to broadcast, ``df`` is returned unchanged.
        """
        return df if self._is_short else df.filter(self._likely)

    def narrow_down(self, df: DataFrame) -> DataFrame:
        """Return ``rows_inside`` plus a few false positives, in one pass for any key set size."""
        return self.rows_inside(df) if self._is_short else self.thin_out(df)

    def rows_outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set, shuffling only possible matches."""
        unmatched = filter_by_keys(self.thin_out(df), self._keys, "left_anti")
        return (
            unmatched if self._is_short else df.filter(~self._likely).union(unmatched)
        )

    def rows_inside(self, df: DataFrame, index: DataFrame | None = None) -> DataFrame:
        """Return the rows whose key is in the set, with minimal shuffling even for hot keys.

        For a large set, a scan of just the key columns finds the Bloom filter's false positives.
        These are far fewer than the keys in the set, and their rows are then removed. If given,
        ``index`` is scanned instead: a smaller table that contains every key in ``df``.
        """
        if self._is_short:
            return filter_by_keys(df, self._keys)
        candidates = self.thin_out(df)
        key_source = candidates if index is None else self.thin_out(index)
        candidate_keys = key_source.select(*self._keys.columns).distinct()
        false_positives = KeySet(
            filter_by_keys(candidate_keys, self._keys, "left_anti"), "stray-keys"
        )
        return false_positives.rows_outside(candidates)

    @cached_property
    def _likely(self) -> Column:
        return likely_among(self._keys)
