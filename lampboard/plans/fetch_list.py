"""Join a run's list of fetches to the feeds, choosing the join strategy by the list's size.

A small list is broadcast, so the feeds aren't shuffled at all. For a large one, a Bloom filter
drops the rows of other fetches during the scan, so that only relevant rows are shuffled. If the
list exceeds the filter's capacity, each feed batch gets a filter built from just its own fetches.
"""

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from lampboard.operators.bloom import (
    build_bloom_filter,
    fits_in_filter,
    likely_among,
    might_contain,
)
from lampboard.operators.joins import hint_hash_join
from lampboard.operators.key_sets import fits_broadcast
from lampboard.operators.rankings import FETCH_KEY, get_fetch_rows
from lampboard.schemas import ITEM_KEY
from lampboard.session import MAX_PARTITIONS
from lampboard.storage.buckets import BucketedTable
from lampboard.storage.scratch import materialize
from lampboard.storage.work_folder import WorkFolder

# Large boards are salted into slices, sized so that this many fill an average bucket.
_SLICES_PER_BUCKET = 8
_SLICED_FETCH_KEY = [*FETCH_KEY, "slice"]


class FetchList:
    """The output of ``get_latest_fetches``, checkpointed in ``work`` with its derived tables."""

    def __init__(self, work: WorkFolder, fetches: DataFrame):
        self._spark = work.spark
        self._stages = work
        self.fetches = work.stage("fetches", lambda: fetches)
        self._landed = self.fetches.filter(col("fetched_at").isNotNull())

    def rows_in(self, feed: DataFrame) -> DataFrame:
        """Return the rows of the full ``feed`` that match the listed fetches, keyed by item."""
        if self._is_short:
            return get_fetch_rows(self.fetches, feed)
        return get_fetch_rows(hint_hash_join(self.fetches), feed.filter(self._likely))

    def rows_in_batch(self, batch_df: DataFrame, n_batches: int) -> DataFrame:
        """Like ``rows_in``, for one of ``n_batches`` batches of a feed.

        A large list is bucketed once, so only the batch side of each join is shuffled. Spark can't
        split a hot key in a bucketed join, so large boards are salted: the list holds one copy of
        the board per ``slice``.
        """
        if self._is_short:
            return self.rows_in(batch_df)
        bucketed_df, skewed_fetches = self._dealt(n_batches)
        if n_batches == 1 or fits_in_filter(self._n_fetches):
            bloom_predicate = self._likely
        else:
            batch_keys = _with_slice(
                batch_df.select(*FETCH_KEY).distinct(),
                skewed_fetches,
                xxhash64(*FETCH_KEY),
            )
            matched_keys = batch_keys.join(bucketed_df, _SLICED_FETCH_KEY).select(
                *FETCH_KEY
            )
            bloom_predicate = likely_among(materialize(matched_keys, "batch-fetches"))
        # The partition id spreads duplicate rows; the player id spreads rows within a partition.
        salt = xxhash64("player_id", spark_partition_id())
        return get_fetch_rows(
            bucketed_df,
            _with_slice(batch_df.filter(bloom_predicate), skewed_fetches, salt),
            _SLICED_FETCH_KEY,
        )

    @cached_property
    def _is_short(self) -> bool:
        return fits_broadcast(
            self._spark, self._stages.table("fetches").require_current()
        )

    @cached_property
    def _n_fetches(self) -> int:
        return self._landed.count()

    @cached_property
    def _likely(self) -> Column:
        keys_df = self._landed.select(*FETCH_KEY)
        bloom_filter = self._stages.stage(
            "filter", lambda: build_bloom_filter(keys_df, self._n_fetches)
        )
        return might_contain(bloom_filter, *FETCH_KEY)

    def _dealt(self, n_batches: int) -> tuple[DataFrame, DataFrame]:
        """Return the bucketed fetch list and the skewed fetches, which have more than one slice.

        Their row fractions sum to at most 1, so there are fewer than ``_SLICES_PER_BUCKET`` skewed
        fetches per bucket.
        """
        shuffle_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        parallelism = min(
            shuffle_partitions, self._spark.sparkContext.defaultParallelism
        )
        n_buckets = min(
            max(math.ceil(shuffle_partitions / n_batches), parallelism), MAX_PARTITIONS
        )
        row_fraction = col("n_landed") / self._landed.agg(F.sum("n_landed")).scalar()
        n_slices = ceil(row_fraction * n_buckets * _SLICES_PER_BUCKET).alias("n_slices")
        slice_counts = self._landed.select(*FETCH_KEY, n_slices)
        skewed_fetches = self._stages.stage(
            "large", slice_counts.filter("n_slices > 1").distinct
        )
        table = BucketedTable(self._spark, self._stages.path("buckets"))
        if not table.current():
            slice_ids = sequence(lit(0), zeroifnull(col("n_slices") - 1))
            salted_df = self._landed.join(skewed_fetches, FETCH_KEY, "left").withColumn(
                "slice", explode(slice_ids)
            )
            table.replace(
                salted_df.select(*_SLICED_FETCH_KEY, *ITEM_KEY),
                _SLICED_FETCH_KEY,
                n_buckets,
            )
        return table.read(), skewed_fetches


def _with_slice(df: DataFrame, skewed_fetches: DataFrame, salt: Column) -> DataFrame:
    """Add ``slice``: ``salt`` modulo the fetch's slice count, or 0 if the fetch isn't skewed."""
    joined_df = df.join(broadcast(skewed_fetches), FETCH_KEY, "left")
    return joined_df.withColumn("slice", zeroifnull(pmod(salt, "n_slices"))).drop(
        "n_slices"
    )
