"""Partition outcomes so that an iterative fit can join new parameters without reshuffling them."""

import json
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    from_json,
    get,
    lit,
    pmod,
    xxhash64,
)

from lampboard.functions.missing import all_not_null
from lampboard.operators import joins
from lampboard.session import temporary_setting
from lampboard.storage.buckets import BucketedIterationState
from lampboard.storage.scratch import IterationState

# Disabling this lets a join on block and entity id reuse a partitioning by block alone.
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"
_OUTCOMES_PER_CHUNK = 100_000
# Tasks stream the outcomes and hold only per-entity parameters and sums in memory.
_OUTCOMES_PER_BLOCK = 20_000_000


@dataclass(frozen=True)
class BlockLayout:
    """Partitioned ``outcomes`` and their routing tables.

    For each side (player or board) too large to broadcast, ``routes`` maps entity ids to blocks.
    """

    outcomes: DataFrame
    routes: Mapping[str, DataFrame]
    n_blocks: int
    n_buckets: int

    def loop(self, label: str, key: str) -> IterationState:
        """Create iteration state that joins to any routing tables on ``key`` without a shuffle."""
        return (
            BucketedIterationState(label, key, self.n_buckets)
            if self.routes
            else IterationState(label)
        )

    def attach(self, df: DataFrame, side: str, params: DataFrame) -> DataFrame:
        """Join one side's ``params`` to ``df``, which derives from ``outcomes`` and isn't shuffled."""
        if side not in self.routes:
            return df.join(broadcast(params), side)
        routed_params = self.routes[side].join(params.hint("shuffle_hash"), side)
        params_by_block = routed_params.repartition(self.n_blocks, "block").hint(
            "shuffle_hash"
        )
        return df.join(params_by_block, ["block", side])

    def once(self, sums: DataFrame) -> DataFrame:
        """Materialise ``sums``, keyed by ``id``, if needed to read them twice without recomputing.

        Spark doesn't reuse a shuffle of cached blocks and would repeat the aggregation. The result
        is valid until the next call.
        """
        return self._sums.save(sums)[0] if self.routes else sums

    @cached_property
    def _sums(self) -> IterationState:
        return self.loop("sums", "id")


@contextmanager
def laid_out(outcomes: DataFrame, n_boards: int) -> Iterator[BlockLayout]:
    """Yield a block layout for the materialised ``outcomes`` of each ``player`` on each ``board``.

    If both sides are small enough to broadcast, the outcomes are not repartitioned. Otherwise they
    are partitioned once into blocks by player and cached. Skewed players are salted into chunks,
    and hot boards are spread across blocks by their players. A lost block is recomputed from the
    stored table.

    Each iteration sends a board's parameter to every block that holds one of its players, and
    shuffles partial sums back. To limit this, there are only enough blocks to keep all cores busy.
    """
    spark = outcomes.sparkSession
    outcomes = outcomes.filter(all_not_null("player", "board"))
    player_counts, metrics = IterationState("players").save(
        outcomes.groupBy("player").count(), players=count("*"), outcomes=F.sum("count")
    )
    cardinalities = {"player": metrics["players"], "board": n_boards}
    routed_sides = [
        side
        for side, n_keys in cardinalities.items()
        if n_keys > joins.MAX_BROADCAST_KEYS
    ]
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not routed_sides:
        yield BlockLayout(outcomes, {}, 1, n_buckets)
        return

    n_outcomes = metrics["outcomes"] or 0
    n_cores = min(n_buckets, spark.sparkContext.defaultParallelism)
    n_blocks = n_cores * (1 + n_outcomes // (n_cores * _OUTCOMES_PER_BLOCK))
    with temporary_setting(
        spark, _REQUIRE_ALL_CLUSTER_KEYS_CONF, "false"
    ), ExitStack() as exit_stack:

        def repartition_and_cache(
            df: DataFrame, n_partitions: int, key: str
        ) -> DataFrame:
            cached_df = df.repartition(n_partitions, key).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            exit_stack.callback(cached_df.unpersist)
            cached_df.count()
            return cached_df

        skewed_players = player_counts.filter(col("count") > _OUTCOMES_PER_CHUNK)
        skewed_players = joins.broadcast_if_small(
            skewed_players, n_outcomes // _OUTCOMES_PER_CHUNK
        )
        salt = pmod(xxhash64("board"), ceil(col("count") / _OUTCOMES_PER_CHUNK))
        block = _assign_block(spark, xxhash64("player", salt), n_blocks).alias("block")
        blocked_df = outcomes.join(skewed_players, "player", "left").select(
            *outcomes.columns, block
        )
        blocked_df = repartition_and_cache(blocked_df, n_blocks, "block")
        routes = {
            side: repartition_and_cache(
                blocked_df.select("block", side).distinct(), n_buckets, side
            )
            for side in routed_sides
        }
        yield BlockLayout(blocked_df, routes, n_blocks, n_buckets)


def _assign_block(spark: SparkSession, key_hash: Column, n_blocks: int) -> Column:
    """Map ``key_hash`` to a block id. Block ids are chosen to hash to distinct partitions."""
    id_per_partition = (
        spark.range(32 * n_blocks).groupBy(pmod(F.hash("id"), lit(n_blocks))).min("id")
    )
    block_ids = sorted(block_id for _, block_id in id_per_partition.collect())
    block_id_array = from_json(lit(json.dumps(block_ids)), "array<long>")
    return get(block_id_array, pmod(key_hash, lit(len(block_ids))).cast("int"))
