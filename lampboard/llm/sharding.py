"""Document sharding with a Maglev lookup table.

Implements the consistent hashing of Eisenbud et al., "Maglev: A Fast and Reliable Software Network
Load Balancer" (2016). Slot counts differ by at most one between shards, and adding or removing a
shard moves few documents between the other shards.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, when, xxhash64

from lampboard.llm.frames import configure_session, unique_column_name
from lampboard.storage import files

# The lookup table is broadcast; at this size it takes tens of megabytes.
MAX_SLOTS = 2**20


def build_maglev_table(shards: Sequence[int], n_slots: int) -> list[int]:
    """Build the slot-to-shard lookup table. ``n_slots`` must be prime.

    Shards are visited round-robin, each claiming the first free slot in its preference list.
    """
    if not 0 < len(shards) == len(set(shards)) <= n_slots <= MAX_SLOTS:
        raise ValueError(
            f"Need distinct shards, a slot for each, and at most {MAX_SLOTS} slots."
        )
    if n_slots < 2 or any(n_slots % n == 0 for n in range(2, math.isqrt(n_slots) + 1)):
        raise ValueError(f"The number of slots must be prime, not {n_slots}.")

    def iter_preferred_slots(shard: int) -> Iterator[int]:
        start, step = divmod(
            xxhash.xxh3_128_intdigest(str(shard).encode()), n_slots - 1
        )
        return ((start + n * (step + 1)) % n_slots for n in range(n_slots))

    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [(shard, iter_preferred_slots(shard)) for shard in sorted(shards)]
    )
    for shard, preferred_slots in islice(round_robin, n_slots):
        slot_to_shard[
            next(slot for slot in preferred_slots if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(n_slots)]


def assign_shards(
    docs: DataFrame, shards: Sequence[int], n_slots: int = 65_537
) -> DataFrame:
    """Add a ``shard`` column with values from ``shards``, without a shuffle.

    The shard key is ``doc_id``, so rows with the same id are co-located. Rows with a null id are
    hashed by their text. Keep ``n_slots`` fixed for the lifetime of a corpus, with at least 100
    slots per shard.
    """
    shard_ids = pa.array(build_maglev_table(shards, n_slots), pa.int32())
    slot_col = unique_column_name(docs, "slot")
    lookup = docs.sparkSession.createDataFrame(
        pa.table({slot_col: range(n_slots), "shard": shard_ids})
    )
    doc_id = col("doc_id").cast("long")
    key_hash = when(doc_id.isNull(), xxhash64("text")).otherwise(xxhash64(doc_id))
    docs_with_slot = docs.drop("shard").withColumn(
        slot_col, pmod(key_hash, lit(n_slots))
    )
    return docs_with_slot.join(broadcast(lookup), slot_col, "left").drop(slot_col)


def write_shards(
    docs: DataFrame, output_dir: str, shards: Sequence[int], n_slots: int = 65_537
) -> DataFrame:
    """Write ``docs`` as Parquet partitioned by ``shard`` and return the written table.

    ``output_dir`` must not exist. Oversized shards are split across tasks, and empty shards are
    not written.
    """
    spark = docs.sparkSession
    configure_session(spark)
    sharded = assign_shards(docs, shards, n_slots)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return spark.read.schema(sharded.schema).parquet(files.literal(output_dir))
