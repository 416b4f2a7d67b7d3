"""Set similarity search for dense data, where nearly all sets overlap and no index can prune pairs.

Sets are encoded as bitsets with 64 groups per word and are compared in tiles, each a pair of
blocks. A tile's candidate pairs exist only within its task, which emits just the top matches for
each set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    struct,
)

from lampboard.operators.joins import join_summary
from lampboard.operators.ordering import top_n_per_key, with_position
from lampboard.session import MAX_PARTITIONS
from lampboard.storage.scratch import materialize

SETS_PER_BLOCK = 1_000

_TILE_KEY = ["a_block", "b_block"]


def build_bit_sets(memberships: DataFrame) -> DataFrame:
    """Encode ``(member, group)`` rows as ``(member, word, bits)``, omitting all-zero words."""
    group_positions = with_position(memberships.select("group").distinct(), ["group"])
    bit = call_function(
        "shiftleft", lit(1).cast("long"), (col("position") % 64).cast("int")
    )
    return (
        memberships.join(group_positions, "group")
        .groupBy("member", floor(col("position") / 64).alias("word"))
        .agg(bit_or(bit).alias("bits"))
    )


def find_top_jaccard_matches(
    queries: DataFrame, candidates: DataFrame, min_shared: int, n: int
) -> DataFrame:
    """Return the top ``n`` candidates by Jaccard similarity for each query set.

    A match must share at least ``min_shared`` elements, and ties go to the lower position. Both
    inputs have columns ``(position, size, word, bits)`` with zero-based positions; ``size`` may
    exceed the number of set bits. The result has columns ``(position, other_position, n_shared)``.
    """
    left = _pack_blocks(queries, "a")
    right = _pack_blocks(candidates, "b")
    tiles = materialize(left.drop("a").join(right.drop("b"), "word"), "tiles")
    n_partitions = min(
        max(tiles.select(*_TILE_KEY).distinct().count(), 1), MAX_PARTITIONS
    )
    a = col("a")
    b = col("b")
    n_shared = col("n_shared")
    shared_bits = a.bits.bitwiseAND(b.bits)
    scored_pairs = (
        join_summary(
            join_summary(tiles, left, ["word", "a_block"]), right, ["word", "b_block"]
        )
        .repartition(n_partitions, *_TILE_KEY)
        .withColumn("a", explode(a))
        .withColumn("b", explode(b))
        .filter(shared_bits != 0)
        .groupBy(*_TILE_KEY, a.position, b.position, a["size"] + b["size"])
        .agg(F.sum(bit_count(shared_bits)))
        .toDF(*_TILE_KEY, "position", "other_position", "sizes", "n_shared")
        .filter(n_shared >= min_shared)
    )
    similarity_order = [desc(n_shared / (col("sizes") - n_shared)), "other_position"]
    top_matches = top_n_per_key(scored_pairs, ["position"], similarity_order, n)
    return top_matches.select("position", "other_position", "n_shared")


def _pack_blocks(bit_sets: DataFrame, side: str) -> DataFrame:
    block = floor(col("position") / SETS_PER_BLOCK).alias(f"{side}_block")
    packed = collect_list(struct("position", "size", "bits")).alias(side)
    return materialize(bit_sets.groupBy("word", block).agg(packed), "bit-blocks")
