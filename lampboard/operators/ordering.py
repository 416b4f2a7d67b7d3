"""Ranking and row numbering that never move a whole table or group into a single task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from lampboard.storage.scratch import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based rank in ``rank_col``.

    Spark applies the limit before and after the shuffle, so a hot key shuffles only ``n`` rows per
    task. Null keys are treated as a regular group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked_df = df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
    return ranked_df.withColumn(rank_col, col(rank_col).cast("long"))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Unlike ``dropDuplicates``, this controls which row is kept."""
    return top_n_per_key(df, keys, order_by, 1, "place_in_key").drop("place_in_key")


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a ``position`` column with a consecutive 0-based row index, ordered by ``order_by``.

    Rows are range-partitioned and numbered within each partition; only the partition sizes are
    collected. The sorted rows are materialized first, because recomputing the sort could sample
    different range boundaries.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        "position", monotonically_increasing_id()
    )
    materialized_df = materialize(sorted_df, "sorted")
    partition_id = shiftright("position", _ROW_BITS).cast("int")
    sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = get(from_json(lit(json.dumps(list(offsets))), "array<long>"), partition_id)
    return materialized_df.withColumn(
        "position", offset + col("position") % (1 << _ROW_BITS)
    )


def rank_within_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str = "rank",
) -> DataFrame:
    """Add a 1-based row number within each non-null key. A hot key can span any number of tasks."""
    indexed_df = with_position(df, [*keys, *order_by])
    offsets_df = indexed_df.groupBy(*keys).agg(F.min("position").alias("key_start"))
    row_number = col("position") - col("key_start") + 1
    joined_df = indexed_df.join(materialize(offsets_df, "key-starts"), list(keys))
    return joined_df.select(*df.columns, row_number.alias(rank_col))
