"""Join and shuffle helpers that handle data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

# A hash table of a million numeric keys takes a few tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000
# Longer IN lists bloat the query plan and prune hardly any row groups.
MAX_PUSHDOWN_VALUES = 1_000

_UNLIMITED_PARTITIONS = 2**31 - 1


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key ``summary`` to ``df``, which may be skewed on the join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A summary just grouped by the join key is not shuffled again, so all rows of a hot key
    would go to one task. The ``coalesce`` merges no partitions; it only makes Spark discard the
    summary's known partitioning.
    """
    return df.join(summary.coalesce(_UNLIMITED_PARTITIONS), on, how)


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Mark ``df``, which has about one narrow row per key, as a shuffled hash join's build side.

    A sort-merge join would sort the other side and so buffer every row of a hot key. A hash join
    streams those rows against a hash table of the task's partition of ``df``.
    """
    return df.hint("shuffle_hash")


def broadcast_if_small(keys: DataFrame, max_row_count: int) -> DataFrame:
    """Broadcast ``keys`` if the caller's upper bound on its row count is within the limit.

    ``keys`` should have one or two numeric columns. Above the limit, the join shuffles as usual.
    """
    return broadcast(keys) if max_row_count <= MAX_BROADCAST_KEYS else keys


def prune_scan(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Prefilter ``df`` on ``column`` before a join with ``keys``, if there are few enough keys.

    The IN predicate is pushed down to the Parquet reader, which can then skip most of the table.
    With too many values, ``df`` is returned unchanged and the join does the filtering.
    """
    values = [value for (value,) in keys.select(column).take(MAX_PUSHDOWN_VALUES + 1)]
    if len(values) > MAX_PUSHDOWN_VALUES:
        return df
    return df.filter(col(column).isin(sorted(set(values) - {None})))


def rebalance_by_key(df: DataFrame, key: str) -> DataFrame:
    """Co-locate rows by ``key`` so that partial aggregation reduces them before the next shuffle.

    Unlike ``repartition``, this lets Spark split a hot key across as many tasks as needed.
    """
    return df.hint("rebalance", key)


def range_partition(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition ``df`` by ``keys``, so that grouping by them needs no further shuffle.

    Rows with the same leading key stay adjacent, so even a long key compresses well in shuffles and
    files. A hot leading key is split by the remaining keys. The key columns are scanned twice
    because Spark samples them to choose the range bounds.
    """
    return df.repartitionByRange(*keys)


def semi_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` occur in ``other``. Either side may be skewed.

    This uses an inner join, which the optimizer leaves in place. Spark would push a semi join below
    a window or aggregate in ``df`` and shuffle all rows of a hot key before they are reduced.
    """
    return join_summary(df, other.select(*keys).distinct(), list(keys)).select(
        *df.columns
    )


def anti_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` that ``semi_join`` drops, including those with a null key."""
    distinct_keys = other.select(*keys).distinct()
    return join_summary(df, distinct_keys, list(keys), "left_anti").select(*df.columns)


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the rows that match the distinct ``keys``.

    The comparison is null-safe.
    """
    aliased_keys = keys.toDF(*(f"wanted_{name}" for name in keys.columns))
    join_condition = [
        col(name).eqNullSafe(col(f"wanted_{name}")) for name in keys.columns
    ]
    return df.join(aliased_keys, join_condition, how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
