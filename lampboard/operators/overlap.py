"""Set overlap self-join: count the groups two members share without shuffling every pair.

Members are numeric ids, and each pair is counted under its larger id. Each member is joined to the
member lists of its groups (an inverted index) and counts the smaller ids locally. Only counts that
can reach the threshold are shuffled. Three techniques limit skew and keep the cost near linear:

* Frequency ordering: with ids assigned from most to least frequent, a hot member has very few
  pairs to count.
* Salting: long member lists are split by ``piece``, and members with many groups by ``slice``.
* Prefix filtering: a pair that must share ``n`` groups is still found if its larger member skips
  ``n - 1`` of them. Each member defers its largest oversized groups, which are then checked only
  for candidate pairs.

The result is exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from lampboard.operators.joins import join_summary
from lampboard.operators.ordering import top_n_per_key
from lampboard.storage.scratch import materialize

MAX_LIST_LENGTH = 1_000
SLICE_SIZE = 20_000


def find_identical_sets(memberships: DataFrame, min_size: int) -> DataFrame:
    """Return each ``member`` of at least ``min_size`` groups, with its ``size`` and ``original``.

    ``original`` is the smallest member with an identical set of groups, compared by 128-bit
    fingerprint. Comparing only originals avoids generating every pair among duplicates.
    """
    hash_cols = (
        bit_xor(xxhash64(lit(seed), "group")).alias(f"print_{seed}") for seed in (0, 1)
    )
    fingerprints = memberships.groupBy("member").agg(
        count("*").alias("size"), *hash_cols
    )
    fingerprints = fingerprints.filter(col("size") >= min_size)
    fingerprint_cols = ["size", "print_0", "print_1"]
    originals = fingerprints.groupBy(*fingerprint_cols).agg(
        F.min("member").alias("original")
    )
    return join_summary(fingerprints, originals, fingerprint_cols).select(
        "member", "size", "original"
    )


def find_overlapping_pairs(
    memberships: DataFrame,
    min_shared: int,
    list_length: int = MAX_LIST_LENGTH,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return the pairs ``member > other`` that have ``n_shared >= min_shared`` groups in common.

    ``memberships`` must contain distinct ``(member, group)`` rows and is read several times.
    """
    large_groups = materialize(
        _count_salt_buckets(memberships, "group", list_length, "pieces"), "large-groups"
    )
    hot_members = materialize(
        _count_salt_buckets(memberships, "member", slice_size, "slices"), "hot-members"
    )
    sized_df = memberships.join(large_groups, "group", "left").fillna({"pieces": 1})
    member_lists = _lists(sized_df)
    if min_shared == 1 or large_groups.isEmpty():
        return _count_overlaps(
            sized_df.withColumn("needed", lit(min_shared)), member_lists, hot_members
        ).drop("needed")

    large_memberships = sized_df.filter(col("pieces") > 1)
    largest_groups = top_n_per_key(
        large_memberships, ["member"], [desc("pieces"), "group"], min_shared - 1
    )
    deferred_groups = largest_groups.groupBy("member").agg(
        collect_list("group").alias("aside")
    )
    deferred_groups = materialize(deferred_groups, "aside")
    probes = (
        sized_df.join(deferred_groups, "member", "left")
        .filter(col("aside").isNull() | ~array_contains("aside", col("group")))
        .withColumn("needed", min_shared - zeroifnull(array_size("aside")))
    )
    candidates = materialize(
        _count_overlaps(probes, member_lists, hot_members), "candidates"
    )
    candidate_groups = candidates.join(deferred_groups, "member", "left").withColumn(
        "group", explode_outer("aside")
    )
    return _add_shared_counts(candidate_groups, memberships).filter(
        col("n_shared") >= min_shared
    )


def find_pairs_in_small_groups(
    small_groups: DataFrame, large_groups: DataFrame, min_shared: int
) -> DataFrame:
    """Like ``find_overlapping_pairs``, but only for pairs that share at least one small group.

    Both inputs are materialized membership tables. ``large_groups`` count toward ``n_shared`` but
    are never used to generate candidate pairs.
    """
    hot_members = materialize(
        _count_salt_buckets(small_groups, "member", SLICE_SIZE, "slices"), "hot-members"
    )
    # Small groups aren't skewed, so one shuffle serves both the list aggregation and the join.
    partitioned_df = small_groups.filter(col("member").isNotNull()).repartition("group")
    member_lists = _lists(partitioned_df.withColumn("pieces", lit(1))).drop("piece")
    if large_groups.isEmpty():
        probes = partitioned_df.withColumn("needed", lit(min_shared))
        return _count_overlaps(probes, member_lists, hot_members).drop("needed")
    large_group_counts = materialize(large_groups.groupBy("member").count(), "credit")
    probes = join_summary(small_groups, large_group_counts, "member", "left")
    candidates = _count_overlaps(
        probes.withColumn("needed", min_shared - zeroifnull("count")),
        member_lists,
        hot_members,
    )
    candidate_groups = candidates.join(large_groups, "member", "left")
    return _add_shared_counts(candidate_groups, large_groups).filter(
        col("n_shared") >= min_shared
    )


def _add_shared_counts(
    candidate_groups: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Increment each pair's ``n_shared`` for every row whose ``group`` also contains ``other``."""
    other_memberships = memberships.select(
        col("member").alias("other"), "group", lit(True).alias("held")
    )
    return (
        candidate_groups.join(other_memberships, ["other", "group"], "left")
        .groupBy("member", "other")
        .agg((F.max("n_shared") + count("held")).alias("n_shared"))
    )


def _lists(memberships: DataFrame) -> DataFrame:
    """Collect a sorted member list per group and ``piece``, skipping single-member groups."""
    return (
        memberships.groupBy(
            "group", "pieces", _salt_bucket("member", "pieces").alias("piece")
        )
        .agg(sort_array(collect_list("member")).alias("others"))
        .filter((col("pieces") > 1) | (size("others") > 1))
        .drop("pieces")
    )


def _count_salt_buckets(
    memberships: DataFrame, key: str, bucket_size: int, output_col: str
) -> DataFrame:
    """Return the number of salt buckets for each key with more than ``bucket_size`` rows."""
    bucket_counts = memberships.groupBy(key).agg(
        ceil(count("*") / bucket_size).alias(output_col)
    )
    return bucket_counts.filter(col(output_col) > 1)


def _salt_bucket(key: str, n_buckets_col: str) -> Column:
    return pmod(xxhash64(key), col(n_buckets_col))


def _count_overlaps(
    probes: DataFrame, member_lists: DataFrame, hot_members: DataFrame
) -> DataFrame:
    """Count each probe member's overlap with smaller members, keeping counts >= ``needed``.

    If ``member_lists`` has no ``piece`` column, each list is treated as a whole, unsalted group.
    """
    probes = probes.join(hot_members, "member", "left")
    join_keys = ["group"]
    if "piece" in member_lists.columns:
        probes = probes.withColumn(
            "piece", explode(sequence(lit(0), col("pieces") - 1))
        )
        join_keys.append("piece")
    meets_threshold = col("n_shared") >= col("needed")
    position = array_position("others", col("member")).cast("int")
    list_prefix = when(position > 0, F.slice("others", 1, position - 1)).otherwise(
        col("others")
    )
    return (
        probes.join(member_lists, join_keys)
        .withColumns({"slice": _salt_bucket("group", "slices"), "others": list_prefix})
        .select("member", "needed", "slice", "others")
        .repartition("member", "slice")
        .withColumn("other", explode("others"))
        .filter(col("other") < col("member"))
        .groupBy("member", "slice", "needed", "other")
        .agg(count("*").alias("n_shared"))
        .filter(col("slice").isNotNull() | meets_threshold)
        .groupBy("member", "other", "needed")
        .agg(F.sum("n_shared").alias("n_shared"))
        .filter(meets_threshold)
    )
