"""Jaccard similarity between boards (by their players) and between players (by their boards).

Boards or players with identical sets are deduplicated to one representative (``original``). Only
representatives are compared, and their results are then propagated to the duplicates.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from lampboard.analytics.play_graph import PlayGraph
from lampboard.operators.bit_sets import build_bit_sets, find_top_jaccard_matches
from lampboard.operators.joins import join_summary, union_all
from lampboard.operators.ordering import top_n_per_key, with_position
from lampboard.operators.overlap import (
    MAX_LIST_LENGTH,
    SLICE_SIZE,
    find_identical_sets,
    find_pairs_in_small_groups,
    find_overlapping_pairs,
)
from lampboard.storage.scratch import materialize

# Baseline similarity of unrelated players, caused by the boards that nearly everyone plays.
BACKGROUND_JACCARD = 0.15
# Salting spreads the pairs across tasks when many players have identical sets.
_NUM_SALT_BUCKETS = 64
_MAX_INT = 2**31 - 1
_NEIGHBOUR_COLUMNS = ["member", "other", "n_shared", "jaccard"]


def _representative_sets(sets: DataFrame) -> DataFrame:
    return sets.filter(col("member") == col("original")).select("member", "size")


def _jaccard(size_a: str, size_b: str) -> Column:
    n_shared = col("n_shared")
    return n_shared / (col(size_a) + col(size_b) - n_shared)


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    reversed_pair = struct(
        col("other").alias("member"),
        col("member").alias("other"),
        col("hash_order").alias("other_order"),
    )
    both_directions = array(struct("member", "other", "other_order"), reversed_pair)
    return pairs.select(inline(both_directions), "n_shared", "jaccard")


def _split_plays_by_skew(
    plays: DataFrame, skew_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Split materialized ``plays`` by player: up to ``skew_threshold`` boards (light) or more."""
    board_counts = plays.groupBy("group").count()
    heavy_players = materialize(
        board_counts.filter(col("count") > skew_threshold).drop("count"),
        "heavy-players",
    )
    if heavy_players.isEmpty():
        return plays, plays.limit(0)
    light_plays = materialize(
        plays.join(heavy_players, "group", "left_anti"), "light-plays"
    )
    return light_plays, materialize(
        plays.join(heavy_players, "group", "left_semi"), "heavy-plays"
    )


def _top_matches_via_heavy_players(
    plays: DataFrame, boards: DataFrame, min_shared: int, n: int
) -> DataFrame:
    """Return each board's top ``n`` matches, counting only the overlap in ``plays``.

    ``boards`` has columns ``(member, size, hash_order)``. Boards with the same heavy players form
    an equivalence class (``kind``). Among those that share no other players with a given board, the
    smallest audiences have the highest similarity, so each class contributes only ``n`` candidates.
    Boards of the same class and size get the same matches.
    """
    classes = find_identical_sets(plays, min_shared).toDF("member", "n_heavy", "kind")
    classes = materialize(classes.join(boards, "member"), "kinds")
    representatives = classes.filter(col("member") == col("kind"))
    bit_sets = build_bit_sets(
        plays.join(representatives, "member", "left_semi")
    ).withColumnRenamed("member", "kind")
    bit_sets = materialize(bit_sets, "kind-bits")
    queries = with_position(classes.select("kind", "size").distinct(), ["kind", "size"])
    smallest_boards = top_n_per_key(classes, ["kind"], ["size", "hash_order"], n)
    candidates = with_position(smallest_boards, ["hash_order"])
    join_sides = queries.join(bit_sets, "kind"), candidates.join(bit_sets, "kind")
    matches = find_top_jaccard_matches(*join_sides, min_shared, n)
    candidate_ids = candidates.select("position", "member").toDF(
        "other_position", "other"
    )
    matches = matches.join(queries, "position").join(candidate_ids, "other_position")
    return join_summary(classes, matches, ["kind", "size"]).select(
        "member", "other", "n_shared"
    )


def find_similar_boards(
    graph: PlayGraph,
    top_k: int = 10,
    min_shared: int = 5,
    skew_threshold: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Return each board's exact ``top_k`` neighbours by Jaccard similarity of their players.

    Ties are broken by the smaller hash, so only the first ``top_k + 1`` of any group of duplicates
    can qualify; the extra one allows for excluding self-matches. Players with more than
    ``skew_threshold`` boards are compared as bit sets, which doesn't affect the result. Only short
    lists are materialized.

    Pairs far outnumber boards, so each pair is scored once for both directions and carries the
    sort positions of its hashes instead of the hashes themselves.
    """
    n = top_k + 1
    plays = graph.plays.toDF("member", "group")
    sets = materialize(find_identical_sets(plays, min_shared), "equal-sets")
    sets = materialize(
        sets.join(graph.boards.toDF("member", "item_hash"), "member"), "board-sets"
    )
    boards = sets.groupBy("original", "size").agg(F.min("item_hash").alias("item_hash"))
    boards = with_position(boards, ["item_hash"]).select("original", "size", "position")
    boards = boards.toDF("member", "size", "hash_order")
    plays = plays.join(boards, "member", "left_semi")
    if graph.boards.count() <= _MAX_INT:
        # Downcast to int, since arrays of board ids make up most of the shuffle.
        plays = plays.withColumn("member", col("member").cast("int"))
    light_plays, heavy_plays = _split_plays_by_skew(
        materialize(plays, "compared-plays"), skew_threshold
    )

    def with_jaccard(pairs: DataFrame) -> DataFrame:
        other_boards = boards.toDF("other", "other_size", "other_order")
        with_sizes = pairs.join(boards, "member").join(other_boards, "other")
        return with_sizes.withColumn("jaccard", _jaccard("size", "other_size"))

    def keep_top_n(pairs: DataFrame) -> DataFrame:
        ranked = top_n_per_key(pairs, ["member"], [desc("jaccard"), "other_order"], n)
        return ranked.select(*_NEIGHBOUR_COLUMNS)

    match_dfs = [
        keep_top_n(
            _symmetrize_pairs(
                with_jaccard(
                    find_pairs_in_small_groups(light_plays, heavy_plays, min_shared)
                )
            )
        ),
        boards.select("member", "member", "size", lit(1.0)).toDF(*_NEIGHBOUR_COLUMNS),
    ]
    if not heavy_plays.isEmpty():
        match_dfs.append(
            keep_top_n(
                with_jaccard(
                    _top_matches_via_heavy_players(heavy_plays, boards, min_shared, n)
                )
            )
        )
    matches = (
        union_all(match_dfs)
        .groupBy("member", "other")
        .max("n_shared", "jaccard")
        .toDF(*_NEIGHBOUR_COLUMNS)
    )

    similarity_order = [desc("jaccard"), "other_hash"]
    board_hashes = sets.select("original", "item_hash")
    eligible_hashes = top_n_per_key(board_hashes, ["original"], ["item_hash"], n).drop(
        "rank"
    )
    expanded_matches = join_summary(
        matches, eligible_hashes.toDF("other", "other_hash"), "other"
    )
    top_matches = top_n_per_key(expanded_matches, ["member"], similarity_order, n)
    neighbours = (
        join_summary(board_hashes.toDF("member", "item_hash"), top_matches, "member")
        .filter(col("item_hash") != col("other_hash"))
        .select("item_hash", "other_hash", "n_shared", "jaccard")
    )
    return top_n_per_key(neighbours, ["item_hash"], similarity_order, top_k)


def choose_lsh_params(
    n_sets: int, threshold: float, false_negative_rate: float
) -> tuple[int, int]:
    """Return the number of hashes per band and the number of bands for MinHash LSH.

    Band width grows with ``n_sets`` so that each set collides with about one unrelated set per
    band. The band count keeps misses within ``false_negative_rate`` for pairs at ``threshold``.
    """
    width = max(4, math.ceil(math.log(max(n_sets, 1), 1 / BACKGROUND_JACCARD)))
    if threshold >= 1:
        return width, 1
    return width, math.ceil(
        math.log(false_negative_rate) / math.log1p(-(threshold**width))
    )


def _minhash_buckets(
    plays: DataFrame, sizes: DataFrame, width: int, n_bands: int
) -> DataFrame:
    """Assign each player (``member``) to one LSH bucket (``group``) per band.

    Similar players tend to share buckets. Each player's boards are first collected into slices to
    avoid exploding every play by band. Only players with multiple slices need a second aggregation,
    which holds one row per player and band.
    """
    slice_id = pmod(xxhash64("board"), ceil(col("size") / SLICE_SIZE))
    is_multi_slice = col("size") > SLICE_SIZE

    def explode_bands(members: DataFrame) -> DataFrame:
        return (
            plays.join(members, "member")
            .groupBy("member", slice_id)
            .agg(collect_list("board").alias("boards"))
            .withColumn("band", explode(sequence(lit(1), lit(n_bands))))
        )

    def minhash(n: int) -> Column:
        return array_min(
            transform("boards", lambda board: xxhash64(board, "band", lit(n)))
        )

    minhashes = [minhash(n) for n in range(width)]
    single_slice_buckets = explode_bands(sizes.filter(~is_multi_slice)).select(
        "member", xxhash64(*minhashes).alias("group")
    )
    return single_slice_buckets.unionByName(
        explode_bands(sizes.filter(is_multi_slice))
        .groupBy("member", "band")
        .agg(xxhash64(*map(F.min, minhashes)).alias("group"))
        .drop("band")
    )


def _find_similar_sets(
    plays: DataFrame, sizes: DataFrame, threshold: float, shape: tuple[int, int]
) -> DataFrame:
    """Find candidate ``(member, other)`` pairs with MinHash LSH and verify them with a join."""
    buckets = _minhash_buckets(plays, sizes, *shape)
    size_ratio = least("size", "other_size") / greatest("size", "other_size")
    candidates = (
        find_overlapping_pairs(materialize(buckets, "buckets"), 1)
        .drop("n_shared")
        .join(sizes, "member")
        .join(sizes.toDF("other", "other_size"), "other")
        .filter(size_ratio >= threshold)
    )
    return (
        materialize(candidates, "candidates")
        .join(plays, "member")
        .join(plays.toDF("other", "board"), ["other", "board"], "left_semi")
        .groupBy("member", "other", "size", "other_size")
        .agg(count("*").alias("n_shared"))
        .select(
            "member",
            "other",
            "n_shared",
            _jaccard("size", "other_size").alias("jaccard"),
        )
        .filter(col("jaccard") >= threshold)
    )


def find_similar_players(
    graph: PlayGraph,
    threshold: float = 0.7,
    min_boards: int = 20,
    false_negative_rate: float = 0.01,
    expected_players: int = 100_000,
) -> DataFrame:
    """Return player pairs whose sets of boards have a Jaccard similarity of at least ``threshold``.

    Reported similarities are exact. Pairs right at the threshold are missed at
    ``false_negative_rate``, more similar pairs less often, and identical sets never.
    ``choose_lsh_params`` minimizes cost for about ``expected_players`` players. The parameters
    don't depend on the data, so whether a pair is found never depends on other players.
    """
    plays = graph.plays.select("player_id", "board").toDF("member", "board")
    sets = materialize(
        find_identical_sets(plays.toDF("member", "group"), min_boards), "player-sets"
    )
    sizes = _representative_sets(sets)
    shape = choose_lsh_params(expected_players, threshold, false_negative_rate)
    similar_pairs = _find_similar_sets(
        plays.join(sizes, "member", "left_semi"), sizes, threshold, shape
    )
    duplicates = sets.filter(col("member") != col("original"))
    self_pairs = duplicates.select("original", "original", "size", lit(1.0))
    return _expand_duplicate_pairs(similar_pairs.union(self_pairs).distinct(), sets)


def _expand_duplicate_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand each pair of representatives into all pairs of their players with a salted join."""
    players = sets.select("original", "member")
    a, b = col("a"), col("b")
    salted_players = players.toDF("other", "b").withColumn(
        "salt", pmod(F.hash(b), lit(_NUM_SALT_BUCKETS))
    )
    return (
        pairs.join(players.toDF("member", "a"), "member")
        .withColumn("salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1))))
        .join(salted_players, ["other", "salt"])
        .filter((col("member") != col("other")) | (a < b))
        .withColumns({"player_a": least(a, b), "player_b": greatest(a, b)})
        .select("player_a", "player_b", "n_shared", "jaccard")
    )
