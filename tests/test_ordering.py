"""Tests for row numbering and ranking across partitions."""

from random import Random

from pyspark.sql.functions import desc

from lampboard.analytics.rivals import build_matchups
from lampboard.operators.ordering import rank_within_key, with_position
from tests.helpers import to_sorted_tuples


def test_positions_are_contiguous_across_partitions(spark, many_partitions):
    numbered = with_position(spark.range(500).repartition(7), [desc("id")])
    assert to_sorted_tuples(numbered) == [(n, 499 - n) for n in range(500)]


def test_ranks_skewed_key_across_partitions(spark, many_partitions):
    sizes = {"a": 3, "hot": 400, "z": 1}
    rows = [(key, 2 * n) for key, size in sizes.items() for n in range(size)]
    df = spark.createDataFrame(rows, "key string, value long")
    assert to_sorted_tuples(rank_within_key(df, ["key"], ["value"])) == [
        (k, v, v // 2 + 1) for k, v in rows
    ]


def test_matchups_pair_neighbours_across_chunk_boundaries(spark, many_partitions):
    rng = Random(2)
    board_sizes = {"a": 40, "b": 1, "c": 9}
    rows = [
        (board, n, rng.randrange(6))
        for board, size in board_sizes.items()
        for n in range(size)
    ]
    expected = []
    for board in board_sizes:
        ranking = sorted((-score, player) for b, player, score in rows if b == board)
        for position, (score, player) in enumerate(ranking):
            next_ranked = ranking[position + 1 : position + 4]
            expected += [
                (player, rival, score == rival_score)
                for rival_score, rival in next_ranked
            ]

    rows.append(("a", 99, None))
    best_records = spark.createDataFrame(
        rows, "item_hash string, player_id long, score long"
    )
    assert to_sorted_tuples(
        build_matchups(best_records, reach=3, stretch_length=4)
    ) == sorted(expected)
