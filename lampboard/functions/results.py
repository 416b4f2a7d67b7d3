"""Column expressions for leaderboard rows: lamps, scores and note counts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    count_if,
    desc_nulls_last,
    greatest,
    least,
    lit,
    shiftright,
    try_add,
    try_multiply,
    when,
)

# Lamp names keyed by ``clear`` code.
LAMPS = {1: "failed", 2: "easy", 3: "normal", 4: "hard", 5: "fullcombo"}
LOWEST_LAMP, PASSING_LAMP, HIGHEST_LAMP = 1, 3, 5

# The detail feed's labels, from worst to best. A label's index is its code.
CLEAR_LABELS = ("NOPLAY", "FAILED", "EASY", "NORMAL", "HARD", "FULLCOMBO", "PERFECT")


def clear_code(label: Column, labels: Sequence[str] = CLEAR_LABELS) -> Column:
    """Return the index of ``label`` in ``labels``, clamped to the lamp range; failed if unknown."""
    position = array_position(lit(list(labels)), label) - 1
    return least(greatest(position, lit(LOWEST_LAMP)), lit(HIGHEST_LAMP))


def notes_from_max_score(max_score: Column) -> Column:
    """Halve the maximum score, rounding down. A bit shift avoids floating-point precision loss."""
    return shiftright(max_score, 1)


def is_pass(clear: Column) -> Column:
    """Return whether a ``clear`` code counts as a pass. An easy clear does not."""
    return clear >= PASSING_LAMP


def is_valid_lamp(clear: Column) -> Column:
    """Return whether a ``clear`` code is one that the game can award."""
    return clear.between(LOWEST_LAMP, HIGHEST_LAMP)


def lamp_counts(lamp: Column) -> list[Column]:
    """Return one row-count aggregate per lamp, aliased ``n_failed`` to ``n_fullcombo``."""
    return [count_if(lamp == code).alias(f"n_{name}") for code, name in LAMPS.items()]


def score(pg: Column, gr: Column) -> Column:
    """Compute the score as two points per perfect hit and one per near hit; null on overflow."""
    return try_add(try_multiply(pg, lit(2)), gr)


def hits_exceed(pg: Column, gr: Column, notes: Column) -> Column:
    """Return whether ``pg + gr`` exceeds ``notes``; null if any input is null. Overflow-safe."""
    hits = try_add(pg, gr)
    overflowed = hits.isNull() & gr.isNotNull() & notes.isNotNull()
    return when(overflowed, pg > 0).otherwise(hits > notes)


def possible_score(pg: Column, gr: Column, notes: Column) -> Column:
    """Return the score, or null if the hit counts are missing, negative or exceed ``notes``."""
    return when((pg >= 0) & (gr >= 0) & (try_add(pg, gr) <= notes), score(pg, gr))


def best_result_order() -> list[Column]:
    """Return sort keys that rank a player's results by lamp, then hits, then fewest misses."""
    return [
        desc_nulls_last("clear"),
        desc_nulls_last("pg"),
        desc_nulls_last("gr"),
        asc_nulls_last("minbp"),
    ]
