"""Majority voting to resolve denormalized feed attributes that are occasionally corrupted.

Votes are counted per value before a winner is picked. Both steps aggregate map-side and can spill
to disk, so neither a hot key nor a key with many distinct values has to fit in memory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, zeroifnull


def count_votes(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the rows for each key and value as ``votes``."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("votes"))


def majority_vote(
    vote_counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each key's most frequent value, its ``winner_votes`` and the key's total ``n_votes``.

    Ties go to the smallest value. Nulls aren't counted, but a key with only nulls keeps its row.
    """
    votes = when(col(value_col).isNotNull(), col("votes"))
    sort_key = when(votes.isNotNull(), struct((-votes).alias("behind"), value_col))
    return (
        vote_counts.groupBy(*keys)
        .agg(F.min(sort_key).alias("winner"), F.sum(votes).alias("n_votes"))
        .select(
            *keys,
            col("winner")[value_col].alias(value_col),
            zeroifnull(-col("winner.behind")).alias("winner_votes"),
            zeroifnull("n_votes").alias("n_votes"),
        )
    )
