"""Audits of the published tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    max_by,
    min_by,
    when,
)

from lampboard.functions.missing import none_null
from lampboard.functions.results import hits_exceed
from lampboard.operators.joins import as_lookup, join_summary, union_all
from lampboard.operators.ordering import top_per_key
from lampboard.operators.votes import count_votes
from lampboard.schemas import ITEM_KEY


def note_count_disputes(votes: DataFrame) -> DataFrame:
    """The two leading note counts of each item whose ``note_votes`` disagree.

    A strong runner-up means that the item circulates in two versions, not that a row is garbled.
    """
    cast = votes.filter(none_null(*ITEM_KEY, "num_notes"))
    turnout = (
        cast.groupBy(*ITEM_KEY)
        .agg(F.sum("votes").alias("n_votes"), count("*").alias("n_values"))
        .filter(col("n_values") > 1)
    )
    leaders = (
        top_per_key(cast, ITEM_KEY, [desc("votes"), "num_notes"], 2)
        .groupBy(*ITEM_KEY)
        .agg(
            min_by("num_notes", "rank").alias("num_notes"),
            F.max("votes").alias("winner_votes"),
            max_by("num_notes", "rank").alias("runner_up"),
            F.min("votes").alias("runner_up_votes"),
        )
    )
    return leaders.join(turnout, ITEM_KEY)


def warehouse_integrity(
    record: DataFrame, level: DataFrame, item: DataFrame
) -> DataFrame:
    """Count, per ``finding`` and item, the rows that break what a reader of the star expects.

    Players are counted apart from the join by item, so no task holds all players of a hot item.
    """
    published = item.select(*ITEM_KEY, "num_notes", lit(True).alias("published"))
    orphan = col("published").isNull()
    player = col("player_id")
    rows = count("*")
    too_many_hits = hits_exceed(col("pg"), col("gr"), col("num_notes"))
    in_records = (
        join_summary(
            record.select(*ITEM_KEY, "pg", "gr"), as_lookup(published), ITEM_KEY, "left"
        )
        .groupBy(*ITEM_KEY)
        .agg(
            count_if(orphan).alias("record_without_item"),
            count_if(too_many_hits).alias("hits_above_notes"),
        )
    )
    in_players = (
        count_votes(record, ITEM_KEY, "player_id")
        .groupBy(*ITEM_KEY)
        .agg(
            F.sum(when(player.isNull(), col("votes"))).alias("record_without_player"),
            F.sum(when(player.isNotNull(), col("votes") - 1)).alias("repeated_record"),
        )
    )
    in_levels = (
        join_summary(level, published, ITEM_KEY, "left")
        .groupBy(*ITEM_KEY)
        .agg(
            count_if(orphan).alias("level_without_item"),
            (rows - count_distinct("table_name")).alias("repeated_level"),
        )
    )
    findings = union_all(
        counts.unpivot(ITEM_KEY, None, "finding", "n")
        for counts in (in_records, in_players, in_levels)
    )
    return findings.filter(col("n") > 0).select("finding", *ITEM_KEY, "n")


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that two tables hold unequally often, with the ``change`` in their number.

    Unlike ``exceptAll`` in both directions, this needs one shuffle and keeps copies as one row.
    """
    signed = old.withColumn("change", lit(-1)).unionByName(
        new.withColumn("change", lit(1))
    )
    balance = signed.groupBy(*old.columns).agg(F.sum("change").alias("change"))
    return balance.filter(col("change") != 0)


def release_changes(
    old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]
) -> DataFrame:
    """The ``changed_rows`` of each table of two releases; ``output`` names the table."""
    return union_all(
        changed_rows(table, new[name]).select(
            lit(name).alias("output"), "change", *table.columns
        )
        for name, table in old.items()
    )
