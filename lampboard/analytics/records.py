"""Reports that join the record fact table to the dimensions of the published star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    sort_array,
    struct,
    when,
)

from lampboard.functions.results import possible_score
from lampboard.operators.joins import hint_hash_join, join_summary
from lampboard.operators.ordering import top_n_per_key
from lampboard.operators.records import RECORD_KEY
from lampboard.schemas import CHART, COURSE, ITEM_KEY


def denormalize_records(
    record: DataFrame, item: DataFrame, player: DataFrame, level: DataFrame
) -> DataFrame:
    """Enrich records with the item's title, note count and tables, player name and score rate.

    Listings are first aggregated into one array per item to avoid join fan-out. The array length is
    bounded by the size of the manifest. Items are joined last to keep their titles and arrays out
    of the record shuffles.
    """
    item_tables = level.groupBy(*ITEM_KEY).agg(
        sort_array(collect_set("table_name")).alias("tables")
    )
    item_details = item_tables.join(item, ITEM_KEY, "full")
    num_notes = col("num_notes")
    score_rate = when(num_notes >= 1, (col("pg") * 2.0 + col("gr")) / (num_notes * 2.0))
    with_player = join_summary(record, player, "player_id", "left")
    return join_summary(with_player, item_details, ITEM_KEY, "left").select(
        *record.columns,
        "title",
        "num_notes",
        "name",
        coalesce("tables", array()).alias("table_names"),
        score_rate.alias("score_rate"),
    )


def top_scores(
    record: DataFrame, item: DataFrame, player: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` players per item, using only scores valid for its repaired note count."""
    score = possible_score(col("pg"), col("gr"), col("num_notes"))
    hit_counts = record.select(*RECORD_KEY, "pg", "gr")
    best_scores = (
        join_summary(hit_counts, item.select(*ITEM_KEY, "num_notes"), ITEM_KEY)
        .filter(col("player_id").isNotNull() & score.isNotNull())
        .groupBy(*RECORD_KEY)
        .agg(F.max(score).alias("score"))
    )
    top_players = top_n_per_key(
        best_scores, ITEM_KEY, [desc("score"), "player_id"], top_k, "place"
    )
    return join_summary(
        top_players.join(item, ITEM_KEY), player, "player_id", "left"
    ).select(*ITEM_KEY, "place", "player_id", "score", "title", "name")


def player_profiles(plays: DataFrame, player: DataFrame, dan: DataFrame) -> DataFrame:
    """Return each player's play, pass and grade counts and passed item with the lowest pass rate.

    ``plays`` is the output of ``get_item_plays``.
    """
    passed = col("passed")
    item_type = col("item_type")
    pass_rates = plays.groupBy(*ITEM_KEY).agg(
        (count_if(passed) / count("*")).alias("rate")
    )
    activity = (
        join_summary(plays, hint_hash_join(pass_rates), ITEM_KEY)
        .groupBy("player_id")
        .agg(
            count_if(item_type == CHART).alias("n_charts"),
            count_if(item_type == COURSE).alias("n_courses"),
            count_if(passed).alias("n_passed"),
            F.min(when(passed, struct("rate", *ITEM_KEY))).alias("rarest"),
        )
    )
    grade_counts = dan.groupBy("player_id").agg(count("*").alias("n_grades"))
    count_cols = ["n_charts", "n_courses", "n_passed", "n_grades"]
    return (
        player.join(activity, "player_id", "left")
        .join(grade_counts, "player_id", "left")
        .fillna(0, count_cols)
        .select(
            "player_id",
            "name",
            *count_cols,
            col("rarest.item_type").alias("rarest_type"),
            col("rarest.item_id").alias("rarest_id"),
            col("rarest.rate").alias("rarest_rate"),
        )
    )
