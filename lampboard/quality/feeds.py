"""Data quality checks for the leaderboard feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from lampboard.functions.missing import quoted_col, is_empty_cell
from lampboard.functions.results import hits_exceed, is_valid_lamp, score
from lampboard.operators.joins import semi_join, join_summary
from lampboard.operators.ordering import rank_within_key
from lampboard.operators.records import RECORD_KEY
from lampboard.parallel import run_concurrently
from lampboard.schemas import IDENTITY_COLUMNS, ITEM_KEY
from lampboard.storage import files
from lampboard.storage.scratch import materialize, write_table
from lampboard.storage.versions import VersionedFolder


def count_missing(df: DataFrame, placeholders: Sequence[str | int]) -> DataFrame:
    """Count rows, nulls and empty values per column, using both default and given ``placeholders``."""
    column_stats = (
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(quoted_col(field.name).isNull()).alias("n_null"),
            count_if(is_empty_cell(field)).alias("n_empty_default"),
            count_if(is_empty_cell(field, placeholders)).alias("n_empty_chosen"),
        )
        for field in df.schema
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def validation_errors() -> Column:
    """Return comma-separated error codes for an API feed row, or an empty string if it is valid."""
    pg = col("pg")
    gr = col("gr")
    notes = col("notes")
    rules = {
        "no_player": col("id").isNotNull(),
        "bad_clear": is_valid_lamp(col("clear")),
        "bad_count": (pg >= 0) & (gr >= 0) & (col("minbp") >= 0),
        "bad_notes": notes >= 1,
        "too_many_hits": ~hits_exceed(pg, gr, notes).eqNullSafe(True),
    }
    errors = (
        when(~condition.eqNullSafe(True), error_code)
        for error_code, condition in rules.items()
    )
    return concat_ws(",", *errors)


def validate_feed(api: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Split the API feed into ``accepted`` and ``quarantine`` tables and return both.

    Both are committed as a single version of ``output``, so together they always hold the full feed.
    """
    validated = api.withColumn("reasons", validation_errors())
    is_valid = col("reasons") == ""
    with VersionedFolder(api.sparkSession, output).new() as version:
        accepted, quarantine = run_concurrently(
            api.sparkSession,
            [
                lambda: write_table(
                    validated.filter(is_valid).drop("reasons"),
                    files.join(version, "accepted"),
                ),
                lambda: write_table(
                    validated.filter(~is_valid), files.join(version, "quarantine")
                ),
            ],
        )
    return accepted, quarantine


def _get_latest_fetch_times(
    feed: DataFrame, board_key: Sequence[str], output_col: str
) -> DataFrame:
    return feed.groupBy(*board_key).agg(F.max("fetched_at").alias(output_col))


def _get_best_fetch_results(
    fetches: DataFrame, feed: DataFrame, board_key: Sequence[str], output_col: str
) -> DataFrame:
    """Return each player's best ``clear`` and ``score`` per fetch as the struct ``output_col``."""
    best_result = struct(
        F.max("clear").alias("clear"), F.max(score(col("pg"), col("gr"))).alias("score")
    )
    return (
        join_summary(
            feed.filter(col("player_id").isNotNull()),
            fetches,
            [*board_key, "fetched_at"],
        )
        .groupBy(*fetches.drop("fetched_at").columns, "player_id")
        .agg(best_result.alias(output_col))
    )


def compare_feeds(lookup: DataFrame, api: DataFrame, detail: DataFrame) -> DataFrame:
    """Compare the latest fetches of each known hash that is present in both conformed feeds."""
    api_latest = lookup.join(
        _get_latest_fetch_times(api, ["item_hash"], "api_fetched_at"), "item_hash"
    )
    detail_latest = _get_latest_fetch_times(detail, ITEM_KEY, "detail_fetched_at")
    common_boards = materialize(
        join_summary(api_latest, detail_latest, ITEM_KEY), "covered"
    )
    api_fetches = common_boards.select(
        *IDENTITY_COLUMNS, col("api_fetched_at").alias("fetched_at")
    )
    detail_fetches = common_boards.select(
        *ITEM_KEY, col("detail_fetched_at").alias("fetched_at")
    )
    api_results = _get_best_fetch_results(api_fetches, api, ["item_hash"], "api")
    detail_results = _get_best_fetch_results(
        detail_fetches.distinct(), detail, ITEM_KEY, "detail"
    )

    in_both = col("detail").isNotNull()
    count_conditions = {
        "n_both": in_both,
        "n_api_only": ~in_both,
        "n_clear_differs": in_both & ~col("api.clear").eqNullSafe(col("detail.clear")),
        "n_score_differs": in_both & ~col("api.score").eqNullSafe(col("detail.score")),
    }
    counts = (
        api_results.join(detail_results, RECORD_KEY, "left")
        .groupBy("item_hash")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    detail_counts = detail_results.groupBy(*ITEM_KEY).agg(count("*").alias("n_detail"))
    return (
        join_summary(common_boards, detail_counts, ITEM_KEY, "left")
        .join(counts, "item_hash", "left")
        .fillna(0, [*count_conditions, "n_detail"])
        .select(
            "item_hash",
            *ITEM_KEY,
            "api_fetched_at",
            "detail_fetched_at",
            "n_both",
            "n_api_only",
            (col("n_detail") - col("n_both")).alias("n_detail_only"),
            "n_clear_differs",
            "n_score_differs",
        )
    )


def find_player_aliases(feed: DataFrame) -> DataFrame:
    """Rank the names of players with multiple names by frequency, with first and last seen times."""
    name_stats = (
        feed.filter(col("player_id").isNotNull() & (col("player_name") != ""))
        .groupBy("player_id", col("player_name").alias("name"))
        .agg(
            count("*").alias("n_rows"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    name_stats = materialize(name_stats, "names")
    renamed_players = name_stats.groupBy("player_id").count().filter(col("count") > 1)
    aliases = semi_join(name_stats, renamed_players, "player_id")
    return rank_within_key(
        aliases, ["player_id"], [desc("n_rows"), "name"], "name_rank"
    )
