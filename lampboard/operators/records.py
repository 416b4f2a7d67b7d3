"""Aggregate and deduplicate leaderboard rows to one row per board and player."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from lampboard.functions.missing import all_not_null
from lampboard.functions.results import (
    best_result_order,
    is_valid_lamp,
    is_pass,
    possible_score,
)
from lampboard.operators.joins import range_partition
from lampboard.operators.ordering import first_per_key
from lampboard.schemas import ITEM_KEY, RESULT_COLUMNS

BOARD_PLAYER_KEY = ["item_hash", "player_id"]
RECORD_KEY = [*ITEM_KEY, "player_id"]

_BEST_AGGREGATES = {"lamp": F.max, "score": F.max, "minbp": F.min, "last_seen": F.max}


def _drop_null_players(df: DataFrame) -> DataFrame:
    return df.filter(col("player_id").isNotNull())


def get_board_plays(api_df: DataFrame) -> DataFrame:
    """Return the distinct (board, player) pairs in the conformed API feed."""
    return _drop_null_players(api_df).select(*BOARD_PLAYER_KEY).distinct()


def get_item_plays(records: DataFrame) -> DataFrame:
    """Return one row per item and player, with ``passed`` set if any of their rows is a pass."""
    passed = coalesce(is_pass(F.max("clear")), lit(False))
    return (
        records.filter(all_not_null(*RECORD_KEY))
        .groupBy(*RECORD_KEY)
        .agg(passed.alias("passed"))
    )


def get_best_item_lamps(records: DataFrame) -> DataFrame:
    """Return the best ``lamp`` per item and player, excluding rows with an invalid lamp."""
    valid_df = records.filter(all_not_null(*RECORD_KEY)).filter(
        is_valid_lamp(col("clear"))
    )
    return valid_df.groupBy(*RECORD_KEY).agg(F.max("clear").alias("lamp"))


def nullify_invalid_results(api_df: DataFrame) -> DataFrame:
    """Select the lamp, score and miss count of each player row, setting invalid values to null."""
    clear, minbp = col("clear"), col("minbp")
    return _drop_null_players(api_df).select(
        *BOARD_PLAYER_KEY,
        when(is_valid_lamp(clear), clear).alias("lamp"),
        possible_score(col("pg"), col("gr"), col("num_notes")).alias("score"),
        when(minbp >= 0, minbp).alias("minbp"),
        col("fetched_at").alias("last_seen"),
    )


def merge_best(results: DataFrame) -> DataFrame:
    """Aggregate ``nullify_invalid_results`` rows, or earlier merges, to best values per record."""
    return results.groupBy(*BOARD_PLAYER_KEY).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in _BEST_AGGREGATES.items())
    )


def best_records(api_df: DataFrame, partition_by_board: bool = False) -> DataFrame:
    """Return each player's best lamp, score and miss count per board of the conformed API feed.

    Invalid values are ignored per column, so the three may come from different rows. Jobs that
    write or reshuffle the result should set ``partition_by_board`` to apply ``range_partition``.

    A record has one row per fetch, and those rows are rarely in the same input partition, so a
    map-side aggregate would buffer a task's entire input. Instead, the rows are shuffled
    unaggregated and reduced by a window with a single sort.
    """
    results = nullify_invalid_results(api_df)
    record_window = Window.partitionBy(*BOARD_PLAYER_KEY).orderBy("player_id")
    unbounded_window = record_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    best_df = (
        range_partition(results, *BOARD_PLAYER_KEY) if partition_by_board else results
    ).select(
        *BOARD_PLAYER_KEY,
        *(
            agg_fn(name).over(unbounded_window).alias(name)
            for name, agg_fn in _BEST_AGGREGATES.items()
        ),
        row_number().over(record_window).alias("place"),
    )
    return best_df.filter(col("place") == 1).drop("place")


def build_record_history(api_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, each version valid from its first fetch until the next version.

    Each window partition holds only one row per fetch for a single player and board.
    """
    observations = first_per_key(
        _drop_null_players(api_df),
        [*BOARD_PLAYER_KEY, "fetched_at"],
        best_result_order(),
    )
    latest_first = Window.partitionBy(*BOARD_PLAYER_KEY).orderBy(desc("fetched_at"))
    result = struct(*RESULT_COLUMNS)
    versions = observations.withColumns(
        {
            "changed": ~result.eqNullSafe(lead(result).over(latest_first)),
            "remaining": row_number().over(latest_first).cast("long"),
        }
    ).filter("changed")
    return versions.select(
        *BOARD_PLAYER_KEY,
        col("fetched_at").alias("valid_from"),
        lag("fetched_at").over(latest_first).alias("valid_to"),
        *RESULT_COLUMNS,
        (col("remaining") - lag("remaining", 1, 0).over(latest_first)).alias(
            "n_fetches"
        ),
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the best row per item and player. Rows with a null key column are dropped.

    Duplicate keys are rare, so rows are sorted only after the shuffle, when tasks are balanced.
    """
    valid_df = records.filter(all_not_null(*RECORD_KEY)).select(
        *RECORD_KEY, *RESULT_COLUMNS
    )
    return first_per_key(
        valid_df.repartition(*RECORD_KEY), RECORD_KEY, best_result_order()
    )


def upsert_records(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into ``target``. Both must be outputs of ``deduplicate_records``.

    The source takes precedence, even with a worse result. ``action`` is ``inserted``, ``updated``,
    ``unchanged``, or ``retained`` for a record that is missing from the source.
    """
    result = struct(*RESULT_COLUMNS)
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        target.select(*RECORD_KEY, result.alias("old"))
        .join(source.select(*RECORD_KEY, result.alias("new")), RECORD_KEY, "full")
        .select(*RECORD_KEY, coalesce(new, old).alias("result"), action.alias("action"))
        .select(*RECORD_KEY, "result.*", "action")
    )
