"""Streaming jobs that track player results."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    exists,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from lampboard.functions.results import LAMPS, is_valid_lamp
from lampboard.operators.grades import GRADE_KEY, filter_passes
from lampboard.operators.joins import filter_by_keys
from lampboard.operators.ordering import first_per_key
from lampboard.operators.rankings import (
    BOARD_KEY,
    FETCH_KEY,
    map_items_to_boards,
    get_latest_fetches,
)
from lampboard.operators.records import (
    BOARD_PLAYER_KEY,
    best_records,
    merge_best,
    nullify_invalid_results,
)
from lampboard.schemas import ITEM_KEY, PUBLISHED_SCHEMAS, RESULT_COLUMNS, TIME
from lampboard.streaming.job import StreamJob
from lampboard.streaming.table import StreamTable, merge_latest_by_key


class RecordStream(StreamJob):
    """Maintain the record table, replacing an item's entire leaderboard on each newer fetch.

    Rows are stored with their fetch timestamp, so a fetch split across batches is combined and a
    late-arriving older fetch has no effect. The item list is fixed when the job first runs.
    """

    name = "records"

    @cached_property
    def table(self) -> StreamTable:
        """The records with their fetch timestamps."""
        schema = StructType(
            [*PUBLISHED_SCHEMAS["record"], StructField("fetched_at", TIME)]
        )
        return self._table("table", _filter_latest_fetch_per_item, schema)

    def fixed_tables(self) -> dict[str, Callable[[], DataFrame]]:
        return {"items": lambda: self.plan.items}

    def changes(self) -> DataFrame:
        return self._both_feeds().select(*FETCH_KEY, "player_id", *RESULT_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        fetches_df = get_latest_fetches(self.fixed["items"], batch_df).dropna(
            subset="fetched_at"
        )
        self.table.apply(
            batch_df.join(self._keep_for_batch(fetches_df), FETCH_KEY), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("fetched_at")


def _filter_latest_fetch_per_item(rows: DataFrame) -> DataFrame:
    latest_df = rows.groupBy(*ITEM_KEY).agg(F.max("fetched_at").alias("fetched_at"))
    return filter_by_keys(rows, latest_df)


class BestRecordStream(StreamJob):
    """Maintain each player's best lamp, score and miss count per board.

    The aggregation is associative, so the table can merge the per-batch results itself and
    Spark does not need a second copy of every record in its state store.
    """

    name = "best_records"

    @cached_property
    def table(self) -> StreamTable:
        """The best record per board and player."""
        return self._table(
            "table", merge_best, nullify_invalid_results(self._changes).schema
        )

    def changes(self) -> DataFrame:
        return self._api_feed().drop("player_name")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.apply(best_records(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class GradeStream(StreamJob):
    """Track each player's highest grades and when they were first seen, using passes in any fetch.

    The grade tables are fixed when the job first runs.
    """

    name = "player_grades"

    @cached_property
    def table(self) -> StreamTable:
        """The highest grades with their first-seen timestamps."""
        schema = StructType(
            [*PUBLISHED_SCHEMAS["dan"], StructField("first_seen", TIME)]
        )
        return self._table("table", _get_highest_grades, schema)

    def fixed_tables(self) -> dict[str, Callable[[], DataFrame]]:
        return {"graded_boards": self._graded_boards}

    def changes(self) -> DataFrame:
        passes_df = filter_passes(self._both_feeds())
        return passes_df.select(
            *BOARD_KEY, "player_id", col("fetched_at").alias("first_seen")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        grades_df = batch_df.join(self.fixed["graded_boards"], BOARD_KEY)
        self.table.apply(_get_highest_grades(grades_df), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()

    def _graded_boards(self) -> DataFrame:
        valid_grades_df = self.plan.graded.filter(col("dan").isNotNull())
        boards_df = map_items_to_boards(self.plan.graded_items).join(
            valid_grades_df, ITEM_KEY
        )
        return boards_df.select(*BOARD_KEY, "dan_name", "dan").distinct()


def _get_highest_grades(earned: DataFrame) -> DataFrame:
    return first_per_key(earned, GRADE_KEY, [desc("dan"), "first_seen"])


class LampUpgradeStream(StreamJob):
    """Find the fetches in which a player's lamp on a board exceeded their previous best.

    This needs only the first-seen timestamp of each of the five lamps, not the full history. A
    record's upgrades are stored as one row, so a late-arriving fetch can also retract an upgrade.
    """

    name = "lamp_upgrades"

    @cached_property
    def table(self) -> StreamTable:
        """The array of upgrades per board and player."""
        return self._table("table", merge_latest_by_key(*BOARD_PLAYER_KEY))

    def changes(self) -> DataFrame:
        return (
            self._api_feed()
            .filter(col("player_id").isNotNull() & is_valid_lamp(col("clear")))
            .groupBy(*BOARD_PLAYER_KEY)
            .agg(_first_seen_per_lamp().alias("seen"))
            .filter(size("seen") > 1)
            .withColumn("bests", _filter_running_bests(col("seen")))
            .select(
                *BOARD_PLAYER_KEY, _to_lamp_upgrades(col("bests")).alias("upgrades")
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.apply(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().select(*BOARD_PLAYER_KEY, inline("upgrades"))


def _first_seen_per_lamp() -> Column:
    """Aggregate each observed ``lamp`` and its first timestamp (``at``), in ascending lamp order."""
    first_seen = (
        struct(
            lit(lamp).cast("long").alias("lamp"),
            F.min(when(col("clear") == lamp, col("fetched_at"))).alias("at"),
        )
        for lamp in LAMPS
    )
    return F.filter(array(*first_seen), lambda entry: entry.at.isNotNull())


def _filter_running_bests(first_seen: Column) -> Column:
    def is_running_best(entry: Column) -> Column:
        return ~exists(
            first_seen, lambda other: (other.lamp > entry.lamp) & (other.at <= entry.at)
        )

    return F.filter(first_seen, is_running_best)


def _to_lamp_upgrades(running_bests: Column) -> Column:
    return transform(
        F.slice(running_bests, 2, len(LAMPS)),
        lambda best, prev_index: struct(
            best.at.alias("fetched_at"),
            get(running_bests, prev_index).lamp.alias("old_lamp"),
            best.lamp.alias("new_lamp"),
        ),
    )
