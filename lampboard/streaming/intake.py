"""Streaming jobs that monitor the collector itself."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructField, StructType

from lampboard.operators.catalog import API_ROUTE, DETAIL_ROUTE
from lampboard.operators.joins import range_partition, union_all
from lampboard.schemas import IDENTITY_COLUMNS, INTEGER
from lampboard.streaming.job import StreamJob
from lampboard.streaming.table import StreamTable, bucket_by_day, merge_latest_by_key

SESSION_GAP = timedelta(minutes=30)


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _period_start(timestamp_col: str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC period, regardless of the session time zone."""
    micros = unix_micros(timestamp_col)
    return timestamp_micros(micros - pmod(micros, lit(_to_micros(period))))


def _sum_duplicate_counts(rows: DataFrame) -> DataFrame:
    data_columns = [name for name in rows.columns if name not in ("copies", "batch_id")]
    return rows.groupBy(*data_columns).agg(F.sum("copies").alias("copies"))


class HourlyIntakeStream(StreamJob):
    """Count fetches, rows, duplicate rows and rows without a player, per feed and hour.

    Detecting arbitrarily late duplicates requires retaining every distinct row. The rows are
    stored in Parquet, partitioned by day, rather than in Spark's state store. Only the hours
    affected by a batch are recomputed.
    """

    name = "hourly_intake"
    _HOUR = ["feed", "hour_start"]

    @cached_property
    def rows(self) -> StreamTable:
        """Each distinct row with its occurrence count."""
        schema = StructType([*self._changes.schema, StructField("copies", INTEGER)])
        day_bucket = bucket_by_day("hour_start")
        return self._table(
            "rows", _sum_duplicate_counts, schema, bucket=day_bucket, clustered=True
        )

    @cached_property
    def hours(self) -> StreamTable:
        """The counts per feed and hour."""
        schema = (
            "feed string, hour_start timestamp,"
            " n_rows long, n_fetches long, n_repeats long, n_no_player long"
        )
        return self._table("hours", merge_latest_by_key(*self._HOUR), schema)

    def changes(self) -> DataFrame:
        api_df = self._landed("api_rankings").withColumn("feed", lit(API_ROUTE))
        detail_df = self._landed("detail_rankings").withColumn(
            "feed", lit(DETAIL_ROUTE)
        )
        feeds_df = union_all(
            [api_df, detail_df.withColumnRenamed("clear", "clear_label")]
        )
        return feeds_df.withColumn(
            "hour_start", _period_start("fetched_at", timedelta(hours=1))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # A single shuffle co-locates duplicate rows and clusters the data by fetch and by day.
        partitioned_df = range_partition(
            batch_df, "fetched_at", *IDENTITY_COLUMNS, "id", "pg", "gr"
        )
        distinct_df = _sum_duplicate_counts(partitioned_df.withColumn("copies", lit(1)))
        copies = col("copies")
        counts_df = (
            self.rows.apply_to_groups(distinct_df, batch_id, self._HOUR)
            .groupBy(*self._HOUR, *IDENTITY_COLUMNS, "fetched_at")
            .agg(
                F.sum(copies).alias("n_rows"),
                F.sum(copies - 1).alias("n_repeats"),
                F.sum(when(col("id").isNull(), copies).otherwise(0)).alias(
                    "n_no_player"
                ),
            )
            .groupBy(*self._HOUR)
            .agg(
                count("*").alias("n_fetches"),
                *(
                    F.sum(name).alias(name)
                    for name in ("n_rows", "n_repeats", "n_no_player")
                ),
            )
        )
        self.hours.apply(counts_df, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class CrawlSessionStream(StreamJob):
    """Sessionize the collector's fetches, splitting on gaps longer than ``SESSION_GAP``.

    A session window over all boards would put every row under a single key. Instead, fetches are
    pre-aggregated into time slots of length ``SESSION_GAP``. A slot cannot span two sessions, so
    only whole slots need to be sessionized, and their number depends on the time range rather
    than the data volume.
    """

    name = "crawl_sessions"

    @cached_property
    def fetches(self) -> StreamTable:
        """The row count and time slot of each fetch."""
        merge_fn = merge_latest_by_key("item_hash", "fetched_at")
        return self._table("fetches", merge_fn, bucket=bucket_by_day("slot"))

    @cached_property
    def slots(self) -> StreamTable:
        """The first and last fetch timestamps and the totals for each time slot."""
        schema = "slot timestamp, started_at timestamp, ended_at timestamp, n_fetches long, n_rows long"
        return self._table("slots", merge_latest_by_key("slot"), schema)

    def changes(self) -> DataFrame:
        row_counts_df = self._api_feed().groupBy("item_hash", "fetched_at").count()
        return row_counts_df.withColumn(
            "slot", _period_start("fetched_at", SESSION_GAP)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_df = (
            self.fetches.apply_to_groups(batch_df, batch_id, ["slot"])
            .groupBy("slot")
            .agg(
                F.min("fetched_at").alias("started_at"),
                F.max("fetched_at").alias("ended_at"),
                count("*").alias("n_fetches"),
                F.sum("count").alias("n_rows"),
            )
        )
        self.slots.apply(totals_df, batch_id)

    def result(self) -> DataFrame:
        slot_window = Window.orderBy("slot")
        gap = unix_micros("started_at") - unix_micros(lag("ended_at").over(slot_window))
        return (
            self.slots.read()
            .withColumn("resumes", gap > _to_micros(SESSION_GAP))
            .withColumn("session", count_if("resumes").over(slot_window))
            .groupBy("session")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("n_fetches").alias("n_fetches"),
                F.sum("n_rows").alias("n_rows"),
            )
            .drop("session")
        )
