"""Queries that run a streaming job over all available data and then stop it."""

from pyspark.sql import DataFrame, SparkSession

from lampboard.plans.settings import RunSettings
from lampboard.streaming.hash_map import HashMapStream
from lampboard.streaming.intake import CrawlSessionStream, HourlyIntakeStream
from lampboard.streaming.job import StreamJob
from lampboard.streaming.records import (
    BestRecordStream,
    GradeStream,
    LampUpgradeStream,
    RecordStream,
)
from lampboard.streaming.votes import NoteCountStream, PlayerNameStream


def _run_stream_job(
    job: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job(spark, RunSettings.ad_hoc(spark, data_dir)).catch_up()


def stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the record table from both feeds.

    The final result matches ``record_table``, without a full refresh after each nightly crawl.
    """
    return _run_stream_job(RecordStream, spark, data_dir)


def stream_best_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each player's best results per leaderboard from the API feed.

    The final result matches ``best_records``, even if fetches arrive out of order.
    """
    return _run_stream_job(BestRecordStream, spark, data_dir)


def stream_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each player's most frequent name across both feeds.

    Unlike ``player_table``, this counts every fetch of every leaderboard, including unlisted ones.
    """
    return _run_stream_job(PlayerNameStream, spark, data_dir)


def stream_note_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each leaderboard's most frequent note count, counting each player once per value.

    Refetching a leaderboard therefore doesn't add weight to an incorrect value.
    """
    return _run_stream_job(NoteCountStream, spark, data_dir)


def stream_player_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each player's highest grade across all fetches and when it was first seen.

    Unlike ``player_grades``, this retains a grade after its pass is removed from the leaderboard.
    """
    return _run_stream_job(GradeStream, spark, data_dir)


def stream_hash_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the hashes of all downloaded tables to the stored map, including unresolved ones.

    Hashes are registered on arrival, so a table needs no lookups when it is added to the manifest.
    """
    return _run_stream_job(HashMapStream, spark, data_dir)


def stream_lamp_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the fetches in which players improved their lamps.

    Fetches are ordered by event time, not arrival, so late data can change or retract an upgrade.
    """
    return _run_stream_job(LampUpgradeStream, spark, data_dir)


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches, rows and duplicates per feed and hour.

    A drop in fetches or a spike in duplicates indicates a problem with the collector.
    """
    return _run_stream_job(HourlyIntakeStream, spark, data_dir)


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group fetches into sessions of continuous collector activity.

    A gap of over 30 minutes ends a session, so multiple sessions in one night mean the crawl was
    interrupted.
    """
    return _run_stream_job(CrawlSessionStream, spark, data_dir)
