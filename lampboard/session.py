"""Spark session configuration that the jobs rely on."""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # One leaderboard can make up a large share of a feed, which skews joins. Unless forced, AQE
    # only splits skewed partitions when doing so adds no extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A compressed leaderboard row takes about ten bytes. With the defaults, every task would get
    # at least 100,000 to 400,000 rows, even when cores are idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "512k",
    # The same row takes about 400 bytes in a task's sort buffers and hash tables. The defaults
    # would coalesce partitions to six million rows and leave a 25-million-row leaderboard unsplit.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # A scan task that aggregates by leaderboard and player keeps nearly every input row in memory.
    "spark.sql.files.maxPartitionBytes": "16m",
}

STARTUP_DEFAULTS = {
    # Capturing the Python call site of every expression slows down building large query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One run generates more classes than the default codegen cache holds, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # The default INT96 encoding has no statistics, so timestamp filters could not skip any files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}

# About six million leaderboard rows, which a task can sort with little or no spilling.
LANDED_BYTES_PER_PARTITION = 64 * 2**20
# Above this limit, the overhead of tracking shuffle blocks outweighs the cost of spilling.
MAX_PARTITIONS = 100_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = RUNTIME_DEFAULTS
) -> None:
    """Apply each setting in ``defaults`` that is not already set explicitly on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set the config ``key`` to ``value`` within a ``with`` block and restore it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def size_setting(spark: SparkSession, key: str) -> int:
    """Return the value of the size config ``key``, such as ``10MB``, in bytes."""
    number, unit = re.search(r"(-?\d+)([kmgtp]?)", spark.conf.get(key).lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def scale_shuffle_partitions(
    spark: SparkSession, get_input_bytes: Callable[[], int]
) -> None:
    """Increase the shuffle partition count to fit the input size, unless it was set explicitly."""
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        num_partitions = min(
            get_input_bytes() // LANDED_BYTES_PER_PARTITION, MAX_PARTITIONS
        )
        if num_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)):
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, num_partitions)


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_DEFAULTS, **(settings or {})}).getOrCreate()
    apply_defaults(spark)
    return spark
