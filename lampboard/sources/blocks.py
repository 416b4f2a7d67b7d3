"""Read a large text file in parallel when its records may span block boundaries.

Spark splits the file into blocks, and each block into segments at a separator. Whether a separator
ends a record depends on all preceding text. Each block is therefore summarized independently, a
prefix scan over the summaries (one row per block) gives each block's initial state, and each block
is then parsed from that state.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from lampboard.storage import files
from lampboard.storage.scratch import materialize

BLOCK_KEY = ["file", "block"]


def block_window() -> WindowSpec:
    """Return a window over the ordered segments of each block."""
    return Window.partitionBy(*BLOCK_KEY).orderBy("piece")


def file_window() -> WindowSpec:
    """Return a window over the ordered blocks of each file. Use only with one row per block."""
    return Window.partitionBy("file").orderBy("block")


def sum_preceding(value: Column, window: WindowSpec) -> Column:
    """Return the running sum of ``value`` over ``window``, excluding the current row."""
    return F.sum(value).over(window) - value


def concat_segments(separator: str) -> Column:
    """Return an aggregate that joins a group's segment ``text`` by ``separator`` in file order."""
    return array_join(
        sort_array(collect_list(struct("piece", "text")))["text"], separator
    )


def read_segments(
    spark: SparkSession,
    paths: Sequence[str],
    separator: str,
    **derived_columns: Callable[[Column], Column],
) -> DataFrame:
    """Split files at ``separator`` and return each segment's ``text`` and ``derived_columns``.

    ``piece`` is the zero-based index of a segment within its ``file``. Segments are materialized
    once and are not shuffled.
    """
    scanned = spark.read.text(
        list(map(files.literal, paths)), lineSep=separator
    ).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("arrival"),
        col("value").alias("text"),
        *(derive(col("value")).alias(name) for name, derive in derived_columns.items()),
    )
    segments = materialize(scanned, "pieces")
    blocks = segments.groupBy(*BLOCK_KEY).agg(
        F.min("arrival").alias("first"), count("*").alias("n")
    )
    offset = sum_preceding(col("n"), file_window()) - col("first")
    return (
        segments.join(
            materialize(blocks.select(*BLOCK_KEY, offset.alias("shift")), "blocks"),
            BLOCK_KEY,
        )
        .withColumn("piece", col("arrival") + col("shift"))
        .drop("arrival", "shift")
    )
