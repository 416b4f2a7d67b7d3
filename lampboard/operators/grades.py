"""Player grades. A grade table has ordered integer levels, and passing an item earns its level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, raise_error

from lampboard.functions.levels import integer_level
from lampboard.functions.results import is_pass
from lampboard.schemas import ITEM_KEY

GRADE_KEY = ["player_id", "dan_name"]


def get_grade_tables(manifest: DataFrame) -> DataFrame:
    """Return each grade table's ``dan_name`` and first ``is_dan`` entry position (``dan_ord``)."""
    entries_by_table = manifest.filter("is_dan").groupBy(col("name").alias("dan_name"))
    return entries_by_table.agg(F.min("src_ord").alias("dan_ord"))


def grade_levels(levels: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the listings of grade tables, with integer levels parsed into ``dan``."""
    grade_tables = manifest.filter("is_dan").select(col("name").alias("dan_name"))
    return (
        levels.withColumnRenamed("table_name", "dan_name")
        .join(grade_tables, "dan_name", "left_semi")
        .withColumn("dan", integer_level(col("level")))
    )


def filter_passes(records: DataFrame) -> DataFrame:
    """Return the passing records that have a non-null ``player_id``."""
    return records.filter(col("player_id").isNotNull() & is_pass(col("clear")))


def join_passes_to_grades(records: DataFrame, grade_levels: DataFrame) -> DataFrame:
    """Join each passing record to every distinct level of its item in ``grade_levels``."""
    item_grades = grade_levels.select(*ITEM_KEY, "dan_name", "level", "dan").distinct()
    return filter_passes(records).join(item_grades, ITEM_KEY)


def compute_player_grades(
    records: DataFrame, grade_levels: DataFrame, strict: bool = False
) -> DataFrame:
    """Return each player's highest passed level per grade table. Lower levels need not be passed.

    Non-integer levels are skipped. In ``strict`` mode they fail the job instead, but only if a
    player passed the item, since they cannot affect a grade otherwise.
    """
    dan = col("dan")
    if strict:
        error_message = format_string(
            "Grade table '%s' gives the passed %s %s the level '%s', which is not an integer",
            "dan_name",
            *ITEM_KEY,
            "level",
        )
        dan = coalesce(dan, raise_error(error_message))
    else:
        grade_levels = grade_levels.filter(dan.isNotNull())
    return (
        join_passes_to_grades(records, grade_levels)
        .groupBy(*GRADE_KEY)
        .agg(F.max(dan).alias("dan"))
    )
