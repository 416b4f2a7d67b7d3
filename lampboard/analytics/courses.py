"""Reports on courses, which are sequences of charts played back to back."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, length, lit, sequence, substring

from lampboard.functions.results import is_valid_lamp, is_pass
from lampboard.operators.records import get_board_plays
from lampboard.schemas import COURSE

# A course's hash is a header followed by its charts' hashes, all of this length.
CHART_HASH_LENGTH = 32


def explode_course_stages(lookup: DataFrame) -> DataFrame:
    """Explode each course in the lookup feed into one row per stage, numbered from 1."""
    hash_length = length("item_hash")
    stage_no = col("stage_no")
    is_course = (col("item_type") == COURSE) & (hash_length % CHART_HASH_LENGTH == 0)
    n_stages = (hash_length / CHART_HASH_LENGTH).cast("int") - 1
    stage_hash = substring(
        "item_hash", stage_no * CHART_HASH_LENGTH + 1, CHART_HASH_LENGTH
    )
    return (
        lookup.filter(is_course & (n_stages > 0))
        .withColumn("stage_no", explode(sequence(lit(1), n_stages)))
        .select(
            col("item_hash").alias("course_hash"),
            stage_no.cast("long"),
            col("item_id").alias("course_id"),
            stage_hash.alias("stage_hash"),
        )
    )


def course_stages(lookup: DataFrame, api_feed: DataFrame) -> DataFrame:
    """Count, per stage, the players who passed the course and those who also passed its chart.

    A pass in any fetch of the conformed ``api_feed`` counts.
    """
    stages = explode_course_stages(lookup)
    passes = get_board_plays(
        api_feed.filter(is_valid_lamp(col("clear")) & is_pass(col("clear")))
    )
    course_passes = passes.filter(length("item_hash") > CHART_HASH_LENGTH)
    stage_passes = passes.toDF("stage_hash", "player_id").withColumn("alone", lit(True))
    pass_counts = (
        course_passes.toDF("course_hash", "player_id")
        .join(stages, "course_hash")
        .join(stage_passes, ["stage_hash", "player_id"], "left")
        .groupBy("course_hash", "stage_no")
        .agg(count("*").alias("n_course_passed"), count("alone").alias("n_both_passed"))
    )
    charts = lookup.select("item_hash", "item_id").toDF("stage_hash", "stage_id")
    count_cols = ["n_course_passed", "n_both_passed"]
    return (
        stages.join(charts, "stage_hash", "left")
        .join(pass_counts, ["course_hash", "stage_no"], "left")
        .fillna(0, count_cols)
        .select(*stages.columns, "stage_id", *count_cols)
    )
