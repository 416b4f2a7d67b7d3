"""Reports on player grades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lampboard.operators.grades import GRADE_KEY, join_passes_to_grades
from lampboard.schemas import ITEM_KEY

_GRADE_KEY = ["dan_name", "dan"]


def grade_changes(old_grades: DataFrame, new_grades: DataFrame) -> DataFrame:
    """Diff two grade snapshots, labelling changes ``new``, ``lost``, ``raised`` or ``lowered``."""
    old_dan = col("old_dan")
    new_dan = col("new_dan")
    change_type = (
        when(old_dan.isNull(), "new")
        .when(new_dan.isNull(), "lost")
        .when(new_dan > old_dan, "raised")
        .otherwise("lowered")
    )
    return (
        old_grades.withColumnRenamed("dan", "old_dan")
        .join(new_grades.withColumnRenamed("dan", "new_dan"), GRADE_KEY, "full")
        .filter(~old_dan.eqNullSafe(new_dan))
        .withColumn("change", change_type)
    )


def grade_distribution(records: DataFrame, graded_items: DataFrame) -> DataFrame:
    """Count each grade's holders, players at or above it, and holders who skipped a lower grade.

    Window partitions hold one row per grade in a grade table.
    """
    valid_items = graded_items.filter(col("dan").isNotNull())
    table_window = Window.partitionBy("dan_name")
    grade_steps = valid_items.select(*_GRADE_KEY).distinct()
    grade_steps = grade_steps.withColumn(
        "step", row_number().over(table_window.orderBy("dan"))
    )
    holder_counts = (
        join_passes_to_grades(records, valid_items)
        .groupBy(*GRADE_KEY)
        .agg(F.max("dan").alias("dan"), count_distinct("dan").alias("steps_passed"))
        .groupBy(*_GRADE_KEY, "steps_passed")
        .count()
    )
    n_skipped = when(col("steps_passed") < col("step"), col("count"))
    n_at_least = F.sum("n_holders").over(table_window.orderBy(desc("dan")))
    return (
        grade_steps.join(holder_counts, _GRADE_KEY, "left")
        .groupBy(*_GRADE_KEY)
        .agg(
            zeroifnull(F.sum("count")).alias("n_holders"),
            zeroifnull(F.sum(n_skipped)).alias("n_skipped"),
        )
        .select(
            *_GRADE_KEY,
            "n_holders",
            n_at_least.alias("n_at_least"),
            try_divide(n_at_least, F.sum("n_holders").over(table_window)).alias(
                "share_at_least"
            ),
            "n_skipped",
        )
    )


def clear_rate_by_grade(plays: DataFrame, dan: DataFrame) -> DataFrame:
    """Compute the pass rate per item and player grade from the output of ``get_item_plays``."""
    return (
        plays.join(dan, "player_id")
        .groupBy(*ITEM_KEY, *_GRADE_KEY)
        .agg(count("*").alias("n_players"), count_if("passed").alias("n_passed"))
        .withColumn("pass_rate", col("n_passed") / col("n_players"))
    )


def grade_crosswalk(dan: DataFrame) -> DataFrame:
    """Cross-tabulate players' grades between grade tables and flag the most common mapping.

    Players with identical grades are pre-aggregated before the grades are exploded into pairs. A
    player holds at most one grade per grade table in the manifest.
    """
    grade_combinations = (
        dan.groupBy("player_id")
        .agg(sort_array(collect_list(struct(*_GRADE_KEY))).alias("held"))
        .groupBy("held")
        .count()
    )
    pairs = (
        grade_combinations.select("*", inline("held").alias("from_name", "from_dan"))
        .select("*", inline("held").alias("to_name", "to_dan"))
        .filter(col("from_name") != col("to_name"))
        .groupBy("from_name", "from_dan", "to_name", "to_dan")
        .agg(F.sum("count").alias("n_players"))
    )
    window = Window.partitionBy("from_name", "from_dan", "to_name")
    return pairs.withColumns(
        {
            "share": col("n_players") / F.sum("n_players").over(window),
            "is_typical": row_number().over(window.orderBy(desc("n_players"), "to_dan"))
            == 1,
        }
    )
