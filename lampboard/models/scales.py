"""Calibration of fitted difficulty and ability to each table's own level and grade scales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    greatest,
    inline,
    least,
    struct,
    var_pop,
    zeroifnull,
)

from lampboard.functions.levels import level_number
from lampboard.models.holdout import held_out, held_out_player
from lampboard.models.ratings import Ratings
from lampboard.models.results import PREDICTION_TOLERANCE, fit_lamps
from lampboard.operators.joins import (
    semi_join,
    range_partition,
    join_summary,
    anti_join,
)
from lampboard.operators.records import RECORD_KEY, get_best_item_lamps
from lampboard.schemas import ITEM_KEY
from lampboard.storage.scratch import materialize

# Ridge penalty that keeps the slope near zero for tables with few training rows.
SLOPE_PENALTY = 0.3


def _fit_linear_regressions(
    training: DataFrame, group_col: str, feature_col: str, label_col: str
) -> DataFrame:
    """Fit a ridge regression of ``label_col`` on ``feature_col`` for each ``group_col`` value.

    The ``line`` struct holds the slope, the intercept and the observed label range.
    """
    penalized_variance = var_pop(feature_col) + SLOPE_PENALTY / count("*")
    slope = covar_pop(feature_col, label_col) / penalized_variance
    regression = struct(
        slope.alias("slope"),
        (avg(label_col) - slope * avg(feature_col)).alias("intercept"),
        F.min(label_col).cast("double").alias("lowest"),
        F.max(label_col).cast("double").alias("highest"),
    )
    return training.groupBy(group_col).agg(regression.alias("line"))


def _predict_clamped(feature_col: str) -> Column:
    regression = col("line")
    prediction = regression.intercept + regression.slope * col(feature_col)
    return least(greatest(prediction, regression.lowest), regression.highest)


def _rate(record: DataFrame, tolerance: float) -> Ratings:
    """Fit player and item ratings from each player's best lamp per item.

    Range partitioning keeps an item's rows adjacent, so its key compresses well in later shuffles.
    """
    lamps = get_best_item_lamps(range_partition(record, *RECORD_KEY))
    _, ratings = fit_lamps(materialize(lamps, "lamps"), ITEM_KEY, tolerance)
    return ratings


def estimate_levels(
    record: DataFrame, level: DataFrame, tolerance: float = PREDICTION_TOLERANCE
) -> DataFrame:
    """Estimate a numeric level for each played item in each table, including items without one.

    Difficulty is fitted from lamps alone. Levels are used only to calibrate it to each table's
    scale, and the levels of held-out items are excluded from training.
    """
    level_numbers = level.groupBy("table_name", *ITEM_KEY).agg(
        F.max(level_number(col("level"))).alias("level_number")
    )
    candidates = (
        semi_join(level_numbers, record, *ITEM_KEY)
        .join(_rate(record, tolerance).boards, ITEM_KEY, "left")
        .withColumns(
            {"difficulty": zeroifnull("difficulty"), "held_out": held_out(*ITEM_KEY)}
        )
    )
    candidates = materialize(candidates, "candidates")
    training = candidates.filter(~col("held_out") & col("level_number").isNotNull())
    regressions = _fit_linear_regressions(
        training, "table_name", "difficulty", "level_number"
    )
    return join_summary(candidates, regressions, "table_name").select(
        "table_name",
        *ITEM_KEY,
        "level_number",
        "held_out",
        _predict_clamped("difficulty").alias("estimated_level"),
    )


def predict_grades(
    record: DataFrame,
    grade_levels: DataFrame,
    dan: DataFrame,
    tolerance: float = PREDICTION_TOLERANCE,
) -> DataFrame:
    """Predict every player's grade in every grade table, alongside their actual grade.

    Ability is fitted only on items outside the grade tables, to avoid target leakage from the grade
    courses.
    """
    abilities = _rate(anti_join(record, grade_levels, *ITEM_KEY), tolerance).players
    players = (
        record.select("player_id")
        .dropna()
        .distinct()
        .join(abilities, "player_id", "left")
        .withColumns({"ability": zeroifnull("ability"), "held_out": held_out_player()})
    )
    players = materialize(players, "abilities")
    dan = materialize(dan, "grades")
    training = dan.join(players.filter(~col("held_out")), "player_id")
    # There is one regression per grade table in the manually maintained manifest, so they all fit
    # in a single scalar subquery.
    regressions = _fit_linear_regressions(training, "dan_name", "ability", "dan")
    all_regressions = regressions.agg(collect_list(struct("dan_name", "line"))).scalar()
    return (
        players.withColumn("lines", all_regressions)
        .select("*", inline("lines"))
        .withColumn("predicted_dan", _predict_clamped("ability"))
        .join(dan, ["player_id", "dan_name"], "left")
        .select("player_id", "dan_name", "dan", "held_out", "predicted_dan")
    )
