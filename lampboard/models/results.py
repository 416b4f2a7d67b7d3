"""Models that rate players and boards and predict a player's lamp and score on a board.

Each fit iterates until no rating changes by more than ``tolerance``, and fails if it does not
converge.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, least, lit, zeroifnull

from lampboard.analytics.boards import filter_scored
from lampboard.functions.results import LAMPS, LOWEST_LAMP, is_pass
from lampboard.models.holdout import held_out
from lampboard.models.ratings import RatingModel, Ratings
from lampboard.operators.joins import join_summary
from lampboard.operators.records import BOARD_PLAYER_KEY
from lampboard.operators.votes import count_votes, majority_vote
from lampboard.storage.scratch import materialize

HIGHER_LAMPS = [lamp for lamp in LAMPS if lamp > LOWEST_LAMP]

# A step of this many logits changes a predicted probability or score rate by at most 0.0003.
PREDICTION_TOLERANCE = 1e-3
# Overall clear rates average over players of differing ability, which understates the gaps between
# thresholds.
THRESHOLD_SCALE = 1.4
LAMP_PENALTY = 0.5
# A score rate is far more informative than a pass/fail outcome, so it needs little regularisation.
SCORE_PENALTY = 0.02


def _threshold_from_clear_rate(clear_rate: float | None) -> float:
    rate = 0.5 if clear_rate is None else min(max(clear_rate, 1e-4), 1 - 1e-4)
    return math.log((1 - rate) / rate)


def build_pass_outcomes(best_records: DataFrame) -> DataFrame:
    """Materialize the best records that have a lamp, with ``outcome`` 1 for a pass, else 0."""
    outcome = is_pass(col("lamp")).cast("long").alias("outcome")
    return materialize(
        best_records.select(*BOARD_PLAYER_KEY, outcome).dropna(), "passes"
    )


def fit_pass_ratings(outcomes: DataFrame) -> DataFrame:
    """Fit a ``rating`` for each player and board in the output of ``build_pass_outcomes``.

    Ratings are scaled to 1000 plus 100 per logit.
    """
    ratings = RatingModel().fit(outcomes, ["item_hash"])

    def format_ratings(
        kind: str, key_col: str, df: DataFrame, logit_col: str
    ) -> DataFrame:
        return df.select(
            lit(kind).alias("kind"),
            col(key_col).cast("string").alias("subject"),
            "n_outcomes",
            col("total").cast("long").alias("n_passed"),
            (1000 + 100 * col(logit_col)).alias("rating"),
        )

    players = format_ratings("player", "player_id", ratings.players, "ability")
    return players.unionByName(
        format_ratings("board", "item_hash", ratings.boards, "difficulty")
    )


def fit_lamps(
    lamps: DataFrame, board_key: Sequence[str], tolerance: float
) -> tuple[RatingModel, Ratings]:
    """Fit a rating model with one threshold for each lamp above a failure.

    ``lamps`` must be materialized and have ``player_id`` and ``lamp`` columns.
    """
    rates = lamps.agg(
        *(avg((col("lamp") >= lamp).cast("int")) for lamp in HIGHER_LAMPS)
    )
    thresholds = [
        THRESHOLD_SCALE * _threshold_from_clear_rate(rate) for rate in rates.first()
    ]
    model = RatingModel(thresholds, LAMP_PENALTY, tolerance)
    return model, model.fit(
        lamps.withColumn("outcome", col("lamp") - LOWEST_LAMP), board_key
    )


def predict_lamps(
    best_records: DataFrame, tolerance: float = PREDICTION_TOLERANCE
) -> DataFrame:
    """Predict the probability of reaching each lamp or better for every best record.

    Held-out records are excluded from training.
    """
    lamps = best_records.select(
        *BOARD_PLAYER_KEY, "lamp", held_out(*BOARD_PLAYER_KEY).alias("held_out")
    )
    lamps = materialize(lamps.filter(col("lamp").isNotNull()), "lamps")
    model, ratings = fit_lamps(lamps.filter(~col("held_out")), ["item_hash"], tolerance)
    probabilities = zip(HIGHER_LAMPS, model.chances(col("margin")), strict=True)
    return ratings.with_margin(lamps).select(
        *lamps.columns,
        *(prob.alias(f"p_{LAMPS[lamp]}") for lamp, prob in probabilities),
    )


def predict_scores(
    best_records: DataFrame,
    api_feed: DataFrame,
    tolerance: float = PREDICTION_TOLERANCE,
) -> DataFrame:
    """Predict the expected score for each best record, excluding held-out records from training.

    The target is the score as a fraction of the board's maximum score. The maximum is derived from
    the note count in the conformed ``api_feed``, which does not leak results and is also available
    for unseen boards.
    """
    votes = count_votes(
        api_feed.filter(col("num_notes") > 0), ["item_hash"], "num_notes"
    )
    note_counts = majority_vote(votes, ["item_hash"], "num_notes")
    scores = join_summary(
        filter_scored(best_records), note_counts, "item_hash", "left"
    ).select(
        *BOARD_PLAYER_KEY,
        "score",
        held_out(*BOARD_PLAYER_KEY).alias("held_out"),
        (zeroifnull("num_notes") * 2.0).alias("top_score"),
    )
    scores = materialize(scores, "scores")
    training = scores.filter(~col("held_out") & (col("top_score") > 0)).withColumn(
        "outcome", least(col("score") / col("top_score"), lit(1.0))
    )
    threshold = _threshold_from_clear_rate(training.agg(avg("outcome")).first()[0])
    model = RatingModel([threshold], SCORE_PENALTY, tolerance)
    (score_rate,) = model.chances(col("margin"))
    return (
        model.fit(training, ["item_hash"])
        .with_margin(scores)
        .withColumn("expected_score", score_rate * col("top_score"))
        .drop("top_score", "margin")
    )
