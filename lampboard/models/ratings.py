"""Estimate player abilities and board difficulties on a common scale.

A player passes a threshold ``t`` on a board with probability
``sigmoid(ability - difficulty - t)``, and an outcome is the number of thresholds passed. With one
threshold at 0 this is the Rasch model. The fit maximises the log-likelihood minus a ridge penalty.

There is one parameter per player and per board, so parameters are stored in a table. Each sweep
takes a Newton step for all boards and then for all players, using joins and aggregations. Shifting
all parameters by a constant changes only the penalty, so their mean is zero at the optimum.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from lampboard.models.layout import BlockLayout, laid_out
from lampboard.models.mixing import AndersonMixing, IncrementalSweepState
from lampboard.storage.scratch import IterationState, materialize

log = logging.getLogger(__name__)

# Far from the optimum the likelihood is flat, and a full Newton step would overshoot.
_MAX_STEP_SIZE = 2.0
_SUBJECT_KEY = ["side", "id"]
_AGGREGATE_COLUMNS = ["n_outcomes", "total"]
_PARAMETER_BY_SIDE = {"player": "ability", "board": "difficulty"}


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function to ``margin``."""
    return 1 / (1 + exp(-margin))


@dataclass(frozen=True)
class Ratings:
    """Fitted player and board ratings.

    ``players`` has ``player_id`` and ``ability``; ``boards`` has the ``board_key`` columns and
    ``difficulty``. Both also have the outcome count ``n_outcomes`` and the outcome sum ``total``.
    """

    players: DataFrame
    boards: DataFrame
    board_key: Sequence[str]

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ability minus difficulty. Unseen players and boards count as average."""
        join_keys = list(self.board_key)
        # Join boards first: their long keys compress well only before the shuffle by player.
        rated_df = df.join(self.boards, join_keys, "left").join(
            self.players, "player_id", "left"
        )
        margin = zeroifnull("ability") - zeroifnull("difficulty")
        return rated_df.select(*df.columns, margin.alias("margin"))


@dataclass(frozen=True)
class RatingModel:
    """A rating model with its hyperparameters and convergence criteria.

    Attributes:
        hurdles: The outcome thresholds, on the logit scale.
        penalty: The L2 regularisation strength, applied to half the sum of squared parameters.
        tolerance: The fit has converged when no parameter's step in a sweep exceeds this.
        max_sweeps: The fit fails if it hasn't converged after this many sweeps.
    """

    hurdles: Sequence[float] = (0.0,)
    penalty: float = 1.0
    tolerance: float = 1e-6
    max_sweeps: int = 500

    def chances(self, margin: Column) -> list[Column]:
        """Return the probability of passing each threshold."""
        return [sigmoid(margin - threshold) for threshold in self.hurdles]

    def fit(self, outcomes: DataFrame, board_key: Sequence[str]) -> Ratings:
        """Fit ratings to rows with non-null ``board_key``, ``player_id`` and ``outcome`` columns."""
        boards = outcomes.select(*board_key).distinct()
        boards, counts = IterationState("boards").save(
            boards.withColumn("board", monotonically_increasing_id()), board=count("*")
        )
        indexed_outcomes = outcomes.join(boards, list(board_key)).select(
            col("player_id").alias("player"), "board", col("outcome").cast("double")
        )
        with laid_out(
            materialize(indexed_outcomes, "outcomes"), counts["board"]
        ) as layout:
            params = self._solve(layout)
        players = _select_side_parameters(
            params, "player", "value", *_AGGREGATE_COLUMNS
        )
        return Ratings(
            players.withColumnRenamed("player", "player_id"),
            boards.join(
                _select_side_parameters(params, "board", "value", *_AGGREGATE_COLUMNS),
                "board",
            ).drop("board"),
            board_key,
        )

    def _solve(self, layout: BlockLayout) -> DataFrame:
        """Iterate until convergence and return the ``value`` for each ``side`` and ``id``."""
        state_factory = partial(layout.loop, "ratings", "id")
        state_store = (
            IncrementalSweepState(state_factory, _SUBJECT_KEY)
            if layout.routes
            else state_factory()
        )
        mixing, state = AndersonMixing(), None
        for sweep in range(1, self.max_sweeps + 1):
            sweep_df = self._sweep(layout, state)
            sweep_df, metrics = state_store.save(
                sweep_df, movement=F.max(F.abs("step_0")), **mixing.totals()
            )
            if metrics["movement"] is None:
                return sweep_df.withColumn("value", lit(0.0))
            log.debug("Sweep %d moved a rating by up to %g", sweep, metrics["movement"])
            value = mixing.blend(metrics).alias("value")
            state = sweep_df.select(
                *_SUBJECT_KEY, *_AGGREGATE_COLUMNS, value, *mixing.history()
            )
            if metrics["movement"] <= self.tolerance:
                return layout.once(
                    state.select(*_SUBJECT_KEY, *_AGGREGATE_COLUMNS, "value")
                )
        raise RuntimeError(
            f"Ratings still move by {metrics['movement']:g} in sweep {sweep}"
        )

    def _sweep(self, layout: BlockLayout, state: DataFrame | None) -> DataFrame:
        """Update the boards and then the players, starting from zero if ``state`` is None."""

        def join_params(
            df: DataFrame, side: str, params: DataFrame | None, value_col: str
        ) -> DataFrame:
            if params is None:
                return df.withColumn(_PARAMETER_BY_SIDE[side], lit(0.0))
            return layout.attach(
                df, side, _select_side_parameters(params, side, value_col)
            )

        with_ability = join_params(layout.outcomes, "player", state, "value")
        sums = layout.once(
            self._sums(
                join_params(with_ability, "board", state, "value"), "board", state
            )
        )
        boards = self._newton_step(sums, "board", state)
        sums = self._sums(
            join_params(with_ability, "board", boards, "proposal_0"), "player", state
        )
        return boards.unionByName(self._newton_step(sums, "player", state))

    def _sums(
        self, rated_df: DataFrame, side: str, state: DataFrame | None
    ) -> DataFrame:
        """Sum the expected outcomes and Fisher information for each player or board.

        After the first sweep, ``state`` already holds the outcome counts and totals, so only these
        two sums are shuffled.
        """
        probabilities = self.chances(col("ability") - col("difficulty"))
        outcome_aggs = [count("*").alias("n_outcomes"), F.sum("outcome").alias("total")]
        return rated_df.groupBy(col(side).alias("id")).agg(
            F.sum(sum(probabilities)).alias("expected"),
            F.sum(sum(p * (1 - p) for p in probabilities)).alias("information"),
            *(outcome_aggs if state is None else []),
        )

    def _newton_step(
        self, sums: DataFrame, side: str, state: DataFrame | None
    ) -> DataFrame:
        if state is None:
            sums = sums.withColumn("value", lit(0.0))
        else:
            sums = sums.join(state.filter(col("side") == side), "id")
        value = col("value")
        residual = col("total") - col("expected")
        gradient = (residual if side == "player" else -residual) - self.penalty * value
        step = gradient / (col("information") + self.penalty)
        step = greatest(least(step, lit(_MAX_STEP_SIZE)), lit(-_MAX_STEP_SIZE))
        updated_df = sums.withColumns(
            {"side": lit(side), "proposal_0": value + step, "step_0": step}
        )
        return updated_df.drop("value", "expected", "information")


def _select_side_parameters(
    state: DataFrame, side: str, value_col: str, *extra_cols: str
) -> DataFrame:
    side_df = state.filter(col("side") == side)
    return side_df.select("id", value_col, *extra_cols).toDF(
        side, _PARAMETER_BY_SIDE[side], *extra_cols
    )
