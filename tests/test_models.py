"""Model tests, using an exact solver when the optimum is unique and holdout data otherwise."""

import hashlib

import numpy as np
import pandas as pd
import pytest
from lampboard.models import results, segments
from lampboard.models.ratings import RatingModel
from tests.helpers import run_reference_sql

PAIR_KEY = ["item_hash", "player_id"]
PROBABILITY_COLUMNS = ["p_easy", "p_normal", "p_hard", "p_fullcombo"]


def get_reference_result(name: str, data_dir: str) -> pd.DataFrame:
    return run_reference_sql(name, data_dir).to_pandas()


def keys(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted(df[columns].fillna(-1).itertuples(index=False, name=None))


def is_held_out(first_key: pd.Series, second_key: pd.Series) -> np.ndarray:
    pairs = zip(first_key, second_key, strict=True)
    digests = (hashlib.md5(f"{a}|{b}".encode()).hexdigest() for a, b in pairs)
    return np.array([digest[0] in "012" for digest in digests])


def holdout_mae_ratio(
    df: pd.DataFrame, group: str, label: str, prediction: str
) -> float:
    """Return the holdout MAE divided by the baseline MAE of predicting each group's training mean."""
    df = df[df[label].notna()]
    training, test = df[~df.held_out], df[df.held_out]
    baseline = (
        test[group]
        .map(training.groupby(group)[label].mean())
        .fillna(training[label].mean())
    )
    return (test[prediction] - test[label]).abs().mean() / (
        baseline - test[label]
    ).abs().mean()


def assert_within_training_range(
    df: pd.DataFrame, group: str, label: str, prediction: str
) -> None:
    labels = df[label].where(~df.held_out).groupby(df[group])
    assert (
        df[prediction].between(labels.transform("min"), labels.transform("max")).all()
    )


def solve_exact_ratings(outcomes: pd.DataFrame) -> dict[tuple[str, str], float]:
    """Compute the optimal ratings using Newton's method on the full design matrix."""
    players = pd.get_dummies(outcomes.player_id)
    boards = pd.get_dummies(outcomes.item_hash)
    design = np.hstack([players.to_numpy(float), -boards.to_numpy(float)])
    coefs = np.zeros(design.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = (design.T * probs * (1 - probs)) @ design + np.eye(len(coefs))
        coefs += np.linalg.solve(hessian, design.T @ (outcomes.outcome - probs) - coefs)
    subjects = [("player", str(p)) for p in players] + [
        ("board", board) for board in boards
    ]
    return dict(zip(subjects, 1000 + 100 * coefs, strict=True))


def load_pass_outcomes(data_dir: str) -> pd.DataFrame:
    best_records = get_reference_result("best_records", data_dir).dropna(subset="lamp")
    return best_records.assign(outcome=(best_records.lamp >= 3).astype(int))


def test_fit_raises_when_not_converged(spark):
    outcomes = spark.createDataFrame(
        [("h", 1, 1), ("h", 2, 0), ("i", 2, 1)], [*PAIR_KEY, "outcome"]
    )
    with pytest.raises(RuntimeError, match="still move"):
        RatingModel(max_sweeps=1).fit(outcomes, ["item_hash"])


def test_ratings_match_exact_solver_on_separable_and_disconnected_data(spark):
    rows = [("everyone passes", player, 1) for player in range(300)]
    rows += [
        (f"never passed {n}", player, 0)
        for n in range(12)
        for player in range(400, 412)
    ]
    rows += [("lonely", 500, 1)]
    outcomes = pd.DataFrame(rows, columns=[*PAIR_KEY, "outcome"])
    df = spark.createDataFrame(rows, "item_hash string, player_id long, outcome long")
    actual = {
        (row.kind, row.subject): row.rating
        for row in results.fit_pass_ratings(df).collect()
    }
    assert actual == pytest.approx(solve_exact_ratings(outcomes), abs=1e-4)


def test_segmentation_logs_possible_non_convergence(spark, caplog):
    rows = [(n, n % 7 / 7, n % 5 / 5, n % 11 / 11) for n in range(200)]
    features = spark.createDataFrame(rows, ["player_id", *segments.FEATURES])
    segments.segment_players(features, max_steps=1)
    assert "The segments may not have settled within 1 steps" in caplog.messages


@pytest.mark.parametrize("lamps", [[3.0], [3.0, 3.0, 3.0], [1.0, 1.0, 5.0]])
def test_players_with_identical_features_share_a_segment(spark, lamps):
    rows = [(n, 1.6, lamp, 0.1) for n, lamp in enumerate(lamps)]
    actual = segments.segment_players(
        spark.createDataFrame(rows, ["player_id", *segments.FEATURES])
    )
    assert actual.count() == len(lamps)
    assert actual.select("mean_lamp", "segment").distinct().count() == len(set(lamps))
