"""Player segmentation by activity, clear performance and score performance."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from lampboard.analytics.boards import filter_scored, with_ranks
from lampboard.operators.records import BOARD_PLAYER_KEY
from lampboard.storage.scratch import materialize

log = logging.getLogger(__name__)

FEATURES = ["log_boards", "mean_lamp", "mean_percentile"]


def build_player_features(best_records: DataFrame, min_boards: int = 5) -> DataFrame:
    """Compute ``FEATURES`` for players with a lamp and a score on at least ``min_boards`` boards."""
    results = materialize(
        filter_scored(best_records).select(*BOARD_PLAYER_KEY, "lamp", "score"),
        "results",
    )
    return (
        with_ranks(results)
        .filter(col("lamp").isNotNull())
        .groupBy("player_id")
        .agg(
            count("*").alias("n_boards"),
            avg("lamp").alias("mean_lamp"),
            avg("percentile").alias("mean_percentile"),
        )
        .filter(col("n_boards") >= min_boards)
        .withColumn("log_boards", F.log("n_boards"))
        .select("player_id", *FEATURES)
    )


def segment_players(
    features: DataFrame,
    n_segments: int = 6,
    seed: int = 1,
    tolerance: float = 1e-4,
    max_steps: int = 1_000,
) -> DataFrame:
    """Assign each player a ``segment`` using k-means on the standardised features.

    The fit converges when no centroid moves by more than ``tolerance`` standard deviations. A
    warning is logged if it reaches ``max_steps`` iterations instead.
    """
    features = materialize(features, "player-features")
    moments = features.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, moments, strict=True)
        if stddev and stddev > 1e-12
    ]
    if not scaled:
        return features.withColumn("segment", lit(0).cast("long"))
    vectors = features.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=n_segments, seed=seed, maxIter=max_steps, tol=tolerance).fit(
        vectors
    )
    if model.summary.numIter >= max_steps:
        log.warning("The segments may not have settled within %d steps", max_steps)
    return model.transform(vectors).select(
        *features.columns, col("prediction").cast("long").alias("segment")
    )
