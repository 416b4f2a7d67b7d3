"""Shared helpers for embedding operators."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    collect_list,
    count,
    exists,
    forall,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is non-null, non-zero and finite. The result is never null."""
    is_finite = forall(vector_col, lambda component: F.abs(component) < math.inf)
    return coalesce(
        is_finite & exists(vector_col, lambda component: component != 0), lit(False)
    )


def compute_centroids(
    df: DataFrame, keys: Sequence[str], divisor: Column | None = None
) -> DataFrame:
    """Compute ``n_vectors`` and the ``centroid`` of ``embedding / divisor`` for each key."""
    divisor = lit(1.0) if divisor is None else divisor
    components = df.withColumn("divisor", divisor).select(
        *keys, "divisor", posexplode("embedding").alias("axis", "component")
    )
    mean = zeroifnull(avg(try_divide("component", "divisor"))).alias("mean")
    axis_means = components.groupBy(*keys, "axis").agg(mean, count("*").alias("n"))
    centroid = sort_array(collect_list(struct("axis", "mean")))["mean"]
    return axis_means.groupBy(*keys).agg(
        F.max("n").alias("n_vectors"), centroid.alias("centroid")
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one vector per row."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def random_rotation(input_dim: int, output_dim: int, seed: int) -> np.ndarray:
    """Return a random distance-preserving matrix that maps row vectors to ``output_dim`` axes.

    Requires ``output_dim >= input_dim``.
    """
    q, r = np.linalg.qr(
        np.random.RandomState(seed).standard_normal((output_dim, input_dim))
    )
    return (q * np.sign(np.diag(r))).T
