"""Approximate nearest neighbour search using randomly rotated one-bit codes.

This follows Gao and Long, "RaBitQ" (2024). Each vector's direction from the centroid is randomly
rotated and quantized to one sign bit per dimension. Together with two scalars, the bits give an
unbiased estimate of its inner product with a query, plus an error bound. The exact distance is
computed only for vectors that, given that bound, may be among the nearest.

The candidate scan uses only the codes and scalars. The original vectors are shuffled only for
reranking, a fixed number of times regardless of the number of queries.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lampboard.llm.frames import Scratch, configure_session, store
from lampboard.llm.vectors import (
    as_matrix,
    compute_centroids,
    is_valid_vector,
    random_rotation,
)
from lampboard.operators.ordering import first_per_key, top_n_per_key

_QUERIES_PER_PRODUCT = 64
_CODES_SCHEMA = (
    "vec_id long, dim int, embedding {}, code binary, radius double, alignment double"
)
_CANDIDATES_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "code_block": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "estimates": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class QuantizedIndex:
    """Materialised ``codes`` for all vectors, with a centroid per dimensionality in ``spaces``."""

    codes: DataFrame
    spaces: DataFrame
    seed: int


def build_index(
    vectors: DataFrame, min_bits: int = 256, seed: int = 0
) -> QuantizedIndex:
    """Index ``vectors (vec_id, embedding)`` with one bit per dimension and at least ``min_bits``.

    Rows with a null id are dropped, as are vectors that are null, zero or have a null or non-finite
    component. Duplicate ids are resolved by keeping the embedding that sorts first.
    """
    configure_session(vectors.sparkSession)
    valid_vectors = _filter_valid_vectors(vectors)
    spaces = store(compute_centroids(valid_vectors, ["dim"]), "spaces")
    schema = _CODES_SCHEMA.format(
        valid_vectors.schema["embedding"].dataType.simpleString()
    )
    with_centroids = valid_vectors.join(spaces.select("dim", "centroid"), "dim")
    codes = with_centroids.mapInArrow(
        partial(_quantize, min_bits=min_bits, seed=seed), schema
    )
    return QuantizedIndex(store(codes, "codes"), spaces, seed)


def search(
    index: QuantizedIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 3.0,
    block_size: int = 16_384,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each row in ``queries (vec_id, embedding)``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact Euclidean
    distance. Ties are broken by the smaller id. Each query is compared with all vectors of the same
    dimensionality except the one with its own id. Queries are filtered and deduplicated in the same
    way as indexed vectors.

    The first pass reranks the top few candidates by estimated distance to get a search radius. The
    second reranks every vector whose lower bound, at ``confidence`` standard deviations, is within
    that radius. Queries and codes are joined in blocks of about ``block_size`` rows each, so
    neither side has to fit in memory.
    """
    with Scratch(queries.sparkSession) as scratch:
        valid_queries = scratch.store(
            _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id"),
            "queries",
        )
        query_counts = valid_queries.groupBy("dim").agg(count("*").alias("n_queries"))
        spaces = scratch.store(
            index.spaces.join(query_counts, "dim"), "searched-spaces"
        )
        block_join = _BlockJoin(index, spaces, confidence, block_size)

        shortlist = block_join.scan(valid_queries, partial(_select_top_n, n=3 * k))
        shortlist = shortlist.select(
            "query_id", "code_block", inline(arrays_zip("ids", "estimates"))
        )
        shortlist = top_n_per_key(shortlist, ["query_id"], ["estimates", "ids"], 3 * k)
        shortlist = shortlist.groupBy("query_id", "code_block").agg(
            collect_list("ids").alias("ids")
        )
        first_pass = scratch.store(
            _top_k_neighbours(block_join.rerank(shortlist, valid_queries, k), k),
            "likeliest",
        )

        search_radii = first_pass.groupBy("query_id").agg(F.max("score").alias("reach"))
        candidates = block_join.scan(
            valid_queries.join(search_radii, "query_id"), _select_by_lower_bound
        )
        scored = block_join.rerank(candidates, valid_queries, k).unionByName(
            first_pass.drop("rank")
        )
        return store(_top_k_neighbours(scored.distinct(), k), "neighbours")


def _top_k_neighbours(scored: DataFrame, k: int) -> DataFrame:
    nearest = top_n_per_key(scored, ["query_id"], ["score", "vec_id"], k)
    return nearest.select("query_id", col("rank").cast("int"), "vec_id", "score")


@dataclass(frozen=True)
class _BlockJoin:
    """Block nested-loop join between the queries and the index."""

    index: QuantizedIndex
    spaces: DataFrame
    confidence: float
    block: int

    def scan(self, queries: DataFrame, selector: Callable) -> DataFrame:
        """Scan the codes and return the ``ids`` ``selector`` picks per query and ``code_block``."""
        confidence = self.confidence
        seed = self.index.seed
        tile_keys = ["dim", "query_block", "code_block"]
        residual = zip_with("embedding", "centroid", lambda value, mean: value - mean)
        codes = self._placed().withColumn("query_block", self._every_block("n_queries"))
        queries = queries.join(self.spaces, "dim").select(
            *queries.drop("embedding").columns,
            residual.alias("residual"),
            self._own_block("query_id", "n_queries").alias("query_block"),
            self._every_block("n_vectors").alias("code_block"),
        )
        return (
            queries.groupBy(*tile_keys)
            .cogroup(
                codes.select(
                    *tile_keys, "vec_id", "code", "radius", "alignment"
                ).groupBy(*tile_keys)
            )
            .applyInArrow(
                lambda left, right: _scan_tile(left, right, selector, confidence, seed),
                from_arrow_schema(_CANDIDATES_SCHEMA),
            )
        )

    def rerank(self, candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
        """Compute the exact ``score`` for each row's candidate ``ids``; keep the ``k`` nearest."""
        requests = candidates.select("query_id", "code_block", "ids").join(
            queries, "query_id"
        )
        vectors = self._placed().select("dim", "code_block", "vec_id", "embedding")
        return (
            requests.groupBy("dim", "code_block")
            .cogroup(vectors.groupBy("dim", "code_block"))
            .applyInArrow(
                lambda left, right: _score_candidates(left, right, k),
                "query_id long, vec_id long, score double",
            )
        )

    def _placed(self) -> DataFrame:
        codes = self.index.codes.join(self.spaces, "dim")
        return codes.withColumn("code_block", self._own_block("vec_id", "n_vectors"))

    def _own_block(self, key_col: str, count_col: str) -> Column:
        return pmod(xxhash64(key_col), ceil(col(count_col) / self.block))

    def _every_block(self, count_col: str) -> Column:
        return explode(sequence(lit(0), ceil(col(count_col) / self.block) - 1))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    valid_rows = rows.filter(is_valid_vector("embedding") & col("vec_id").isNotNull())
    return first_per_key(valid_rows, ["vec_id"], ["embedding"]).withColumn(
        "dim", size("embedding")
    )


def _rotate_and_normalise(
    residuals: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rotated unit vectors of ``residuals`` and their norms. Zero vectors stay zero."""
    norms = np.linalg.norm(residuals, axis=1)
    return (residuals / np.where(norms > 0, norms, 1)[:, None]) @ rotation, norms


def _quantize(
    batches: Iterator[pa.RecordBatch], min_bits: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Encode each vector as a sign-bit ``code`` with a ``radius`` and an ``alignment``.

    ``alignment`` is the cosine between a direction and its sign vector, used to correct estimates.
    """
    get_rotation = cache(
        lambda dim: random_rotation(dim, 8 * math.ceil(max(dim, min_bits) / 8), seed)
    )
    for batch in batches:
        for dim in batch["dim"].unique():
            rows = batch.filter(pc.equal(batch["dim"], dim))
            residuals = as_matrix(rows["embedding"]) - as_matrix(rows["centroid"][:1])
            directions, radii = _rotate_and_normalise(
                residuals, get_rotation(dim.as_py())
            )
            alignments = np.abs(directions).sum(axis=1) / math.sqrt(directions.shape[1])
            yield pa.record_batch(
                {
                    **{name: rows[name] for name in ("vec_id", "dim", "embedding")},
                    "code": [
                        bits.tobytes() for bits in np.packbits(directions > 0, axis=1)
                    ],
                    "radius": radii,
                    "alignment": np.where(alignments > 0, alignments, 1.0),
                }
            )


def _estimate_distances(
    residuals: np.ndarray, codes: pa.Table, confidence: float, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's estimated squared distances to ``codes`` and their lower bounds."""
    packed = np.frombuffer(b"".join(codes["code"].to_pylist()), np.uint8).reshape(
        len(codes), -1
    )
    signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
    n_bits = signs.shape[1]
    radii = codes["radius"].to_numpy()
    alignments = codes["alignment"]
    scales = radii / (alignments.to_numpy() * math.sqrt(n_bits))
    error_bounds = (
        confidence
        * radii
        * np.sqrt(np.abs(alignments.to_numpy() ** -2 - 1) / (n_bits - 1))
    )
    rotation = random_rotation(residuals.shape[1], n_bits, seed)
    for start in range(0, len(residuals), _QUERIES_PER_PRODUCT):
        directions, norms = _rotate_and_normalise(
            residuals[start : start + _QUERIES_PER_PRODUCT], rotation
        )
        for dot_products, norm in zip(
            directions.astype(np.float32) @ signs.T, norms, strict=True
        ):
            estimate = radii**2 + norm**2 - 2 * norm * scales * dot_products
            yield estimate, estimate - 2 * norm * error_bounds


def _select_top_n(
    query: dict, estimate: np.ndarray, lower: np.ndarray, n: int
) -> tuple:
    """Return the indices and values of the ``n`` smallest estimates, breaking ties by index."""
    kth = min(n, len(estimate)) - 1
    candidates = np.flatnonzero(~(estimate > np.partition(estimate, kth)[kth]))
    indices = candidates[np.argsort(estimate[candidates], stable=True)[:n]]
    return indices, estimate[indices]


def _select_by_lower_bound(
    query: dict, estimate: np.ndarray, lower: np.ndarray
) -> tuple:
    """Return the indices whose ``lower`` bound does not exceed the squared search radius."""
    return np.flatnonzero(~(lower > np.square(query["reach"]) * (1 + 1e-9))), None


def _scan_tile(
    queries: pa.Table, codes: pa.Table, selector: Callable, confidence: float, seed: int
):
    rows = []
    if len(queries) and len(codes):
        codes = codes.sort_by("vec_id")
        ids = codes["vec_id"].to_numpy()
        distances = _estimate_distances(
            as_matrix(queries["residual"]), codes, confidence, seed
        )
        for query, query_distances in zip(
            queries.drop_columns("residual").to_pylist(), distances, strict=True
        ):
            not_self = ids != query["query_id"]
            if not not_self.any():
                continue
            indices, estimates = selector(
                query, *(values[not_self] for values in query_distances)
            )
            if len(indices):
                rows.append(
                    query | {"ids": ids[not_self][indices], "estimates": estimates}
                )
    return pa.Table.from_pylist(rows, _CANDIDATES_SCHEMA)


def _score_candidates(requests: pa.Table, block: pa.Table, k: int) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(requests):
        block = block.sort_by("vec_id")
        ids = block["vec_id"].to_numpy()
        vectors = as_matrix(block["embedding"])
        request_columns = (
            requests["query_id"].to_pylist(),
            as_matrix(requests["embedding"]),
            requests["ids"],
        )
        for query_id, query_vector, candidate_ids in zip(*request_columns, strict=True):
            indices = np.searchsorted(ids, candidate_ids.values.to_numpy())
            distances = np.sqrt(np.square(vectors[indices] - query_vector).sum(axis=1))
            top_k = np.lexsort((indices, distances))[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[indices[top_k]], distances[top_k])
            )
    columns = map(np.concatenate, zip(*results, strict=True))
    return pa.table(list(columns), ["query_id", "vec_id", "score"])
