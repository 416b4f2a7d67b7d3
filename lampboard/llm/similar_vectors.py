"""Near-duplicate embedding clustering with a subspace pigeonhole join.

For unit vectors, a cosine threshold is an upper bound on squared distance. The vectors are randomly
rotated and their axes split into blocks: any pair within the bound is within a proportional share
of it in at least one block. Each block is range-joined on a grid of cells, and candidate pairs are
verified against the original vectors. A pair is assigned to the first block it matches in, so each
link is counted once, locally, and tasks emit only counts and spanning trees.

Grid partitioning replicates each vector once per block, plus once per neighbouring cell in range.
Labels that would fill only a few cells skip the grid: their vectors go to a single cell, where all
blocks are joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from lampboard.llm.frames import Scratch, configure_session, store
from lampboard.llm.groups import with_group_minimum
from lampboard.llm.vectors import (
    as_matrix,
    compute_centroids,
    is_valid_vector,
    random_rotation,
)
from lampboard.llm.words import changes, run_starts_and_lengths
from lampboard.operators.graphs import connected_components
from lampboard.operators.joins import join_summary

# Tolerance added to distance bounds so that floating-point rounding never drops a link.
_EPSILON = 1e-9
_ROWS_PER_BATCH = 256
_ROWS_PER_SWEEP = 64
_PAIRS_PER_BATCH = 4_096
_CELL_KEY = ["space", "block", "cell"]
_ALL_BLOCKS = -1


def find_similar_vector_groups(
    vectors: DataFrame,
    threshold: float,
    within: str | None = None,
    block_axes: int = 8,
    cell_rows: int = 8_192,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Two rows are linked if their embeddings have the same dimension and a cosine similarity of at
    least ``threshold``. If ``within`` is given, that column must also be equal and non-null. The
    join is exact. ``component_id`` is the smallest id in the row's connected component, and
    ``kept`` is true if that is the row's own id.

    Null vectors, zero vectors and vectors with null or non-finite elements have no links. Identical
    vectors link to each other, including those of duplicate rows. Rows with a null id are linked as
    usual but never supply a ``component_id``. The remaining parameters only affect partitioning:
    blocks have about ``block_axes`` axes, and each side of a tile has about ``cell_rows`` vectors.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    configure_session(vectors.sparkSession)
    label = lit(0) if within is None else col(within)
    rows = vectors.select(col("vec_id").cast("long"), label.alias("label"), "embedding")
    valid_rows = rows.filter(is_valid_vector("embedding") & col("label").isNotNull())
    distinct = valid_rows.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("component_id"), count("*").alias("copies")
    )
    similarity_join = _PigeonholeJoin(threshold, block_axes, cell_rows, seed)
    with Scratch(vectors.sparkSession) as scratch:
        nodes = distinct.withColumn("node", monotonically_increasing_id())
        nodes = scratch.store(nodes.withColumn("dim", size("embedding")), "vectors")
        cells = scratch.store(_assign_cells(nodes, similarity_join, scratch), "cells")
        tiles = _tiles(cells, cell_rows).join(
            nodes.select("node", "copies", "embedding"), "node"
        )
        links = tiles.groupBy(*_CELL_KEY, "low", "high").applyInArrow(
            lambda tile: similarity_join.link(tile),
            "node long, n_links long, root long",
        )
        links = scratch.store(links, "links")
        components = connected_components(links.select("node", "root").toDF("a", "b"))
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        component_ids = with_group_minimum(
            nodes.select("node", "component_id"), components, "component_id"
        )
        node_stats = nodes.drop("component_id").join(
            component_ids.join(degrees, "node", "left"), "node"
        )
        n_links = zeroifnull("n_links") + zeroifnull(col("copies") - 1)
        component = coalesce("component_id", "vec_id")
        result = rows.join(node_stats, ["label", "embedding"], "left").select(
            "vec_id",
            n_links.alias("n_links"),
            component.alias("component_id"),
            col("vec_id").eqNullSafe(component).alias("kept"),
        )
        return store(result, "similar-vectors")


def _assign_cells(
    nodes: DataFrame, similarity_join: "_PigeonholeJoin", scratch: Scratch
) -> DataFrame:
    """Assign each node to its home and replica cells. A ``space`` is a (label, dimension) pair."""
    sq_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    spaces = compute_centroids(nodes, ["label", "dim"], sqrt(sq_norm))
    spaces = scratch.store(
        spaces.withColumn("space", monotonically_increasing_id()), "spaces"
    )
    nodes_with_space = nodes.join(spaces.filter("n_vectors > 1"), ["label", "dim"])
    return (
        nodes_with_space.select("space", "n_vectors", "centroid", "node", "embedding")
        .sortWithinPartitions("space")
        .mapInArrow(
            similarity_join.place,
            "space long, block long, cell long, node long, at_home boolean",
        )
    )


def _tiles(cells: DataFrame, cell_rows: int) -> DataFrame:
    """Salt each cell's home and replica rows into parts, and pair every part with each home part.

    A row is sent to every tile ``(low, high)`` that includes its ``part``. Most cells need at most
    one part of each kind, while skewed cells are split across as many tasks as needed.
    """
    part_counts = cells.groupBy(*_CELL_KEY).agg(
        ceil(count_if("at_home") / cell_rows).alias("n_home"),
        ceil(count_if(~col("at_home")) / cell_rows).alias("n_away"),
    )
    at_home = col("at_home")
    n_home = col("n_home")
    n_away = col("n_away")
    salt = xxhash64("node")
    part = when(at_home, pmod(salt, n_home)).otherwise(n_home + pmod(salt, n_away))
    n_partners = when(at_home, n_home + n_away).otherwise(n_home)
    paired = join_summary(cells, part_counts.filter(n_home > 0), _CELL_KEY).withColumns(
        {"part": part, "partner": explode(sequence(lit(0), n_partners - 1))}
    )
    low = least("part", "partner")
    high = greatest("part", "partner")
    return paired.select(
        *_CELL_KEY, low.alias("low"), high.alias("high"), "part", "node"
    )


@dataclass(frozen=True)
class _PigeonholeJoin:
    """The executor-side steps of the join: cell assignment and per-tile matching."""

    threshold: float
    block_axes: int
    cell_rows: int
    seed: int

    def blocks(self, dim: int) -> list[tuple[slice, float]]:
        """Return each block's axes and its share of the squared distance bound."""
        n_blocks = math.ceil(dim / self.block_axes)
        bounds = pairwise(n * dim // n_blocks for n in range(n_blocks + 1))
        per_axis = (2 - 2 * self.threshold) / dim
        return [
            (slice(start, stop), per_axis * (stop - start) + _EPSILON)
            for start, stop in bounds
        ]

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block, yield every node's home cell and the higher-numbered cells in range."""
        get_rotation = cache(lambda dim: random_rotation(dim, dim, self.seed))
        for batch in batches:
            boundaries = changes(
                batch["space"].to_numpy(), np.arange(len(batch)) // _ROWS_PER_BATCH
            )
            for start, length in zip(*run_starts_and_lengths(boundaries), strict=True):
                rows = batch.slice(start, length)
                centroid = as_matrix(rows["centroid"][:1])[0]
                dim, n_cells = (
                    len(centroid),
                    rows["n_vectors"][0].as_py() / self.cell_rows,
                )
                if n_cells <= len(self.blocks(dim)) / 2:
                    yield _assign_single_cell(rows)
                    continue
                std = math.sqrt(max(1 - centroid @ centroid, _EPSILON) / dim)
                points = (
                    _unit(_rescale_vectors(rows["embedding"])) - centroid
                ) @ get_rotation(dim)
                n_splits = max(math.ceil(math.log2(n_cells)), 0)
                for block, (axes, max_sq_dist) in enumerate(self.blocks(dim)):
                    row_idx, cell, home = _find_cells_in_range(
                        points[:, axes], max_sq_dist, n_splits, std
                    )
                    yield pa.record_batch(
                        {
                            "space": rows["space"].take(row_idx),
                            "block": np.full(len(row_idx), block),
                            "cell": cell,
                            "node": rows["node"].take(row_idx),
                            "at_home": cell == home,
                        }
                    ).filter(cell >= home)

    def link(self, tile: pa.Table) -> pa.Table:
        """Return the link count and component ``root`` of each linked node within a tile."""
        block, low, high = (tile[name][0].as_py() for name in ("block", "low", "high"))
        tile = tile.sort_by("node")
        nodes, parts, copies = (
            tile[name].to_numpy() for name in ("node", "part", "copies")
        )
        vectors = _rescale_vectors(tile["embedding"])
        dim = vectors.shape[1]
        norms = np.linalg.norm(vectors, axis=1)
        points = _unit(vectors) @ random_rotation(dim, dim, self.seed)
        sides = np.flatnonzero(parts == low), np.flatnonzero(parts == high)
        n_links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for a, b in self._candidates(points, sides, block, low == high):
            cosines = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (
                norms[a] * norms[b]
            )
            a = a[cosines >= self.threshold]
            b = b[cosines >= self.threshold]
            np.add.at(n_links, a, copies[b])
            np.add.at(n_links, b, copies[a])
            roots = _union_components(roots, a, b)
        result = pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]})
        return result.filter(n_links > 0)

    def _candidates(
        self, points: np.ndarray, sides: tuple, block: int, is_self_join: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs across ``sides`` whose first matching block is ``block``.

        With ``_ALL_BLOCKS``, every block is searched and each pair is yielded once.
        """
        blocks = self.blocks(points.shape[1])
        for i in range(len(blocks)) if block == _ALL_BLOCKS else [block]:
            *prev_blocks, (axes, max_sq_dist) = blocks[: i + 1]
            for a, b in _find_pairs_in_range(points[:, axes], *sides, max_sq_dist):
                if is_self_join:
                    a, b = a[a < b], b[a < b]
                for prev_axes, prev_max_sq_dist in prev_blocks:
                    is_new = (
                        np.square(points[a, prev_axes] - points[b, prev_axes]).sum(1)
                        > prev_max_sq_dist
                    )
                    a, b = a[is_new], b[is_new]
                yield a, b


def _assign_single_cell(rows: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "space": rows["space"],
            "block": np.full(len(rows), _ALL_BLOCKS),
            "cell": np.zeros(len(rows), np.int64),
            "node": rows["node"],
            "at_home": np.ones(len(rows), bool),
        }
    )


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two, preserving cosines and keeping its squares finite."""
    matrix = as_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_cells_in_range(
    points: np.ndarray, max_sq_dist: float, n_splits: int, std: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row index, cell, home cell) arrays for all cells within ``max_sq_dist`` of each row.

    The grid has ``2 ** n_splits`` cells, which are evenly filled by normally distributed points
    with standard deviation ``std``.
    """
    n_points, n_axes = points.shape
    row_idx = np.arange(n_points)
    sq_dist = np.zeros(n_points)
    cell = home = np.zeros(n_points, np.int64)
    for axis in range(min(n_axes, n_splits)):
        n_bins = 2 ** len(range(axis, n_splits, n_axes))
        bin_edges = [NormalDist(0, std).inv_cdf(n / n_bins) for n in range(1, n_bins)]
        coord = points[row_idx, axis, None]
        gaps = coord - np.clip(coord, [-math.inf, *bin_edges], [*bin_edges, math.inf])
        totals = sq_dist[:, None] + gaps**2
        prev_idx, bins = np.nonzero(totals <= max_sq_dist + _EPSILON)
        row_idx = row_idx[prev_idx]
        cell = cell[prev_idx] * n_bins + bins
        sq_dist = totals[prev_idx, bins]
        home = home * n_bins + np.searchsorted(bin_edges, points[:, axis])
    return row_idx, cell, home[row_idx]


def _find_pairs_in_range(
    points: np.ndarray, left: np.ndarray, right: np.ndarray, max_sq_dist: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``left``/``right`` row pairs within ``max_sq_dist``, sweeping along the first axis."""
    left, right = (side[np.argsort(points[side, 0])] for side in (left, right))
    sq_norms = np.square(points).sum(axis=1)
    radius = math.sqrt(max_sq_dist + _EPSILON)
    for start in range(0, len(left), _ROWS_PER_SWEEP):
        chunk = left[start : start + _ROWS_PER_SWEEP]
        bounds = points[chunk[0], 0] - radius, points[chunk[-1], 0] + radius
        nearby = right[slice(*np.searchsorted(points[right, 0], bounds))]
        sq_dists = (
            sq_norms[chunk, None]
            + sq_norms[nearby]
            - 2 * points[chunk] @ points[nearby].T
        )
        a, b = np.nonzero(sq_dists <= max_sq_dist)
        for i in range(0, len(a), _PAIRS_PER_BATCH):
            yield chunk[a[i : i + _PAIRS_PER_BATCH]], nearby[
                b[i : i + _PAIRS_PER_BATCH]
            ]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the row pairs ``(a, b)`` and return each row's root, its component's smallest index."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
