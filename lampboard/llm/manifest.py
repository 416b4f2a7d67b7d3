"""Merkle manifest of a corpus: a single root hash, with an inclusion proof for every document.

Each source has a tree over its documents in ascending id order, and a top-level tree combines the
source roots. A parent saves its SHA-256 midstate before each child, so recomputing it with a
different child digest hashes only that digest and its right siblings.

Trees are built in tiles: subtrees of a few thousand nodes whose roots form the next tier. This
distributes a source of any size across the cluster. Proofs are propagated down the same tiers.
"""

import hashlib
import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    equal_null,
    expr,
    lit,
    nvl,
    octet_length,
    sha2,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from lampboard.llm.frames import Scratch, configure_session, store
from lampboard.llm.words import to_utf8_bytes
from lampboard.operators.joins import semi_join, join_summary, anti_join
from lampboard.operators.ordering import with_position
from lampboard.storage import files

_PROOF_TYPE = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))
_NODES_SCHEMA = "tree long, position long, width long, digest string"
_LEAVES = "leaves"
_TILES = "tiles"
_SUMMARY = "manifest.json"


@dataclass(frozen=True)
class MerkleConfig:
    """Merkle tree settings: the ``fields`` hashed into each leaf and the ``arity`` of the tree.

    ``tile_levels`` is the number of tree levels a task builds at a time. It does not affect hashes.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    arity: int = 3
    tile_levels: int = 7

    def __post_init__(self):
        if not self.fields or self.arity < 2 or self.tile_levels < 1:
            raise ValueError(
                "Need some fields, two children or more, and tiles of some height."
            )

    @property
    def tile_size(self) -> int:
        """The number of nodes in the bottom level of a full tile."""
        return self.arity**self.tile_levels

    def leaf(self) -> Column:
        """Return a row's hex SHA-256, encoding each field as ``<bytes>:<value>`` (``-`` if null)."""

        def encode_field(value: Column) -> Column:
            length_prefixed = concat(
                octet_length(value).cast("string"), lit(":"), value
            )
            return coalesce(length_prefixed, lit("-"))

        escaped_names = (name.replace("`", "``") for name in self.fields)
        values = (col(f"`{name}`").cast("string") for name in escaped_names)
        return sha2(concat(*map(encode_field, values)), 256)

    def tile(self) -> Column:
        """Return the index of the tile that contains a node's ``position``."""
        return expr(f"position div {self.tile_size}")


class ProofStep(NamedTuple):
    """One level of a Merkle proof: the siblings on each side and the hash state after ``left``."""

    left: bytes
    right: bytes
    midstate: Any


def compute_root(digest: bytes, path: Iterable[ProofStep]) -> bytes:
    """Compute the Merkle root by hashing ``digest`` up through the proof steps in ``path``."""
    for _, right, midstate in path:
        state = midstate.copy()
        state.update(digest + right)
        digest = state.hexdigest().encode()
    return digest


def load_proof(proof: Iterable[dict]) -> list[ProofStep]:
    """Deserialize a stored ``proof``. Hash states aren't serializable, so they are recomputed."""
    siblings = ((step["left"].encode(), step["right"].encode()) for step in proof)
    return [ProofStep(left, right, hashlib.sha256(left)) for left, right in siblings]


class Manifest:
    """A Merkle manifest loaded from ``folder``. Its ``root`` is None if the corpus was empty."""

    def __init__(self, spark: SparkSession, folder: str):
        configure_session(spark)
        summary = json.loads(files.read_text(spark, files.join(folder, _SUMMARY)))
        self.root = summary["root"]
        self.shape = MerkleConfig(**summary["shape"])
        self._leaves = spark.read.parquet(files.literal(files.join(folder, _LEAVES)))
        self._tiles = spark.read.parquet(files.literal(files.join(folder, _TILES)))

    def proofs(self) -> DataFrame:
        """Return the inclusion proof of every manifest entry.

        The columns are ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``. A
        proof lists the ``left`` and ``right`` siblings at every level, from the leaf to the root.
        """
        leaves = self._leaves.withColumn("found", lit(None).cast("string"))
        return self._prove(leaves, self._tiles).drop("folded_root")

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return ``proofs`` with each entry's ``folded_root``, the root recomputed from ``docs``.

        An entry is ``verified`` if that equals the manifest root. If ``docs`` has no identical row,
        the row with the same id and the smallest leaf hash is used instead. If there is none, or
        the id is null, ``folded_root`` is null. One unchanged copy verifies all its duplicates.
        """
        return self._check(self._leaves, self._tiles, self._hashed(docs))

    def verify_part(self, docs: DataFrame) -> DataFrame:
        """Like ``verify``, but only for the ids in ``docs``, such as a single file of a corpus.

        Only the tiles containing those ids are shuffled and hashed. Null ids and ids missing from
        the manifest produce no rows; use ``unlisted`` to find the latter.
        """
        current_hashes = self._hashed(docs)
        tile_key = ["tree", "tile"]
        tiled_leaves = self._leaves.withColumn("tile", self.shape.tile())
        matched_tiles = store(
            semi_join(tiled_leaves, current_hashes, "doc_id")
            .select(*tile_key)
            .distinct(),
            "touched",
        )
        tile_proofs = self._tiles.join(
            matched_tiles.toDF("tree", "position"), ["tree", "position"]
        )
        results = self._check(
            tiled_leaves.join(matched_tiles, tile_key).drop("tile"),
            tile_proofs,
            current_hashes,
        )
        return semi_join(results.dropna(subset="folded_root"), current_hashes, "doc_id")

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of rows added or changed since the manifest was built."""
        current_hashes = docs.select("doc_id", self.shape.leaf().alias("digest"))
        return anti_join(current_hashes, self._leaves, "digest").withColumnRenamed(
            "digest", "leaf"
        )

    def _hashed(self, docs: DataFrame) -> DataFrame:
        current_hashes = docs.select(
            col("doc_id").cast("long"), self.shape.leaf().alias("digest")
        )
        return store(current_hashes, "present-leaves")

    def _check(
        self, leaves: DataFrame, tile_proofs: DataFrame, current_hashes: DataFrame
    ) -> DataFrame:
        distinct_digests = current_hashes.select(
            "digest", col("digest").alias("intact")
        ).distinct()
        fallback_digests = current_hashes.groupBy("doc_id").agg(
            F.min("digest").alias("changed")
        )
        matched = join_summary(leaves, distinct_digests, "digest", "left")
        matched = join_summary(matched, fallback_digests, "doc_id", "left")
        resolved = matched.withColumn("found", nvl("intact", "changed")).drop(
            "intact", "changed"
        )
        return self._prove(resolved, tile_proofs).withColumn(
            "verified", equal_null("folded_root", "root")
        )

    def _prove(self, leaves: DataFrame, tile_proofs: DataFrame) -> DataFrame:
        """Compute proofs and roots for whole tiles of ``leaves``, given only those tiles' proofs."""
        return _with_proofs(leaves, tile_proofs, self.shape, "found").select(
            "doc_id",
            "source",
            col("digest").alias("leaf"),
            "subroot",
            lit(self.root).cast("string").alias("root"),
            "proof",
            "folded_root",
        )


def write_manifest(
    docs: DataFrame, folder: str, config: MerkleConfig | None = None
) -> Manifest:
    """Write a Merkle manifest of ``docs`` to the new ``folder``. No text is shuffled or stored.

    Until one node remains, each group of ``arity`` nodes is replaced by the hash of their hex
    digests; the last group may be smaller, even a single node. Sources are ordered by UTF-8 bytes,
    nulls first. Every row is a leaf, including duplicates; equal ids are ordered by leaf hash, and
    null ids sort last. Null and empty fields hash differently, and extra columns are ignored.
    """
    spark = docs.sparkSession
    config = config or MerkleConfig()
    configure_session(spark)
    leaf_hashes = docs.select(
        col("doc_id").cast("long"), "source", config.leaf().alias("digest")
    )
    with Scratch(spark) as scratch:
        leaves, n_sources, max_width = _assign_leaf_positions(
            scratch.store(leaf_hashes, "leaves"), scratch
        )
        tile_roots = scratch.store(_compute_tile_roots(leaves, config), "tiles")
        *source_tiers, subroots = _build_tiers(
            tile_roots, -(-max_width // config.tile_size), config, scratch
        )

        source_nodes = with_position(
            subroots.select(col("tree").alias("below"), "digest"), ["below"]
        )
        top_tree_columns = {
            "tree": lit(0).cast("long"),
            "width": lit(n_sources).cast("long"),
        }
        *top_tiers, root_df = _build_tiers(
            source_nodes.withColumns(top_tree_columns), n_sources, config, scratch
        )
        root = next((row.digest for row in root_df.collect()), None)

        proofs = root_df.withColumn("proof", array().cast(from_arrow_type(_PROOF_TYPE)))
        proofs = _propagate_proofs(top_tiers, proofs, config, scratch)
        proofs = proofs.withColumns(
            {"tree": col("below"), "position": lit(0).cast("long")}
        )
        proofs = _propagate_proofs(source_tiers, proofs, config, scratch)
        proofs.select("tree", "position", "proof").write.parquet(
            files.join(folder, _TILES)
        )
        leaves_with_subroots = leaves.join(
            subroots.select("tree", col("digest").alias("subroot")), "tree"
        )
        leaves_with_subroots.write.parquet(
            files.join(folder, _LEAVES), compression="zstd"
        )
    summary = json.dumps({"root": root, "shape": asdict(config)})
    files.write_text(spark, files.join(folder, _SUMMARY), summary)
    return Manifest(spark, folder)


def _assign_leaf_positions(
    leaf_hashes: DataFrame, scratch: Scratch
) -> tuple[DataFrame, int, int]:
    """Add each leaf's source ``tree``, that tree's ``width``, and the leaf's ``position`` in it.

    Also returns the number of trees and the maximum width. Tree ids ascend in source order.
    """
    numbered = with_position(
        leaf_hashes, ["source", asc_nulls_last("doc_id"), "digest"]
    )
    trees = numbered.groupBy(col("source").alias("name")).agg(
        F.min("position").alias("tree"), count("*").alias("width")
    )
    trees = scratch.store(trees, "trees")
    leaves = numbered.join(trees, equal_null("source", "name")).drop("name")
    leaves = leaves.withColumn("position", col("position") - col("tree"))
    return leaves, *trees.agg(count("*"), zeroifnull(F.max("width"))).first()


def _build_tiers(
    nodes: DataFrame, max_width: int, config: MerkleConfig, scratch: Scratch
) -> list[DataFrame]:
    """Return ``nodes`` and all tiers above it. The last tier has one node per tree."""
    tiers = [nodes]
    while max_width > 1:
        tiers.append(scratch.store(_compute_tile_roots(tiers[-1], config), "tier"))
        max_width = -(-max_width // config.tile_size)
    return tiers


def _propagate_proofs(
    tiers: Sequence[DataFrame],
    proofs: DataFrame,
    config: MerkleConfig,
    scratch: Scratch,
) -> DataFrame:
    """Propagate ``proofs`` from the tier above ``tiers`` down to the bottom tier and return it."""
    for nodes in reversed(tiers):
        proofs = scratch.store(_with_proofs(nodes, proofs, config, "digest"), "proofs")
    return proofs


def _group_by_tile(nodes: DataFrame, config: MerkleConfig) -> GroupedData:
    return nodes.withColumn("tile", config.tile()).groupBy("tree", "tile")


def _compute_tile_roots(nodes: DataFrame, config: MerkleConfig) -> DataFrame:
    """Compute the next tier, with one root node for each tile of ``nodes``."""

    def compute_tile_root(tile: pa.Table) -> pa.Table:
        (node,) = tile.slice(0, 1).to_pylist()
        digest, _ = _build_subtree(tile.sort_by("position"), config)
        width = -(-node["width"] // config.tile_size)
        location = {"tree": node["tree"], "position": node["tile"], "width": width}
        return pa.Table.from_pylist([{**location, "digest": digest.decode()}])

    projected = nodes.select("tree", "position", "width", "digest")
    return _group_by_tile(projected, config).applyInArrow(
        compute_tile_root, _NODES_SCHEMA
    )


def _with_proofs(
    nodes: DataFrame, tile_proofs: DataFrame, config: MerkleConfig, digest_col: str
) -> DataFrame:
    """Add each node's ``proof`` and ``folded_root``, the root recomputed from ``digest_col``."""

    def build_proofs(tile: pa.Table, tile_root: pa.Table) -> pa.Table:
        tile = tile.sort_by("position").drop_columns("tile")
        paths = [load_proof(tile_root["proof"][0].as_py())]
        for level in reversed(_build_subtree(tile, config)[1]):
            pairs = zip(level, paths, strict=True)
            paths = [[step, *path] for steps, path in pairs for step in steps]
        pairs = zip(to_utf8_bytes(tile[digest_col]), paths, strict=True)
        roots = [
            compute_root(digest, path) if digest else None for digest, path in pairs
        ]
        proofs = pa.array([[step[:2] for step in path] for path in paths], _PROOF_TYPE)
        tile = tile.append_column("proof", proofs)
        return tile.append_column("folded_root", pa.array(roots, pa.string()))

    schema = nodes.schema.toNullable()
    schema = schema.add("proof", from_arrow_type(_PROOF_TYPE)).add(
        "folded_root", "string"
    )
    grouped_proofs = tile_proofs.select("tree", "position", "proof").groupBy(
        "tree", "position"
    )
    return (
        _group_by_tile(nodes, config)
        .cogroup(grouped_proofs)
        .applyInArrow(build_proofs, schema)
    )


def _build_subtree(
    tile: pa.Table, config: MerkleConfig
) -> tuple[bytes, list[list[list[ProofStep]]]]:
    """Return a sorted tile's root digest and its proof steps by level (bottom up) and parent.

    The height depends on the width of the whole tree, so a partial last tile is as tall as the rest.
    """
    digests, width, levels = to_utf8_bytes(tile["digest"]), tile["width"][0].as_py(), []
    while width > 1 and len(levels) < config.tile_levels:
        sibling_groups = (
            digests[i : i + config.arity] for i in range(0, len(digests), config.arity)
        )
        digests, steps = zip(*map(_hash_children, sibling_groups), strict=True)
        levels.append(steps)
        width = -(-width // config.arity)
    return digests[0], levels


def _hash_children(children: Sequence[bytes]) -> tuple[bytes, list[ProofStep]]:
    state, steps = hashlib.sha256(), []
    for i, child in enumerate(children):
        steps.append(
            ProofStep(b"".join(children[:i]), b"".join(children[i + 1 :]), state.copy())
        )
        state.update(child)
    return state.hexdigest().encode(), steps
