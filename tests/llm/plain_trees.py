"""Reference Merkle manifest, built in memory level by level without tiling or saved hash states."""

import hashlib
from itertools import groupby
from typing import NamedTuple

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class ManifestEntry(NamedTuple):
    row: dict
    leaf: str
    subroot: str
    root: str
    proof: tuple[tuple[str, str], ...]


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = (row[name] for name in FIELDS)
    return sha256(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def compute_root_from_proof(digest: str, proof) -> str:
    for left, right in proof:
        digest = sha256(left, digest, right)
    return digest


def build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[tuple]]:
    """Return the root hash and the inclusion proof of each input node."""
    proofs, leaves_per_node = [() for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
        for i in range(len(proofs)):
            parent, offset = divmod(i // leaves_per_node, arity)
            proofs[i] += (
                (
                    "".join(groups[parent][:offset]),
                    "".join(groups[parent][offset + 1 :]),
                ),
            )
        nodes, leaves_per_node = [
            sha256(*group) for group in groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def build_manifest(rows: list[dict], arity: int = 3) -> list[ManifestEntry]:
    def sort_key(row: dict) -> tuple:
        source, doc_id = row["source"], row["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is None,
            doc_id,
            leaf_of(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["source"])
    ]
    subtrees = [build_merkle_tree(list(map(leaf_of, group)), arity) for group in groups]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        ManifestEntry(row, leaf_of(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs, strict=True
        )
        for row, proof in zip(group, proofs, strict=True)
    ]
