"""Cluster near-duplicate documents using bottom-k MinHash sketches.

A sketch holds the k smallest values of one hash function over a document's shingles (Broder, "On
the Resemblance and Containment of Documents", 1997). An inverted index on those values generates
candidate pairs, the sketch of each pair's union estimates its similarity, and pairs that may reach
the threshold are verified exactly against the text.

Three optimisations reduce the candidate pairs without losing any edge that passes the estimate.
Documents with identical shingle sets collapse into one node. Each sketch is indexed only under its
rarest values, using the prefix filter of Bayardo, Ma and Srikant (2007). Finally, long posting
lists are not self-joined: their members are reindexed on their full shingle sets, linked to the
centre of each new list, and compared further only if they are still in different groups. That last
comparison, which is all-pairs for many pages built from one template, runs in tiles on hashed
shingle sets. Only the edges it finds are verified against the text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from lampboard.llm.frames import (
    DOC_KEY,
    Scratch,
    annotate_with_row_number,
    document_key,
    configure_session,
    store,
    unique_column_name,
)
from lampboard.llm.groups import with_group, with_group_minimum
from lampboard.llm.words import (
    TokenizedTexts,
    changes,
    ngram_hashes,
    split_batches,
    run_starts_and_lengths,
    to_utf8_bytes,
)
from lampboard.operators.graphs import connected_components
from lampboard.operators.joins import broadcast_if_small, join_summary, anti_join
from lampboard.operators.ordering import first_per_key, with_position

_SKETCH_BITS, _SET_BITS = 256, 512
_SETS_PER_BLOCK = 256
_VALUES_PER_PRODUCT = 8_192
_SKETCH_SCHEMA = (
    "doc_id long, doc long, variant long, size long, digest binary, sketch array<long>, "
    "sketch_parity array<long>, set_parity array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Two documents are linked if the Jaccard similarity of their ``shingle_words``-word shingle sets
    is at least ``threshold``. Text is split on ASCII whitespace, and only A to Z are lowercased. A
    text with fewer words forms a single shingle. With sketches of ``sketch_size`` values, the false
    negative rate is at most ``miss_chance`` for pairs exactly at the threshold, and far lower for
    more similar pairs. Posting lists of up to ``max_list`` documents are self-joined directly; this
    setting does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_chance: float = 1e-6
    max_list: int = 32

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError(
                "Need a threshold in (0, 1], and shingles and sketches of some size."
            )

    def reached(self, shared, total):
        """Return whether ``shared / total`` meets the threshold, avoiding rounding error."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return shared * ratio.denominator >= total * ratio.numerator

    def least_shared(self, size: Column) -> Column:
        """Return the minimum overlap between a shingle set of ``size`` and any near duplicate."""
        return greatest(ceil(size * self.threshold - 1e-6), lit(1))

    def least_agreeing(self) -> int:
        """Return how many values of a full union sketch two documents must share to be linked."""
        k, p = self.sketch_size, self.threshold
        binomial_cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)
        )
        return max(
            sum(probability <= self.miss_chance for probability in binomial_cdf), 1
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. Texts that are null or have no words match nothing. Duplicate rows get
    identical results. Rows with a null id are matched as usual but never supply a component's id.
    A component made up only of such rows has a null id, and its rows are marked as kept.
    """
    clusters = _cluster_documents(docs, similarity or SimilarityConfig())
    component_id = col("first.doc_id")
    return clusters.select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    previous_docs: DataFrame | None = None,
) -> DataFrame:
    """Keep one row, with the smallest id, from each group of ``find_near_duplicate_groups``.

    Cleaning can hide a near duplicate, for example by removing the lines it shares with the
    original. Pass the texts from before such a step as ``previous_docs (doc_id, text)`` to also
    drop documents whose previous text is in a group with a smaller id from ``docs``. Rows with a
    null id, and ids with multiple texts in ``docs``, are compared on their current text only.
    """
    similarity = similarity or SimilarityConfig()
    if previous_docs is None:
        canonical_keys = (
            _cluster_documents(docs, similarity).select("first.*").distinct()
        )
    else:
        canonical_keys = _find_canonical_keys(docs, previous_docs, similarity)
    keep_col = unique_column_name(docs, "stays")

    def build_keep_flag(match: Column, row_number: Column) -> Column:
        return struct((match.isNotNull() & (row_number == 1)).alias(keep_col))

    return (
        annotate_with_row_number(docs, canonical_keys, build_keep_flag)
        .filter(keep_col)
        .drop(keep_col)
    )


def _find_canonical_keys(
    docs: DataFrame, previous_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the keys of documents whose current and previous texts are all canonical."""
    configure_session(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    previous_docs = previous_docs.select("doc_id", "text")
    keys_by_id = docs.select("doc_id", *document_key()).groupBy("doc_id", "doc")
    single_text_keys = keys_by_id.agg(
        F.min("variant").alias("variant"), F.max("variant").alias("last")
    )
    with Scratch(docs.sparkSession) as scratch:
        single_text_keys = scratch.store(
            single_text_keys.filter("variant = last").drop("last"), "keys"
        )
        changed = previous_docs.to(docs.schema.toNullable()).join(
            single_text_keys.hint("shuffle_hash"), "doc_id"
        )
        changed = scratch.store(
            changed.filter(document_key()[1] != col("variant")), "earlier"
        )
        clusters = _cluster_documents(
            docs.union(changed.select("doc_id", "text")), similarity
        )
        duplicates = clusters.filter(col("doc_id") != col("first.doc_id"))
        changed_keys = anti_join(
            changed.select(*DOC_KEY, "doc_id"), duplicates, "doc_id"
        )
        unchanged_keys = anti_join(
            clusters.select("first.*").distinct(), changed, "doc_id"
        )
        return store(changed_keys.distinct().union(unchanged_keys), "firsts")


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, shingle set ``size`` and canonical document (``first``)."""
    configure_session(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), *document_key(), "text")
    own_key = struct(*DOC_KEY, "doc_id")
    with Scratch(docs.sparkSession) as scratch:
        sketches = texts.mapInArrow(
            partial(_compute_sketches, similarity=similarity), _SKETCH_SCHEMA
        )
        sketches = scratch.store(sketches, "sketches")
        distinct_sets = first_per_key(sketches.filter("size > 0"), ["digest"], DOC_KEY)
        nodes = scratch.store(
            distinct_sets.withColumn("node", monotonically_increasing_id()), "sets"
        )
        components = _LinkSearch(nodes, texts, similarity, scratch).components()
        node_keys = nodes.select("node", "digest", own_key.alias("first"))
        joined = sketches.join(
            with_group_minimum(node_keys, components, "first"), "digest", "left"
        )
        canonical_key = coalesce("first", own_key).alias("first")
        return store(joined.select("doc_id", "size", canonical_key), "near-duplicates")


@dataclass
class _LinkSearch:
    """Finds enough edges between ``nodes`` (distinct shingle sets) to connect every group."""

    nodes: DataFrame
    texts: DataFrame
    similarity: SimilarityConfig
    scratch: Scratch

    def components(self) -> DataFrame:
        """Return the connected components of the near-duplicate graph."""
        similarity = self.similarity
        min_overlap = least(
            similarity.least_shared(col("size")), lit(similarity.least_agreeing())
        )
        postings = self._lists(
            self.nodes.withColumnRenamed("sketch", "values"), min_overlap
        )
        list_lengths = (
            postings.groupBy("value")
            .agg(F.count("*").alias("length"))
            .filter("length > 1")
        )
        postings = self.scratch.store(
            join_summary(postings, list_lengths, "value"), "shared-lists"
        )
        is_short = col("length") <= similarity.max_list
        short_postings = self._described(postings.filter(is_short))
        pairs = self._pairs(
            short_postings, short_postings, col("a.node") < col("b.node")
        )
        long_list_nodes = self.scratch.store(
            postings.filter(~is_short).select("node").distinct(), "crowded"
        )
        if long_list_nodes.isEmpty():
            return connected_components(self._links(pairs))
        return self._with_crowded(long_list_nodes, pairs)

    def _with_crowded(
        self, long_list_nodes: DataFrame, short_list_pairs: DataFrame
    ) -> DataFrame:
        """Return the components after linking ``long_list_nodes`` on their full shingle sets."""
        similarity = self.similarity
        postings = self._lists(
            self._sets_of(long_list_nodes), similarity.least_shared(col("size"))
        )
        postings = self.scratch.store(self._described(postings), "whole-lists")
        # Positional filter: the values remaining from two sets' first match bound their overlap.
        max_overlap = least("a.remaining", "b.remaining")
        may_overlap = similarity.reached(
            max_overlap, col("a.size") + col("b.size") - max_overlap
        )

        n_rarer = col("size") - col("remaining")
        centres = self.scratch.store(
            first_per_key(postings, ["value"], [n_rarer, "node"]), "centres"
        )
        centre_pairs = self._pairs(
            centres, postings, may_overlap & (col("a.node") != col("b.node"))
        )
        components = connected_components(
            self._links(short_list_pairs.unionByName(centre_pairs))
        )

        # Similar sets tend to share their minimum hash, so sorting by it co-locates them in blocks.
        min_hashes = self.nodes.join(long_list_nodes, "node").select(
            "node", get("sketch", 0).alias("least")
        )
        block = floor(col("position") / _SETS_PER_BLOCK).alias("block")
        blocks = with_position(min_hashes, ["least", "node"]).select("node", block)
        postings = postings.join(with_group(blocks, components), "node")
        postings = self.scratch.store(postings, "grouped-lists")
        group_counts = postings.groupBy("value", "group").count()
        largest_groups = first_per_key(
            group_counts, ["value"], [desc("count"), "group"]
        )
        minority_postings = join_summary(
            postings, largest_groups, ["value", "group"], "left_anti"
        )
        is_cross_group = col("a.group") != col("b.group")
        cross_group_edges = self._bridges(
            self._matches(minority_postings, postings, may_overlap & is_cross_group)
        )
        if cross_group_edges.isEmpty():
            return components
        return connected_components(cross_group_edges.union(components))

    def _bridges(self, matches: DataFrame) -> DataFrame:
        """Return enough verified edges to merge the groups that ``matches`` may connect.

        The matches are never materialised or shuffled. They only assign sets to tiles (pairs of
        blocks), and a set is sent to a tile once regardless of how many matches it has there.
        """
        similarity = self.similarity
        tile = sort_array(array("a.block", "b.block")).alias("tile")
        endpoints = (struct(f"{side}.node", f"{side}.group") for side in "ab")
        assignments = matches.select(tile, inline(array(*endpoints))).distinct()
        assignments = self.scratch.store(assignments, "seats")
        if assignments.isEmpty():
            return assignments
        shingle_sets = self._sets_of(assignments.select("node").distinct())
        tiles = assignments.join(shingle_sets, "node").groupBy("tile")
        candidates = tiles.applyInArrow(
            lambda table: _tile_spanning_forest(table, similarity), "a long, b long"
        )
        return self._links(candidates)

    def _sets_of(self, node_ids: DataFrame) -> DataFrame:
        return self._texts_of(node_ids).mapInArrow(
            partial(_compute_shingle_sets, n_words=self.similarity.shingle_words),
            "node long, values array<long>, size long",
        )

    def _lists(self, sets: DataFrame, min_overlap: Column) -> DataFrame:
        """Build an inverted index of ``sets (node, values, size)`` on each set's rarest values.

        Any two sets with at least ``min_overlap`` values in common share a posting list. Values
        unique to one set rank as the rarest but are not indexed. ``remaining`` is the number of the
        set's values from the indexed one onwards, in order of increasing frequency.
        """
        exploded = sets.select(
            "node", min_overlap.alias("need"), explode("values").alias("value")
        )
        counts = exploded.groupBy("value").count().filter("count > 1")
        values_by_frequency = sort_array(collect_list(struct("count", "value")))[
            "value"
        ]
        with_counts = join_summary(exploded, counts, "value")
        shared_values = with_counts.groupBy("node", "need").agg(
            values_by_frequency.alias("all")
        )
        prefix_length = greatest(F.size("all") - col("need") + 1, lit(0)).cast("int")
        postings = shared_values.select(
            "node",
            F.size("all").alias("n_shared"),
            posexplode(F.slice("all", 1, prefix_length)).alias("place", "value"),
        )
        remaining = (col("n_shared") - col("place")).alias("remaining")
        return self.scratch.store(postings.select("value", "node", remaining), "lists")

    def _described(self, postings: DataFrame) -> DataFrame:
        return postings.join(
            self.nodes.select("node", "size", "sketch_parity", "set_parity"), "node"
        )

    def _pairs(self, left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
        return (
            self._matches(left, right, condition)
            .select("a.node", "b.node")
            .toDF("a", "b")
        )

    def _matches(
        self, left: DataFrame, right: DataFrame, condition: Column
    ) -> DataFrame:
        """Join postings ``a`` and ``b`` on ``value`` and ``condition``, pruning by size and parity.

        Each differing parity bit implies at least one value that is present on only one side.
        """
        similarity = self.similarity
        sizes = (col("a.size"), col("b.size"))

        def hamming_distance(parity_col: str, n_bits: int) -> Column:
            a = col(f"a.{parity_col}")
            b = col(f"b.{parity_col}")
            return sum(bit_count(a[i].bitwiseXOR(b[i])) for i in range(n_bits // 64))

        set_distance = hamming_distance("set_parity", _SET_BITS)
        max_sketch_distance = 2 * (similarity.sketch_size - similarity.least_agreeing())
        is_candidate = (
            similarity.reached(least(*sizes), greatest(*sizes))
            & (hamming_distance("sketch_parity", _SKETCH_BITS) <= max_sketch_distance)
            & similarity.reached(sum(sizes) - set_distance, sum(sizes) + set_distance)
        )
        same_value = col("a.value") == col("b.value")
        return left.alias("a").join(
            right.alias("b"), same_value & condition & is_candidate
        )

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Return the ``pairs`` that pass both the MinHash estimate and the exact Jaccard check."""
        similarity = self.similarity
        low = least("a", "b").alias("low")
        high = greatest("a", "b").alias("high")
        unique_pairs = pairs.groupBy(low, high).agg(
            F.min("a").alias("a"), F.max("b").alias("b")
        )
        pair_sketches = _join_pair_values(
            unique_pairs.select("a", "b"), self.nodes.select("node", "sketch")
        )
        union_sketch = F.slice(
            sort_array(array_union("of_a", "of_b")), 1, similarity.sketch_size
        )
        overlap = F.size(array_intersect(union_sketch, array_intersect("of_a", "of_b")))
        min_overlap = least(
            similarity.least_shared(F.size(union_sketch)),
            lit(similarity.least_agreeing()),
        )
        candidates = self.scratch.store(
            pair_sketches.filter(overlap >= min_overlap).select("a", "b"), "likely"
        )
        if candidates.isEmpty():
            return candidates

        @arrow_udf("boolean")
        def is_similar_udf(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                map(
                    partial(_is_similar, similarity),
                    to_utf8_bytes(left),
                    to_utf8_bytes(right),
                ),
                pa.bool_(),
            )

        node_ids = candidates.select(explode(array("a", "b")).alias("node")).distinct()
        texts = self.scratch.store(self._texts_of(node_ids), "texts")
        edges = _join_pair_values(candidates, texts).filter(
            is_similar_udf("of_a", "of_b")
        )
        return self.scratch.store(edges.select("a", "b"), "links")

    def _texts_of(self, node_ids: DataFrame) -> DataFrame:
        """Look up one ``text`` for each ``node`` in ``node_ids``."""
        keys = self.scratch.store(
            self.nodes.join(node_ids, "node").select("node", *DOC_KEY), "wanted"
        )
        matched = self.texts.join(broadcast_if_small(keys, 2 * keys.count()), DOC_KEY)
        return first_per_key(matched, ["node"], DOC_KEY).select("node", "text")


def _join_pair_values(pairs: DataFrame, node_values: DataFrame) -> DataFrame:
    """Add ``of_a`` and ``of_b`` from ``node_values (node, value)``.

    Posting list centres are on side ``a``, which is joined last.
    """
    return pairs.join(node_values.toDF("b", "of_b"), "b").join(
        node_values.toDF("a", "of_a"), "a"
    )


def _is_similar(similarity: SimilarityConfig, *texts: bytes) -> bool:
    def to_shingles(text: bytes) -> set[tuple]:
        words = text.lower().split()
        offsets = range(min(similarity.shingle_words, len(words)))
        return set(zip(*(words[offset:] for offset in offsets), strict=False))

    left, right = map(to_shingles, texts)
    overlap = len(left & right)
    return similarity.reached(overlap, len(left) + len(right) - overlap)


def _tile_spanning_forest(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest over the groups linked by similar hashed sets in one tile."""
    tile = tile.sort_by("node")
    nodes, groups, sizes = (tile[name].to_numpy() for name in ("node", "group", "size"))
    values = tile["values"].combine_chunks().flatten().to_numpy()
    order = np.argsort(values)
    _, frequencies = run_starts_and_lengths(changes(values[order]))
    row_indices = np.repeat(np.arange(len(tile)), sizes)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    col_indices = np.repeat(
        np.arange(np.sum(frequencies > 1)), frequencies[frequencies > 1]
    )
    overlaps = np.zeros((len(tile), len(tile)), np.int64)
    for start, length in zip(
        *run_starts_and_lengths(changes(col_indices // _VALUES_PER_PRODUCT)),
        strict=True,
    ):
        chunk_cols = col_indices[start : start + length] % _VALUES_PER_PRODUCT
        incidence = np.zeros((len(tile), chunk_cols[-1] + 1), np.float32)
        incidence[row_indices[start : start + length], chunk_cols] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    adjacency = similarity.reached(overlaps, sizes[:, None] + sizes - overlaps)
    edges = []
    for a in range(len(tile)):
        neighbours = np.flatnonzero(adjacency[a] & (groups != groups[a]))
        groups_to_merge, first_indices = np.unique(
            groups[neighbours], return_index=True
        )
        edges += [{"a": nodes[a], "b": b} for b in nodes[neighbours[first_indices]]]
        groups = np.where(np.isin(groups, groups_to_merge), groups[a], groups)
    return pa.Table.from_pylist(edges, pa.schema({"a": pa.int64(), "b": pa.int64()}))


def _hash_shingles(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles."""
    words = TokenizedTexts([text.lower() for text in to_utf8_bytes(texts)])
    word_hashes = words.hashes()
    shingle_hashes = ngram_hashes(word_hashes, range(n_words))
    for start, count in zip(words.firsts.tolist(), words.counts.tolist(), strict=True):
        if count >= n_words:
            doc_shingles = shingle_hashes[start : start + count - n_words + 1]
        else:
            doc_shingles = ngram_hashes(
                word_hashes[start : start + count], range(max(count, 1))
            )
        doc_shingles = np.sort(doc_shingles.view(np.int64))
        yield doc_shingles[changes(doc_shingles)]


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    def compute_parity(values: np.ndarray, n_bits: int) -> np.ndarray:
        return np.packbits(
            np.bincount(values & (n_bits - 1), minlength=n_bits) & 1
        ).view(np.int64)

    to_list_array = partial(pa.array, type=pa.list_(pa.int64()))
    for batch in split_batches(batches):
        sets = list(_hash_shingles(batch["text"], similarity.shingle_words))
        sketches = [values[: similarity.sketch_size] for values in sets]
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", *DOC_KEY)},
                "size": [len(values) for values in sets],
                "digest": [xxhash.xxh3_128_digest(values) for values in sets],
                "sketch": to_list_array(sketches),
                "sketch_parity": to_list_array(
                    [compute_parity(values, _SKETCH_BITS) for values in sketches]
                ),
                "set_parity": to_list_array(
                    [compute_parity(values, _SET_BITS) for values in sets]
                ),
            }
        )


def _compute_shingle_sets(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = list(_hash_shingles(batch["text"], n_words))
        yield pa.record_batch(
            {"node": batch["node"], "values": sets, "size": list(map(len, sets))}
        )
