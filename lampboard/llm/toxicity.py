"""Toxicity scoring with sparse logistic regression.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). Features indicate the presence of word n-grams and skip-grams and are not
normalised by length, so a single insult isn't diluted by the harmless words around it. All features
are hashed into a fixed number of buckets, with no frequency cutoff. L1 regularisation alone selects
features, and the result is sparse enough that scoring needs one small broadcast and no shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    log,
    pmod,
    xxhash64,
)

from lampboard.llm.frames import Scratch, configure_session
from lampboard.llm.words import (
    TokenizedTexts,
    changes,
    ngram_hashes,
    run_starts_and_lengths,
    text_slices,
    to_utf8_bytes,
)
from lampboard.operators.ordering import first_per_key

# Word offsets of each feature type: unigrams, bigrams, and bigrams that skip one or two words.
SKIP_GRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
# Size of the hash space, which also bounds everything that training collects or broadcasts.
N_HASH_BUCKETS = 2**24

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OTHER_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_EXAMPLES_PER_SHARD = 4_096
# Additive smoothing of per-class counts, so that rare features don't look predictive by chance.
_PRIOR = 10
# Updates are summed as fixed-point integers, so the model doesn't depend on task completion order.
_FIXED_POINT_SCALE = 2**24


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted hashes of ``features``, their ``weights``, and a ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class Ftrl:
    """The FTRL-proximal optimiser.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 4.0
    l2: float = 0.01

    def weights(self, z: np.ndarray, sum_sq_grads: np.ndarray) -> np.ndarray:
        """Compute weights from the accumulated adjusted gradients ``z`` and squared gradients."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / (
            (self.beta + np.sqrt(sum_sq_grads)) / self.alpha + self.l2
        )

    def learn(
        self,
        state: np.ndarray,
        feature_values: np.ndarray,
        examples: Iterable[tuple[np.ndarray, int]],
    ) -> np.ndarray:
        """Return a copy of ``state`` updated with each ``(indices, label)`` example in order.

        The two rows of ``state`` are ``z`` and the sum of squared gradients. A feature takes its
        value from ``feature_values`` in every example that contains it.
        """
        z, sum_sq_grads = state = state.copy()
        for indices, label in examples:
            old_sum_sq = sum_sq_grads[indices]
            x = feature_values[indices]
            weights = self.weights(z[indices], old_sum_sq)
            gradient = (_sigmoid((weights * x).sum()) - label) * x
            sum_sq_grads[indices] = new_sum_sq = old_sum_sq + gradient**2
            z[indices] += (
                gradient
                - (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)) / self.alpha * weights
            )
        return state


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    epochs: int = 8,
    optimizer: Ftrl | None = None,
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` that have a 0/1 label in ``labels (doc_id, toxic)``.

    Samples at most ``max_examples`` ids by hash and uses all of their features. Null ids and labels
    are ignored, and texts are deduplicated. Conflicting labels for an id or a text resolve to
    toxic. If an id has several texts, the one with the smallest hash is used. If there are no toxic
    examples, the model scores every text 0.

    Each feature's value is its absolute log-count ratio between the two classes (Wang and Manning,
    "Baselines and Bigrams", 2012), so common, neutral words are regularised most strongly.
    """
    spark = docs.sparkSession
    optimizer = optimizer or Ftrl()
    configure_session(spark)
    with Scratch(spark) as scratch:
        examples = scratch.store(
            _sample_examples(docs, labels, max_examples), "examples"
        )
        n_examples, toxic_fraction = examples.agg(count("*"), avg("label")).first()
        if not toxic_fraction:
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), -math.inf)
        n_shards = math.ceil(n_examples / _EXAMPLES_PER_SHARD)
        feature_stats = _compute_feature_values(
            examples, toxic_fraction, max(1 - toxic_fraction, 1 / n_examples)
        )
        # A weight stays zero while ``|z|`` is within the L1 threshold. Until then, ``z`` is the
        # gradient of past epochs averaged over shards, plus the current shard's gradient. Features
        # that can never exceed the threshold affect no prediction, so pruning them is lossless.
        can_exceed_l1 = (
            col("most_gradient") * ((epochs - 1) / n_shards + 1) > optimizer.l1
        )
        candidates = scratch.store(
            feature_stats.filter(can_exceed_l1).select("feature", "value"), "features"
        )
        features, feature_values = map(
            np.array, candidates.toArrow().sort_by("feature").columns
        )
        feature_values = np.append(feature_values, 1.0)
        indices_col = _feature_indices(spark.sparkContext.broadcast(features)).alias(
            "coordinates"
        )
        examples = scratch.store(
            examples.select("lot", "label", indices_col), "coordinates"
        )
        state = np.zeros((2, len(feature_values)))
        for _ in range(epochs):
            state_broadcast = spark.sparkContext.broadcast((state, feature_values))
            updates = scratch.store(
                _train_epoch(examples, n_shards, optimizer, state_broadcast), "steps"
            )
            indices, *update_sums = map(np.array, updates.toArrow().columns)
            state[:, indices] += np.array(update_sums) / (_FIXED_POINT_SCALE * n_shards)
            state_broadcast.destroy()
    weights = optimizer.weights(*state) * feature_values
    nonzero_indices = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features[nonzero_indices], weights[nonzero_indices], float(weights[-1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that ``text`` is toxic.

    The score uses the full text and no other column, ignoring case and punctuation. Null or empty
    texts are scored from the bias alone.
    """
    return docs.withColumn("score", _score_column(docs.sparkSession, model))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    return docs.filter(_score_column(docs.sparkSession, model) < threshold)


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    configure_session(spark)
    model_broadcast = spark.sparkContext.broadcast(
        (model.features, model.weights, model.bias)
    )

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features, weights, bias = model_broadcast.value
        row_idx, feature_idx = find_features(texts, features)
        return pa.array(
            _sigmoid(bias + np.bincount(row_idx, weights[feature_idx], len(texts)))
        )

    return score("text")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct texts with their ``label`` and ``lot``, a hash used to shuffle them."""
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    labels_by_id = (
        binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    sampled_labels = broadcast(
        labels_by_id.orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    labelled = texts.join(sampled_labels, "doc_id").withColumn("lot", xxhash64("text"))
    deduplicated_by_id = first_per_key(labelled, ["doc_id"], ["lot"])
    return first_per_key(deduplicated_by_id, ["lot"], [desc("label")]).select(
        "lot", "label", "text"
    )


def _compute_feature_values(
    examples: DataFrame, toxic_fraction: float, clean_fraction: float
) -> DataFrame:
    """Compute each ``feature``'s ``value`` and its per-epoch gradient bound, ``most_gradient``."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx, hashes = _deduplicate_occurrences(
                _iter_feature_occurrences(batch["text"])
            )
            packed_keys = np.sort(2 * hashes + batch["label"].to_numpy()[row_idx])
            starts, n = run_starts_and_lengths(changes(packed_keys >> 1))
            n_toxic = np.add.reduceat(packed_keys & 1, starts)
            yield pa.record_batch(
                {"feature": packed_keys[starts] >> 1, "n": n, "n_toxic": n_toxic}
            )

    counts = examples.mapInArrow(count_features, "feature long, n long, n_toxic long")
    toxic_count = F.sum("n_toxic")
    clean_count = F.sum("n") - F.sum("n_toxic")
    value = F.abs(
        log(
            (toxic_count / toxic_fraction + _PRIOR)
            / (clean_count / clean_fraction + _PRIOR)
        )
    )
    max_gradient = value * greatest(toxic_count, clean_count)
    return counts.groupBy("feature").agg(
        value.alias("value"), max_gradient.alias("most_gradient")
    )


def _feature_indices(features_broadcast: Broadcast) -> Column:
    """Return the indices of the features in ``text``, followed by the index of the bias term."""

    @arrow_udf("array<int>")
    def extract_indices(texts: pa.Array) -> pa.Array:
        row_idx, feature_idx = find_features(texts, features_broadcast.value)
        indices_per_text = np.split(
            feature_idx, np.searchsorted(row_idx, np.arange(1, len(texts)))
        )
        with_bias = [
            np.append(indices, len(features_broadcast.value)).astype(np.int32)
            for indices in indices_per_text
        ]
        return pa.array(with_bias, pa.list_(pa.int32()))

    return extract_indices("text")


def _train_epoch(
    examples: DataFrame, n_shards: int, optimizer: Ftrl, state_broadcast: Broadcast
) -> DataFrame:
    """Train each shard for one epoch from the broadcast state and values, and sum the updates."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, feature_values = state_broadcast.value
        shard = (
            (indices.values.to_numpy(), label)
            for batch in batches
            for indices, label in zip(
                batch["coordinates"], batch["label"].to_pylist(), strict=True
            )
        )
        deltas = np.rint(
            (optimizer.learn(state, feature_values, shard) - state) * _FIXED_POINT_SCALE
        ).astype(np.int64)
        changed_idx = np.flatnonzero(deltas.any(axis=0))
        yield pa.record_batch(
            {
                "at": changed_idx,
                "z": deltas[0, changed_idx],
                "squares": deltas[1, changed_idx],
            }
        )

    shards = examples.repartitionById(n_shards, pmod("lot", lit(n_shards)).cast("int"))
    updates = shards.sortWithinPartitions("lot").mapInArrow(
        train_shard, "at long, z long, squares long"
    )
    agg_exprs = (F.sum(name).cast("float").alias(name) for name in ("z", "squares"))
    return updates.groupBy(col("at").cast("int")).agg(*agg_exprs)


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _iter_feature_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all feature occurrences in ``texts`` as arrays of row indices and hash buckets."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, _OTHER_SEPARATORS, " ")
    )
    for text_slice in text_slices(normalized):
        words = TokenizedTexts(to_utf8_bytes(normalized[text_slice]), _ASCII_SEPARATORS)
        word_hashes = words.hashes()
        for offsets in SKIP_GRAM_OFFSETS:
            row_idx, window_starts = words.windows(offsets[-1] + 1)
            full_hashes = ngram_hashes(word_hashes, offsets)[window_starts].view(
                np.int64
            )
            yield row_idx + text_slice.start, full_hashes & (N_HASH_BUCKETS - 1)


def _deduplicate_occurrences(
    occurrences: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(
        np.concatenate(
            [row_idx * N_HASH_BUCKETS + hashes for row_idx, hashes in occurrences]
        )
    )
    return np.divmod(pairs[changes(pairs)], N_HASH_BUCKETS)


def find_features(
    texts: pa.Array, known_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find which of the sorted ``known_hashes`` occur in each text.

    Returns parallel arrays of row indices and indices into ``known_hashes``, sorted by both.
    """
    is_known = np.zeros(N_HASH_BUCKETS, bool)
    is_known[known_hashes] = True
    occurrences = (
        (row_idx, hashes, is_known[hashes])
        for row_idx, hashes in _iter_feature_occurrences(texts)
    )
    row_idx, hashes = _deduplicate_occurrences(
        (row_idx[mask], hashes[mask]) for row_idx, hashes, mask in occurrences
    )
    return row_idx, np.searchsorted(known_hashes, hashes)
