"""Tests for the toxicity model: FTRL updates, learned features and held-out accuracy."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from lampboard.llm import queries
from lampboard.llm.toxicity import (
    Ftrl,
    _iter_feature_occurrences,
    _sample_examples,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.helpers import get_final_plan, to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    collect_records,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def make_labeled_example(n: int) -> tuple[str, int]:
    """Return ``(text, label)``; toxic texts contain a synthetic unigram, bigram or skip-gram."""
    filler = random_words(n, 30, vocabulary=300)
    toxic = [["Grobble!"], ["sour", "turnip"], ["go", f"any{n}", "away"]]
    harmless = [["turnip", "sour"], ["away", "go"], []]
    phrase = [*toxic, *harmless, *harmless][n % 9]
    return " ".join([*filler[:10], *phrase, *filler[10:]]), int(n % 9 < 3)


@pytest.fixture(scope="module")
def training(spark):
    rows = [(n, make_labeled_example(n)[0]) for n in range(900)]
    labels = [(n, make_labeled_example(n)[1]) for n in range(900)]
    rows += [rows[0], (None, "no id"), (1_000, None), (1_001, "no label")]
    labels += [labels[0], (None, 1), (1_000, 0), (1_001, None), (1_002, 1)]
    return with_conflicting_columns(
        make_documents(spark, rows), "label"
    ), spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training)


def test_ftrl_updates_match_hand_computed_values():
    optimizer = Ftrl(alpha=1.0, beta=1.0, l1=0.25, l2=0.0)
    first_state = optimizer.learn(np.zeros((2, 3)), np.ones(3), [(np.array([0, 1]), 1)])
    assert first_state.tolist() == [[-0.5, -0.5, 0], [0.25, 0.25, 0]]
    assert optimizer.weights(*first_state) == pytest.approx([1 / 6, 1 / 6, 0])

    gradient = 1 / (1 + math.exp(-1 / 6))
    sum_sq = 0.25 + gradient**2
    second_state = optimizer.learn(first_state, np.ones(3), [(np.array([1]), 0)])
    assert second_state[:, 1] == pytest.approx(
        [gradient - 0.5 - (sum_sq**0.5 - 0.5) / 6, sum_sq]
    )
    assert optimizer.weights(*second_state) == pytest.approx([1 / 6, 0, 0])


def reference_ftrl(
    examples: list[tuple[int, set, int]], n_shards: int, epochs: int
) -> dict:
    """Train dict-based FTRL on ``(text_hash, features, label)`` and return the nonzero weights."""
    optimizer = Ftrl()
    positive_rate = np.mean([label for *_, label in examples])
    counts = Counter(
        (feature, label) for _, features, label in examples for feature in features
    )
    ratios = {
        f: (counts[f, 1] / positive_rate + 10)
        / (counts[f, 0] / (1 - positive_rate) + 10)
        for f, _ in counts
    }
    values = {"bias": 1.0} | {f: abs(math.log(ratio)) for f, ratio in ratios.items()}

    def compute_weight(z: float, sum_sq: float) -> float:
        thresholded = math.copysign(max(abs(z) - optimizer.l1, 0), -z)
        return thresholded / (
            (optimizer.beta + sum_sq**0.5) / optimizer.alpha + optimizer.l2
        )

    state = dict.fromkeys(values, (0.0, 0.0))
    for _ in range(epochs):
        shards = [dict(state) for _ in range(n_shards)]
        for text_hash, features, label in sorted(examples):
            shard = shards[text_hash % n_shards]
            weights = {f: compute_weight(*shard[f]) for f in [*features, "bias"]}
            error = (
                1 / (1 + math.exp(-sum(w * values[f] for f, w in weights.items())))
                - label
            )
            for f, w in weights.items():
                (z, old_sum_sq), gradient = shard[f], error * values[f]
                new_sum_sq = old_sum_sq + gradient**2
                shard[f] = (
                    z
                    + gradient
                    - (new_sum_sq**0.5 - old_sum_sq**0.5) / optimizer.alpha * w,
                    new_sum_sq,
                )
        state = {
            f: [sum(shard[f][i] for shard in shards) / n_shards for i in (0, 1)]
            for f in state
        }
    return {
        f: compute_weight(*state[f]) * values[f]
        for f in state
        if compute_weight(*state[f])
    }


@pytest.mark.parametrize("n_shards", [1, 3])
def test_model_matches_reference_ftrl(spark, monkeypatch, n_shards):
    monkeypatch.setattr("lampboard.llm.toxicity._EXAMPLES_PER_SHARD", 300 // n_shards)
    docs = make_documents(spark, [(n, make_labeled_example(n)[0]) for n in range(300)])
    labels = spark.createDataFrame(
        [(n, make_labeled_example(n)[1]) for n in range(300)], LABELS_SCHEMA
    )
    examples = [
        (
            text_hash,
            {
                int(f)
                for _, features in _iter_feature_occurrences(pa.array([text]))
                for f in features
            },
            make_labeled_example(n)[1],
        )
        for n, text, text_hash in docs.select("*", xxhash64("text")).collect()
    ]
    model = train_toxicity(docs, labels, epochs=4)
    weights = dict(
        zip(model.features.tolist(), model.weights, strict=True), bias=model.bias
    )
    assert weights == pytest.approx(
        reference_ftrl(examples, n_shards, epochs=4), abs=1e-4
    )


def test_learns_rare_toxic_term_among_many_more_frequent_features(spark):
    # Each of 320,000 features occurs in five texts; the synthetic toxic term occurs in only four.
    filler = [
        f"{n} " + " ".join(random_words(n % 40, 2_000, 10**9)) for n in range(200)
    ]
    rows = [*enumerate(filler), *((200 + n, f"a{n} snarfle b{n}") for n in range(4))]
    labels = spark.createDataFrame([(n, int(n >= 200)) for n, _ in rows], LABELS_SCHEMA)
    model = train_toxicity(make_documents(spark, rows), labels)
    docs = make_documents(spark, [(1, "you snarfle"), (2, "you there")])
    assert [row["doc_id"] for row in collect_records(drop_toxic(docs, model, 0.3))] == [
        2
    ]


def test_sampling_resolves_label_conflicts_as_toxic_and_keeps_one_text_per_id(spark):
    rows = [(1, "split id"), (2, "copied"), (3, "copied"), (4, "this"), (4, "that")]
    labels = spark.createDataFrame(
        [(1, 0), (1, 1), (2, 0), (3, 1), (4, 0)], LABELS_SCHEMA
    )
    docs = make_documents(spark, rows)
    min_hash_text = docs.filter("doc_id = 4").orderBy(xxhash64("text")).first().text
    expected = [("copied", 1), ("split id", 1), (min_hash_text, 0)]
    assert (
        to_sorted_tuples(_sample_examples(docs, labels, 10).select("text", "label"))
        == expected
    )


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    unseen_docs = make_documents(
        spark, [(n, make_labeled_example(n)[0]) for n in range(2_000, 2_180)]
    )
    scored = collect_records(score_toxicity(unseen_docs, model))
    assert all(
        (row["score"] >= 0.3) == make_labeled_example(row["doc_id"])[1]
        for row in scored
    )
    assert len(model.weights) < 200


def test_detects_single_toxic_term_at_end_of_long_text(spark, model):
    long_text = " ".join(f"new{n}" for n in range(200_000))
    docs = make_documents(spark, [(1, long_text), (2, f"{long_text} “GROBBLE”")])
    assert [row["doc_id"] for row in collect_records(drop_toxic(docs, model, 0.3))] == [
        1
    ]


def test_scores_every_edge_case_row(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (3, "one")]
    scored = collect_records(
        score_toxicity(
            with_conflicting_columns(make_documents(spark, rows), "score"), model
        )
    )
    assert [row["score"] for row in scored] == [scored[0]["score"]] * len(rows)
    assert scored[0]["score"] == pytest.approx(1 / (1 + math.exp(-model.bias)))
    assert score_toxicity(make_documents(spark, []), model).isEmpty()


def test_sharded_training_is_independent_of_input_partitioning(
    spark, training, monkeypatch
):
    monkeypatch.setattr("lampboard.llm.toxicity._EXAMPLES_PER_SHARD", 200)
    docs, labels = training
    first_model, second_model = (
        train_toxicity(docs.repartition(n), labels, max_examples=600, epochs=2)
        for n in (1, 5)
    )
    assert first_model.weights.tolist() == second_model.weights.tolist()
    (row,) = collect_records(
        score_toxicity(make_documents(spark, [(1, "grobble")]), first_model)
    )
    assert row["score"] > 0.5


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_scores_are_zero_without_toxic_examples(spark, labels):
    docs = make_documents(spark, [(1, "some text"), (2, None)])
    model = train_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row["score"] for row in collect_records(score_toxicity(docs, model))] == [
        0,
        0,
    ]


def test_query_is_accurate_without_leaking_held_out_labels(spark, small_dir, tmp_path):
    labels = pq.read_table(f"{small_dir}/labels.parquet").to_pandas()
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    labels.assign(toxic=labels.toxic ^ is_held_out).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")

    result = queries.toxicity_scores(spark, str(tmp_path))
    assert "Exchange" not in get_final_plan(result)
    predictions = labels.merge(result.toPandas(), on="doc_id")
    assert predictions.held_out.tolist() == is_held_out.tolist()
    assert ((predictions.score >= 0.3) == predictions.predicted).all()
    held_out = predictions[predictions.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.6
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.03
