"""Test importance resampling against an in-memory reference implementation."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lampboard.llm import queries
from lampboard.llm.importance import (
    ResamplingConfig,
    resample,
    compute_importance_weights,
)
from tests.helpers import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    collect_records,
    with_conflicting_columns,
)

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def gumbel_noise(seed: int, key: object) -> int:
    hash_value = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))


def brute_force(
    rows: list[tuple], target: list[str], config: ResamplingConfig
) -> Counter:
    def tokenize(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def hash_ngrams(text):
        words = tokenize(text)
        ngrams = [
            words[i : i + n + 1]
            for n in range(config.max_gram)
            for i in range(len(words) - n)
        ]
        return [
            zlib.crc32(" ".join(ngram).encode()) % config.n_buckets for ngram in ngrams
        ]

    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    source_total = source_counts.total() + config.n_buckets
    target_total = target_counts.total() + config.n_buckets
    metrics = {}
    for doc_id, text in rows:
        ratios = [
            (target_counts[b] + 1)
            * source_total
            / ((source_counts[b] + 1) * target_total)
            for b in hash_ngrams(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // (
            len(ratios) or 1
        )
        noise = gumbel_noise(config.seed, text if doc_id is None else doc_id)
        metrics[doc_id, text] = (len(ratios), weight, weight + noise)
    eligible = [row for row in metrics if len(tokenize(row[1])) >= config.min_words]
    eligible.sort(key=lambda row: (-metrics[row][2], row[0] is None, row[0]))
    ranks = {
        row: n
        for n, row in enumerate(eligible[: config.percent * len(eligible) // 100], 1)
    }
    return Counter((row[0], *metrics[row], ranks.get(row)) for row in rows)


def texts(spark, target: list[str]):
    return with_conflicting_columns(
        make_documents(spark, enumerate(target)).drop("doc_id"), "buckets"
    )


@pytest.mark.parametrize(
    "how",
    [
        ResamplingConfig(25, seed=7),
        ResamplingConfig(100, min_words=1, max_gram=3, n_buckets=70_001),
    ],
)
def test_edge_cases_match_brute_force(spark, many_partitions, how):
    regular_texts = [" ".join(random_words(n, 15 + n % 10, 40)) for n in range(80)]
    long_text = ", Éé-".join(random_words("long", 30_000, 900))
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *regular_texts, long_text, "Don't_STOP{now}`9@z"], -5
        )
    ]
    rows += [
        rows[15],
        rows[15],
        (10, regular_texts[7]),
        (None, regular_texts[8]),
        (None, regular_texts[9]),
    ]
    target = [*regular_texts[:5], regular_texts[0], None, "", EDGE_CASE_TEXTS[7]]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "Score", "lot", "position"
    )
    weighted_rows = collect_records(
        compute_importance_weights(docs, texts(spark, target), how)
    )
    actual = Counter(tuple(map(row.get, COLUMNS)) for row in weighted_rows)
    assert actual == brute_force(rows, target, how)


def test_tie_at_cutoff_is_broken_by_smaller_id(spark):
    ((tied_noise, _),) = Counter(gumbel_noise(0, n) for n in range(500)).most_common(1)
    smaller_id, larger_id, *_ = [
        n for n in range(500) if gumbel_noise(0, n) == tied_noise
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [(larger_id, "same"), (smaller_id, "same")]), "drawn"
    )
    sampled_df = resample(
        docs, texts(spark, ["same"]), ResamplingConfig(50, min_words=1)
    )
    assert sampled_df.columns == docs.columns
    assert [row["doc_id"] for row in collect_records(sampled_df)] == [smaller_id]


def test_sample_favors_target_distribution(spark):
    def make_text(seed: int, topic: str) -> str:
        return " ".join(topic + word for word in random_words(seed, 50, 10))

    docs = make_documents(
        spark, [(n, make_text(n, "sea" if n % 5 else "sky")) for n in range(500)]
    )
    target = texts(spark, [make_text(-n, "sky") for n in range(200)])
    sampled_ids = [
        row["doc_id"]
        for row in collect_records(resample(docs, target, ResamplingConfig(10)))
    ]
    assert len(sampled_ids) == 50
    assert sum(n % 5 == 0 for n in sampled_ids) >= 47


def test_handles_empty_source_or_target(spark):
    rows = [(1, "a b"), (2, None)]
    config = ResamplingConfig(100, min_words=0)
    weighted_df = compute_importance_weights(
        make_documents(spark, rows), texts(spark, []), config
    )
    assert to_multiset(weighted_df.select(COLUMNS)) == brute_force(rows, [], config)
    assert compute_importance_weights(
        make_documents(spark, []), texts(spark, ["a"]), config
    ).isEmpty()


@pytest.mark.parametrize(
    "options", [{"percent": 101}, {"max_gram": 0}, {"n_buckets": 2**23}]
)
def test_rejects_invalid_config(options):
    with pytest.raises(ValueError):
        ResamplingConfig(**{"percent": 1, **options})


def test_query_matches_brute_force(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    target = pq.read_table(f"{small_dir}/benchmark.parquet")["text"].to_pylist()
    rows = [(row["doc_id"], row["text"]) for row in docs]
    expected = brute_force(rows, target, ResamplingConfig(25, seed=7))
    assert to_multiset(queries.importance_sample(spark, small_dir)) == expected
