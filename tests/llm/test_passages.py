"""Test super-k-mer substring deduplication against a brute-force index of all word windows."""

import math
import random
from collections import Counter, defaultdict

import pytest

from lampboard.llm.passages import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    collect_records,
    with_conflicting_columns,
)


def brute_force_passage_dedup(
    rows: list[tuple], window: int, min_count: int
) -> Counter:
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    doc_ids_by_ngram = defaultdict(list)
    for doc_id, words in tokenized_docs:
        for ngram in get_ngrams(words):
            doc_ids_by_ngram[ngram].append(math.inf if doc_id is None else doc_id)
    min_doc_ids = {
        ngram: min(ids)
        for ngram, ids in doc_ids_by_ngram.items()
        if len(ids) >= min_count
    }
    results = Counter()
    for doc_id, words in tokenized_docs:
        rank = math.inf if doc_id is None else doc_id
        starts = [
            n
            for n, ngram in enumerate(get_ngrams(words))
            if min_doc_ids.get(ngram, rank) < rank
        ]
        removed_positions = {start + n for start in starts for n in range(window)}
        remaining_words = tuple(
            word for n, word in enumerate(words) if n not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), remaining_words] += 1
    return results


def assert_matches_brute_force(spark, rows, window=50, min_count=2, **options):
    docs = with_conflicting_columns(make_documents(spark, rows), "n_words")
    cleaned = collect_records(
        remove_repeated_passages(docs, window, min_count, **options)
    )
    actual = Counter(
        (
            r["doc_id"],
            r["n_words"],
            r["n_removed"],
            tuple((r["text"] or "").encode().split()),
        )
        for r in cleaned
    )
    assert actual == brute_force_passage_dedup(rows, window, min_count)
    assert any(row["n_removed"] for row in cleaned)


@pytest.mark.parametrize(
    ("window", "min_count", "max_bucket"),
    [(1, 2, 1_000), (7, 2, 1_000), (7, 3, 20), (9, 2, 0)],
)
def test_dense_repeats_match_brute_force_in_small_and_oversized_buckets(
    spark, many_partitions, window, min_count, max_bucket
):
    rng = random.Random(window)
    rows = [
        (
            n,
            "".join(
                word + rng.choice([" ", " ", "\n", " \t"])
                for word in random_words(n, n, 3)
            ),
        )
        for n in range(120)
    ]
    assert_matches_brute_force(spark, rows, window, min_count, max_bucket=max_bucket)


def test_injected_passages_and_edge_cases_match_brute_force(spark):
    passage = random_words("passage", 140)
    long_doc = random_words("book", 60_000)
    excerpt_docs = [
        [*random_words(n, n), *passage[n : 45 + 2 * n], *random_words(-n, 40 - n)]
        for n in range(40)
    ]
    word_lists = [
        passage,
        *excerpt_docs,
        long_doc,
        long_doc[5_000:],
        ["la"] * 5_000,
        ["la"] * 50,
        passage * 2,
    ]
    texts = [*map(" ".join, word_lists), " ".join(passage).upper(), *EDGE_CASE_TEXTS]
    same_id_text = " ".join(random_words("own", 60))
    null_id_text = " ".join(random_words("other", 60))
    rows = [
        *enumerate(texts, start=-3),
        (500, same_id_text),
        (500, same_id_text),
        (500, f"{same_id_text} more"),
    ]
    rows += [(None, same_id_text), (None, null_id_text), (None, f"more {null_id_text}")]
    assert_matches_brute_force(spark, rows)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = make_documents(
        spark, [(1, "a b c"), (2, " x\ta  b\nc y\n\nz a b c"), (3, None)]
    )
    cleaned = {
        row["doc_id"]: row
        for row in collect_records(remove_repeated_passages(docs, window=3))
    }
    assert [cleaned[n]["text"] for n in (1, 2, 3)] == ["a b c", " x\ty\n\nz ", None]
    assert cleaned[2]["removed_spans"] == [
        {"start": 1, "stop": 4},
        {"start": 6, "stop": 9},
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()
