"""Test bottom-k near-duplicate detection against exact all-pairs Jaccard similarity."""

import random
from collections import Counter

import numpy as np
import pytest

from lampboard.llm.frames import Scratch
from lampboard.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.helpers import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    brute_force_components,
    random_words,
    min_id,
    with_conflicting_columns,
)


def brute_force_clusters(rows: list[tuple], n_words: int) -> Counter:
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - n_words + 1, bool(words)))
        return {tuple(words[start : start + n_words]) for start in starts}

    def is_similar(a, b):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        return n_shared and 100 * n_shared >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        )

    shingle_sets = [get_shingles(text) for _, text in rows]
    cluster_ids = [
        min_id(rows[n][0] for n in group)
        for group in brute_force_components(len(rows), is_similar)
    ]
    annotated_rows = zip(rows, shingle_sets, cluster_ids, strict=True)
    return Counter(
        (row[0], len(shingles), cluster_id, row[0] == cluster_id)
        for row, shingles, cluster_id in annotated_rows
    )


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = random_words(
            rng.random(), rng.randrange(3), vocabulary=40
        )
    return words


def make_near_duplicate_rows() -> list[tuple]:
    """Generate clusters around a base text and chains of cumulative edits, with many pairs near the threshold."""
    rng, texts = random.Random(1), []
    for n_words, n_copies in [(12, 10), (45, 30), (150, 90), (900, 8)]:
        base = mutated = random_words(n_words, n_words)
        for _ in range(n_copies):
            mutated = apply_random_edits(mutated, 1 + n_words // 80, rng)
            texts += [
                apply_random_edits(base, rng.randrange(2 + n_words // 12), rng),
                mutated[::-1],
            ]
    rng.shuffle(texts)
    return [(n, " ".join(words)) for n, words in enumerate(texts)]


@pytest.mark.parametrize(
    ("n_words", "max_list"), [(2, 1), (2, 32), (2, 10_000), (5, 8)]
)
def test_finds_all_matches_in_short_and_oversized_posting_lists(
    spark, n_words, max_list
):
    rows = make_near_duplicate_rows()
    groups_df = find_near_duplicate_groups(
        make_documents(spark, rows), SimilarityConfig(n_words, max_list=max_list)
    )
    expected = brute_force_clusters(rows, n_words)
    assert to_multiset(groups_df) == expected
    assert 20 < sum(is_canonical for *_, is_canonical in expected) < len(rows) - 100


def test_edge_cases_and_threshold_boundary_match_brute_force(spark):
    long_doc = random_words("book", 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one TWO",
        "É a",
        "é a",
        " ".join(long_doc),
        " ".join(long_doc[900:]),
    ]
    for size in (5, 100, 1_000):
        at_threshold = random_words(("on", size), size + 1)
        below_threshold = random_words(("below", size), size + 1)
        texts += map(
            " ".join,
            [
                at_threshold,
                at_threshold[size // 5 :],
                below_threshold,
                below_threshold[size // 5 + 1 :],
            ],
        )
    rows = [*enumerate(texts, start=-2), (1, "one"), (1, "another text"), (None, "one")]
    rows += [
        (None, "only without an id"),
        (None, "ONLY without an id"),
        (2**63 - 1, "last id"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "size", "first")
    assert to_multiset(
        find_near_duplicate_groups(docs, SimilarityConfig(2))
    ) == brute_force_clusters(rows, 2)


def test_keeps_one_row_per_group(spark):
    text = " ".join(random_words(1, 80))
    other_text = " ".join(random_words(2, 80))
    rows = [(4, text), (4, text), (5, f"{text} more"), (None, text), (None, other_text)]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, (6, None), (7, None), (8, "")])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(4, text), (None, other_text), (6, None), (7, None), (8, "")]
    assert to_multiset(deduped_df.select("doc_id", "text")) == Counter(expected)


@pytest.fixture
def verified(monkeypatch) -> list[frozenset]:
    """Record the candidate pairs that are verified by comparing their texts."""
    pairs, original_store = [], Scratch.store

    def spy_store(scratch, df, label):
        stored_df = original_store(scratch, df, label)
        if label == "likely":
            pairs.extend(map(frozenset, stored_df.collect()))
        return stored_df

    monkeypatch.setattr(Scratch, "store", spy_store)
    return pairs


def test_templated_pages_avoid_all_pairs_verification(spark, verified):
    # Most pairs of these synthetic pages have a similarity near 0.7, and a few reach the threshold.
    rng = random.Random(3)
    template = random_words("template", 400)
    choices = np.array([[rng.randrange(3) for _ in range(50)] for _ in range(2_000)])
    pages = [
        " ".join(
            f"{n}-{page_choices[n // 8]}" if n % 8 == 4 else word
            for n, word in enumerate(template)
        )
        for page_choices in choices
    ]
    n_unshared = 2 * (choices[:, None] != choices).sum(axis=2)
    is_similar = 100 * (399 - n_unshared) >= 80 * (399 + n_unshared)
    cluster_ids = [
        min(group)
        for group in brute_force_components(len(pages), lambda a, b: is_similar[a, b])
    ]
    assert 100 < len(set(cluster_ids)) < 1_900

    groups_df = find_near_duplicate_groups(
        make_documents(spark, enumerate(pages)), SimilarityConfig(2)
    )
    assert to_multiset(groups_df) == Counter(
        (n, 399, cluster_id, n == cluster_id)
        for n, cluster_id in enumerate(cluster_ids)
    )
    assert len(set(verified)) == len(verified) < 30 * len(pages)


def test_large_cluster_avoids_all_pairs_verification(spark, verified):
    rng = random.Random(2)
    base = random_words("crowd", 200)
    rows = [(n, " ".join(apply_random_edits(base, 2, rng))) for n in range(2_000)]
    assert [
        row.doc_id
        for row in drop_near_duplicates(make_documents(spark, rows)).collect()
    ] == [0]
    assert len(verified) < 15 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
