"""Tests for fuzzy title matching, validated against a brute-force pairwise comparison."""

import unicodedata
from random import Random

from lampboard.quality.titles import match_titles, find_pairs_one_edit_apart
from tests.helpers import to_sorted_tuples

LISTINGS_SCHEMA = (
    "src_ord long, row_ord long, item_type string, item_id string, title string"
)


def normalize_title(title: str | None) -> str:
    return "".join(unicodedata.normalize("NFKC", title or "").lower().split())


def edit_distance(a: str, b: str) -> int:
    previous_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
        previous_row = row
    return previous_row[-1]


def test_matches_items_with_minimum_edit_distance(spark):
    rng = Random(9)
    letters = [
        "a",
        "A",
        "Ａ",
        "b",
        "ガ",
        "ｶﾞ",
        "😀",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "Σ",
        "㍉",
    ]
    whitespace = [" ", "\N{IDEOGRAPHIC SPACE}", "\n"]
    titles = [
        "".join(rng.choices(letters + whitespace, k=rng.randrange(7)))
        for _ in range(400)
    ]
    valid_keys = [("bms", str(n)) for n in range(1, 40)] + [("course", "1")]
    invalid_keys = [("bms", None), ("bms", "0"), (None, "5")]
    rows = [
        (n % 3, n, *rng.choice(invalid_keys if n % 2 else valid_keys), t)
        for n, t in enumerate(titles)
    ]
    long_title = "x" * 300
    rows += [
        (9, 0, "bms", "77", long_title + "yz"),
        (9, 1, "bms", None, long_title + "z"),
        (9, 2, "bms", None, long_title + "zy"),
        (9, 3, "bms", None, None),
    ]

    candidates = [
        (normalize_title(row[4]), row[2:4])
        for row in rows
        if row[2:4] not in invalid_keys and normalize_title(row[4])
    ]
    expected = []
    for src_ord, row_ord, *item_key, title in rows:
        if tuple(item_key) in invalid_keys and normalize_title(title):
            distances = {
                (edit_distance(normalize_title(title), known_title), key)
                for known_title, key in candidates
            }
            min_distance, matched_key = min(distances)
            if min_distance <= 1:
                n_candidates = sum(
                    distance == min_distance for distance, _ in distances
                )
                expected.append(
                    (src_ord, row_ord, title, *matched_key, min_distance, n_candidates)
                )

    assert {row[5] for row in expected} == {0, 1}
    assert to_sorted_tuples(
        match_titles(spark.createDataFrame(rows, LISTINGS_SCHEMA))
    ) == sorted(expected)


def test_long_titles_are_compared_without_truncation(spark):
    title = "".join(Random(1).choices("abc霧", k=30_000))
    query_titles = [
        title[:-1] + "!",
        "!" + title,
        title[:15_000] + "!" + title[15_000:],
        title[:777] + title[778:],
        title[:-2] + "!!",
    ]
    rows = [(0, n, "bms", None, text) for n, text in enumerate(query_titles)] + [
        (1, 0, "bms", "7", title)
    ]
    matches_df = match_titles(spark.createDataFrame(rows, LISTINGS_SCHEMA)).select(
        "row_ord", "distance"
    )
    assert to_sorted_tuples(matches_df) == [(0, 1), (1, 1), (2, 1), (3, 1)]


def test_single_character_candidates_are_counted_without_generating_pairs(spark):
    chars = [chr(0x4E00 + n) for n in range(20_000)]
    known_titles = chars[:10_000]
    query_titles = chars[10_000:]
    rows = [(0, n, "bms", str(n + 2), char) for n, char in enumerate(known_titles)]
    rows += [(1, n, "bms", None, char) for n, char in enumerate(query_titles)]
    rows += [
        (2, 0, "bms", "1", query_titles[0] + "a"),
        (2, 1, "bms", "2", query_titles[1] + "a"),
    ]
    rows += [(3, 0, "bms", None, known_titles[5] + known_titles[6])]
    listings_df = spark.createDataFrame(rows, LISTINGS_SCHEMA)
    matches_df = match_titles(listings_df).select(
        "src_ord", "row_ord", "item_id", "n_candidates"
    )
    assert to_sorted_tuples(matches_df) == [
        (1, 0, "1", 10_001),
        *((1, n, "10", 10_000) for n in range(1, 10_000)),
        (3, 0, "7", 2),
    ]
    join_inputs = (
        listings_df.filter(f"src_ord = {n}").selectExpr("title key") for n in (1, 0)
    )
    assert find_pairs_one_edit_apart(*join_inputs).isEmpty()
