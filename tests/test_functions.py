"""Tests for column expressions."""

import posixpath
from itertools import product

import pytest
from pyspark.sql.functions import col

from lampboard.functions import levels, missing, paths, results
from lampboard.quality.feeds import count_missing
from tests.helpers import at, to_sorted_tuples

MAX_LONG = 2**63 - 1


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict, schema: str = "value string") -> None:
        rows = [key if isinstance(key, tuple) else (key,) for key in cases]
        df = spark.createDataFrame(rows, schema)
        actual = df.select(expression(*map(col, df.columns))).collect()
        assert {key: row[0] for key, row in zip(cases, actual, strict=True)} == cases

    return assert_cases


def test_is_url_checks_only_the_scheme(check):
    urls = [
        "https://a.example/t",
        "http://a.example/a b",
        "HTTPS://a.example",
        "http:x",
    ]
    non_urls = [
        "/srv/t.csv",
        "t.csv",
        "./http:",
        "C:\\t.csv",
        "ftp://a",
        " http://a",
        "",
        None,
    ]
    check(paths.is_url, {**dict.fromkeys(urls, True), **dict.fromkeys(non_urls, False)})


@pytest.mark.parametrize("base", ["/data/tables", "/", "lists/own", "..", ""])
def test_resolve_path_follows_posix_rules(check, base):
    raw_paths = [
        "/".join(parts) for parts in product(["a", "..", ".", "", "b c\\d"], repeat=3)
    ]
    expected = {
        p: posixpath.normpath(posixpath.join(base, p)).replace("//", "/")
        for p in raw_paths
    }
    check(lambda path: paths.resolve_path(path, base), expected)


def test_resolve_path_preserves_uris_and_base_scheme_and_bucket(check):
    cases = {
        "HTTP://a.example/../t": "HTTP://a.example/../t",
        "store://lake/t//x.csv": "store://lake/t//x.csv",
        "../../../x.csv": "s3a://bucket/x.csv",
        "./x.csv": "s3a://bucket/lists/x.csv",
        "/x.csv": "/x.csv",
        "": None,
        None: None,
    }
    check(lambda path: paths.resolve_path(path, "s3a://bucket/lists"), cases)


def test_is_empty_detects_placeholders_and_never_returns_null(check):
    cases = {
        None: True,
        "": True,
        "0": True,
        "00": False,
        " ": False,
        "nan": False,
        "2": False,
    }
    check(missing.is_empty, cases)


def test_flag_empty_cells_checks_each_column_by_type(spark):
    rows = [
        ("abc", 1, 0.5, False),
        ("0", 0, 0.0, None),
        (None, None, float("nan"), True),
    ]
    df = spark.createDataFrame(rows, "a string, b long, c double, d boolean")
    expected = [
        (False, False, False, False),
        (True, True, True, False),
        (True, True, True, True),
    ]
    assert to_sorted_tuples(missing.flag_empty_cells(df)) == expected


def test_fill_null_strings_affects_only_string_columns(spark):
    df = spark.createDataFrame([(None, None)], "a string, b long")
    assert to_sorted_tuples(missing.fill_null_strings(df)) == [("", None)]


def test_clear_code_is_clamped_and_maps_unknown_labels_to_failed(check):
    known_codes = dict(
        NOPLAY=1, FAILED=1, EASY=2, NORMAL=3, HARD=4, FULLCOMBO=5, PERFECT=5
    )
    check(results.clear_code, {**known_codes, "hard": 1, "HARD ": 1, "": 1, None: 1})


def test_clear_code_accepts_custom_labels(check):
    check(
        lambda label: results.clear_code(label, ["-", "F", "E", "N"]),
        {"N": 3, "HARD": 1},
    )


def test_notes_from_max_score_uses_exact_floor_division(check):
    cases = {2000: 1000, 2001: 1000, 0: 0, -3: -2, None: None, MAX_LONG: MAX_LONG // 2}
    check(results.notes_from_max_score, cases, "value long")


def test_invalid_hit_counts_do_not_overflow(check):
    schema = "pg long, gr long, notes long"
    exceed_cases = {
        (5, 5, 10): False,
        (5, 6, 10): True,
        (MAX_LONG, 1, 10): True,
        (-MAX_LONG, -9, 1): False,
    }
    null_cases = dict.fromkeys([(None, 1, 1), (1, None, 1), (MAX_LONG, 1, None)])
    check(results.hits_exceed, {**exceed_cases, **null_cases}, schema)
    score_cases = {
        (5, 5, 10): 15,
        (5, 6, 10): None,
        (-1, 2, 10): None,
        (MAX_LONG, 1, 10): None,
    }
    check(results.possible_score, {**score_cases, **null_cases}, schema)


def test_integer_level_accepts_only_integers(check):
    invalid_cases = dict.fromkeys(
        [" 5", "5\n", "5.0", "５", "★1", "1" * 19, "+", "", None]
    )
    check(levels.integer_level, {"12": 12, "05": 5, "+7": 7, "-1": -1, **invalid_cases})


def test_level_number_extracts_first_digit_sequence(check):
    cases = {
        "◆12+": 12,
        "3-4": 3,
        "007": 7,
        **dict.fromkeys(["１２", "1234567890 5", "???", None]),
    }
    check(levels.level_number, cases)


def test_unknown_item_types_become_null(check):
    check(
        levels.known_item_type,
        {"bms": "bms", "course": "course", "BMS": None, "": None},
    )


def test_numeric_id_order_handles_any_length(spark):
    expected = [
        "0",
        "007",
        "7",
        "15",
        "984",
        "1031",
        "9" * 50,
        "1" + "0" * 50,
        "-1",
        "1a",
        "x",
    ]
    ids = spark.createDataFrame(
        [(item_id,) for item_id in sorted(expected)], "id string"
    )
    assert [
        row.id for row in ids.orderBy(*levels.numeric_id_order(ids.id)).collect()
    ] == expected


def test_custom_placeholders_override_defaults_by_type(spark):
    df = spark.createDataFrame(
        [("NA", -1), ("-1", 0), ("", None)], "text string, number long"
    )
    actual = missing.flag_empty_cells(df, placeholders=["NA", -1])
    assert to_sorted_tuples(actual) == [(False, False), (False, True), (True, True)]


def test_supports_column_names_with_dots_and_backticks(spark):
    names = ["a.b", "c`d", "a"]
    df = spark.createDataFrame([("0", 1, "x"), (None, 0, "y")]).toDF(*names)
    flags = missing.flag_empty_cells(df)
    assert (flags.columns, to_sorted_tuples(flags)) == (
        names,
        [(True, False, False), (True, True, False)],
    )
    assert to_sorted_tuples(missing.flag_empty_cells(df, ["c`d"])) == [
        (None, True, "y"),
        ("0", False, "x"),
    ]
    assert to_sorted_tuples(missing.fill_null_strings(df)) == [
        ("", 0, "y"),
        ("0", 1, "x"),
    ]
    assert (
        df.filter(
            missing.all_not_null(*names) & ~missing.all_non_empty(["a.b"])
        ).count()
        == 1
    )


def test_count_missing_matches_hand_computed_counts(spark):
    rows = [("", 0, at()), ("0", -1, None), ("NA", 65535, at()), (None, 65535, at())]
    rows += [("na", None, at()), ("-1", 7, at())]
    df = spark.createDataFrame(rows).toDF("a.b", "c`d", "time")
    assert to_sorted_tuples(count_missing(df, ["", "NA", -1, 65535])) == [
        ("a.b", 6, 1, 3, 3),
        ("c`d", 6, 1, 2, 4),
        ("time", 6, 1, 1, 1),
    ]
