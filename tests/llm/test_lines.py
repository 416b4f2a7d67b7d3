"""Test winnowing-based line deduplication against a brute-force comparison of all line windows."""

import random

import pytest

from lampboard.llm import queries
from lampboard.llm.lines import drop_repeated_lines, remove_repeated_lines
from tests.helpers import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_records,
    with_conflicting_columns,
)


def brute_force_removed_lines(
    rows: list[tuple[int, str | None]], min_run: int
) -> dict[int, list[int]]:
    seen, removed_by_doc = set(), {}
    for doc_id, text in sorted(rows):
        lines = enumerate(line.strip() for line in (text or "").encode().split(b"\n"))
        non_blank = [(n, line) for n, line in lines if line]
        removed = set()
        for start in range(len(non_blank) - min_run + 1):
            line_numbers, run = zip(*non_blank[start : start + min_run], strict=True)
            if run in seen:
                removed.update(line_numbers)
            seen.add(run)
        removed_by_doc[doc_id] = sorted(removed)
    return removed_by_doc


def expected_repeated_runs(
    rows: list[tuple[int, str | None]], window: int
) -> dict[int, list[list[int]]]:
    """Return each document's repeated runs as ``[start, n_lines, source_id, source_start]``."""
    first_occurrences, runs_by_doc = {}, {}
    for doc_id, text in sorted(rows):
        lines = tuple(
            filter(None, map(bytes.strip, (text or "").encode().split(b"\n")))
        )
        runs = runs_by_doc.setdefault(doc_id, [])
        prev_source = None
        for start in range(len(lines) - window + 1):
            source = first_occurrences.setdefault(
                lines[start : start + window], (doc_id, start)
            )
            if source == (doc_id, start):
                source = None
            elif prev_source == (source[0], source[1] - 1):
                runs[-1][1] += 1
            else:
                runs.append([start, window, *source])
            prev_source = source
    return runs_by_doc


def get_runs_by_doc(records: list[dict]) -> dict[int, list[list[int]]]:
    return {
        row["doc_id"]: [[*run.values()] for run in row["repeated_runs"]]
        for row in records
    }


@pytest.mark.parametrize("min_run", [1, 2, 3, 6])
def test_removes_all_but_first_occurrence_of_each_run(spark, many_partitions, min_run):
    rng = random.Random(min_run)
    line_pool = ["a", "b", " b\r", "c", "é", "", "  "]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(40))) for _ in range(80)]
    long_text = "\n".join(f"line {n % 15_000}" for n in range(20_000))
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, long_text], start=-5))
    cleaned = collect_records(
        remove_repeated_lines(make_documents(spark, rows), min_run)
    )
    assert {
        row["doc_id"]: row["removed_lines"] for row in cleaned
    } == brute_force_removed_lines(rows, min_run)
    assert get_runs_by_doc(cleaned) == expected_repeated_runs(rows, max(min_run, 3))
    assert get_runs_by_doc(cleaned)[rows[-1][0]] == [[15_000, 5_000, rows[-1][0], 0]]


def test_detects_run_whose_lines_first_occur_elsewhere(spark):
    rows = [(1, "c\nx\nb\ny\na"), (2, "a\nb\nc"), (3, "top\n\na\n\n b\nc\n\nend\n")]
    assert to_multiset(
        remove_repeated_lines(make_documents(spark, rows)).drop("repeated_runs")
    ) == {
        (1, "c\nx\nb\ny\na", 5, ()): 1,
        (2, "", 3, (0, 1, 2)): 1,
        (3, "top\n\nend\n", 5, (2, 4, 5)): 1,
    }
    assert to_multiset(
        remove_repeated_lines(make_documents(spark, rows), min_run=3).drop(
            "repeated_runs"
        )
    ) == {
        (1, "c\nx\nb\ny\na", 5, ()): 1,
        (2, "a\nb\nc", 3, ()): 1,
        (3, "top\n\nend\n", 5, (2, 4, 5)): 1,
    }


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (["a\nshare\nb", "c\nshare\nd", "share\ne"], ["a\nshare\nb", "c\nd", "e"]),
        (["a\nhome\ncontact", "b\nhome\ncontact"], ["a\nhome\ncontact", "b"]),
        (["only line", "only line"], ["only line", ""]),
        (["a\nb\na\nc"], ["a\nb\nc"]),
        (["a\nb\nc\nx\ny", "y\na\nb\nc\nown\nx"], ["a\nb\nc\nx\ny", "own"]),
    ],
    ids=[
        "lone_line",
        "two_line_footer",
        "one_line_copy",
        "within_a_text",
        "beside_a_long_run",
    ],
)
def test_query_removes_repeats_shorter_than_window(spark, tmp_path, texts, expected):
    # The texts and their boilerplate are synthetic test data.
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    cleaned = collect_records(
        queries.repeated_lines(spark, str(tmp_path)).orderBy("doc_id")
    )
    assert [row["text"] for row in cleaned] == expected


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    run = "a\nb\nc"
    rows = [(5, run), (5, run), (6, run), (None, f"own\n{run}"), (7, None), (8, "")]
    docs = with_conflicting_columns(make_documents(spark, rows), "n_lines")
    assert len(collect_records(remove_repeated_lines(docs))) == len(rows)
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.select("doc_id", "text", "n_lines")) == {
        (5, run, "n_lines"): 2,
        (None, "own", "n_lines"): 1,
        (7, None, "n_lines"): 1,
        (8, "", "n_lines"): 1,
    }


def test_keeps_shared_run_once_for_texts_with_same_id(spark):
    docs = make_documents(spark, [(1, "x\na\nb\nc"), (1, "y\na\nb\nc")])
    assert to_multiset(remove_repeated_lines(docs).select("removed_lines")) == {
        ((),): 1,
        ((1, 2, 3),): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_dir):
    rows = list(
        to_multiset(
            queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
        )
    )
    cleaned = collect_records(queries.repeated_lines(spark, small_dir))
    assert {
        row["doc_id"]: row["removed_lines"] for row in cleaned
    } == brute_force_removed_lines(rows, 1)
    assert get_runs_by_doc(cleaned) == expected_repeated_runs(rows, 3)
    assert any(row["n_removed"] and row["repeated_runs"] for row in cleaned)
