"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lampboard.llm.frames import store
from lampboard.llm.queries import read_table
from tests.helpers import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_words,
    collect_records,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "toxic": "int32"})
FOOTER = "\nhome\nabout us\ncontact"
# "grobble" is a made-up word that stands in for a toxic term.
TEXTS = {
    n: " ".join(random_words(n, 80) + ["grobble"] * (n % 5 == 0)) for n in range(300)
}
ROWS = [
    *TEXTS.items(),
    (401, "first" + FOOTER),
    (402, "second" + FOOTER),
    (403, FOOTER),
    (404, TEXTS[1] + " more"),
    (2, TEXTS[2]),
    (None, "a text without an id"),
    *enumerate(EDGE_CASE_TEXTS, 500),
]


def write_input_tables(input_dir, rows) -> str:
    docs = [
        {"doc_id": n, "text": text, "source": ["a", "b", None][index % 3]}
        for index, (n, text) in enumerate(rows)
    ]
    labels = [{"doc_id": n, "toxic": int(n % 5 == 0)} for n in range(200) if rows]
    pq.write_table(
        pa.Table.from_pylist(docs, DOCUMENTS_SCHEMA), input_dir / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), input_dir / "labels.parquet"
    )
    return str(input_dir)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("corpus"), ROWS)


@pytest.fixture(scope="module")
def outputs(spark, data_dir) -> list[list[dict]]:
    """Return each stage's output rows for input documents that have extra columns."""
    dfs = [
        with_conflicting_columns(
            read_table(spark, data_dir, "documents"), "score", "copies", "ids"
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        assert dfs[-1].dtypes == dfs[0].dtypes
        dfs.append(store(stage(spark, dfs[-1], data_dir), name))
    return [collect_records(df) for df in dfs[1:]]


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_each_filter_drops_only_expected_rows(outputs):
    non_toxic, line_deduped, doc_deduped, *_ = outputs
    assert Counter(n for n, _ in ROWS) - ids(non_toxic) == Counter(range(0, 300, 5))
    assert ids(non_toxic) - ids(line_deduped) == {403: 1}
    assert ids(line_deduped) - ids(doc_deduped) == {404: 1, 2: 1}
    changed = [row for row in line_deduped if (row["doc_id"], row["text"]) not in ROWS]
    assert [(row["doc_id"], row["text"], row["n_chars"]) for row in changed] == [
        (402, "second", 6)
    ]


def test_line_dedup_removes_shared_lines_and_keeps_unique_text(spark, tmp_path):
    # The texts and their licence line are synthetic test data.
    licence = "Free to copy."
    passage = " ".join(random_words("shared", 64))
    rows = [
        (1, f"one\n{licence}\n{passage}\nhome\ncontact"),
        (2, f"two\n{licence}\nmore"),
        (3, f"{passage}\nthree"),
        (4, "four\nhome\ncontact"),
        (5, licence),
    ]
    input_dir = write_input_tables(tmp_path, rows)
    deduped_df = corpus_pipeline.dedup_lines(
        spark, read_table(spark, input_dir, "documents"), input_dir
    )
    assert to_multiset(deduped_df.select("doc_id", "text", "n_chars")) == {
        (*rows[0], None): 1,
        (2, "two\nmore", 8): 1,
        (3, "three", 5): 1,
        (4, "four", 4): 1,
    }


def test_drops_near_duplicates_even_after_line_dedup_removes_shared_text(
    spark, tmp_path
):
    def make_page(seed: str, *edited_lines: int) -> str:
        return "\n".join(
            " ".join(random_words((seed, n), 40) + ["new"] * (n in edited_lines))
            for n in range(9)
        )

    rows = [
        (1, make_page("a")),
        (2, make_page("a", 3)),
        (3, make_page("a", 0, 8)),
        (4, make_page("b") + FOOTER),
    ]
    rows += [
        (5, make_page("c") + FOOTER),
        (6, make_page("c", 1)),
        (7, make_page("d")),
        (8, make_page("d", 2)),
    ]
    input_dir = write_input_tables(tmp_path, rows)
    # A near-duplicate must be kept if an earlier stage filtered out its original.
    docs = read_table(spark, input_dir, "documents").filter("doc_id <> 7")
    line_deduped_df = store(
        corpus_pipeline.dedup_lines(spark, docs, input_dir), "lines"
    )
    assert line_deduped_df.count() == 7
    doc_deduped_df = corpus_pipeline.dedup_documents(spark, line_deduped_df, input_dir)
    assert to_multiset(doc_deduped_df) == to_multiset(
        line_deduped_df.filter("doc_id IN (1, 4, 5, 8)")
    )


def test_null_and_empty_texts_encode_to_zero_tokens(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path, [(1, None), (2, ""), (2, ""), (None, None)]
    )
    encoded_df = corpus_pipeline.encode(
        spark, read_table(spark, input_dir, "documents"), input_dir
    )
    assert to_multiset(encoded_df.select("n_tokens", "ids", "round_trip")) == {
        (0, (), True): 4
    }


def test_mixture_is_sampled_and_encoded(outputs, tokenizer_dir):
    *_, doc_deduped, mixed, encoded = outputs
    n_words_before, n_words_after = (
        sum(len((r["text"] or "").split()) for r in rows)
        for rows in (doc_deduped, mixed)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, rel=0.01)
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    expected = Counter(
        (row["doc_id"], *reference_tokenizer.encode(row["text"]).ids) for row in mixed
    )
    assert Counter((row["doc_id"], *row["ids"]) for row in encoded) == expected
    assert all(row["round_trip"] for row in encoded)


def test_full_run_matches_stage_by_stage_output(spark, data_dir, outputs):
    expected = Counter((row["doc_id"], row["n_tokens"]) for row in outputs[-1])
    assert (
        to_multiset(corpus_pipeline.run(spark, data_dir).select("doc_id", "n_tokens"))
        == expected
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_tables(tmp_path, [])).isEmpty()
