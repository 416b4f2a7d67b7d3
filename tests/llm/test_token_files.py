"""Test token files against the tokenizers library, reading them back with Spark and plain Arrow."""

import pickle
import shutil
import zlib
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from lampboard.llm import queries
from lampboard.llm.encoder import Encoder
from lampboard.llm.token_files import (
    TokenFileLayout,
    TokenSequences,
    read_token_files,
    write_token_files,
)
from tests.helpers import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    collect_records,
    with_conflicting_columns,
)

# Token ID 0 also encodes "!", so document boundaries can only be identified from the masks.
LAYOUT = TokenFileLayout(
    end_id=0, sequence_length=16, sequences_per_batch=4, tokens_per_file=200
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "!",
    "a! b <|endoftext|> c",
    *(" ".join(random_words(n, n)) for n in range(60)),
]
ROWS = [*enumerate(TEXTS, -3), (0, "one"), (0, "other"), (None, "no id")]
TEXT_FRAGMENTS = [
    *" \n\t\r.,!?'s<1é日\x00\x1c\x85\xa0 　😀",
    "  ",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path(tokenizer_dir) -> str:
    return str(tokenizer_dir / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(path):
    reference_tokenizer = Tokenizer.from_file(path)
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        0,
    ]


@pytest.fixture
def folder(spark, many_partitions, path, tmp_path):
    docs = with_conflicting_columns(
        make_documents(spark, ROWS[::-1]), "part", "until", "value"
    )
    write_token_files(docs, str(tmp_path / "tokens"), path, LAYOUT)
    return tmp_path / "tokens"


@pytest.mark.parametrize(
    ("name", "end_id"), [("byte_bpe_50k.json", 0), ("word_bpe_49k.json", 70_000)]
)
def test_cached_word_encoding_matches_full_text_encoding(
    tokenizer_dir, monkeypatch, name, end_id
):
    monkeypatch.setattr("lampboard.llm.encoder._MAX_KNOWN_WORDS", 300)
    tokenizer_path = str(tokenizer_dir / name)
    encoder = Encoder.from_file(tokenizer_path, end_id)
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    text_strategy = strategies.lists(
        strategies.sampled_from(TEXT_FRAGMENTS), max_size=25
    ).map("".join)

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(strategies.lists(text_strategy, min_size=1, max_size=8))
    def check(texts):
        expected_ids = (
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        )
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            [*ids, end_id] for ids in expected_ids
        ]

    check()


def test_edge_case_rows_round_trip_in_order(spark, folder, ids_of):
    rows = sorted(
        collect_records(read_token_files(spark, str(folder))),
        key=lambda row: row["start"],
    )
    assert [row["doc_id"] for row in rows] == [*sorted(n for n, _ in ROWS[:-1]), None]
    actual = ((row["doc_id"], row["ids"]) for row in rows)
    assert sorted(actual, key=str) == sorted(
        ((n, ids_of(text)) for n, text in ROWS), key=str
    )
    token_counts = [len(row["ids"]) for row in rows]
    assert [row["n_tokens"] for row in rows] == token_counts
    assert [row["start"] for row in rows] == list(
        accumulate(token_counts[:-1], initial=0)
    )


def test_files_are_plain_arrow_streams_of_fixed_size_lists(folder):
    paths = sorted(folder.glob("*/*/part-*"))
    assert len(paths) > len(list(folder.glob("part=*"))) > 1
    for file in paths:
        with pa.memory_map(str(file)) as source:
            batches = list(pa.ipc.open_stream(source))
            assert source.tell() == source.size()
        assert batches[0].schema.types[:2] == [
            pa.list_(pa.uint16(), 16),
            pa.list_(pa.bool_(), 16),
        ]
        assert {len(batch) for batch in batches[:-1]} <= {4}
        masks = [
            mask for batch in batches for mask in batch["attention_mask"].to_pylist()
        ]
        assert all(chain(*masks[:-1])) and masks[-1][0]


def test_sequences_support_zero_copy_random_access(spark, folder):
    rows = sorted(
        collect_records(read_token_files(spark, str(folder))),
        key=lambda row: row["start"],
    )
    allocated_before = pa.total_allocated_bytes()
    sequences = TokenSequences(str(folder))
    items = [sequences[n] for n in reversed(range(len(sequences)))][::-1]
    assert len(sequences[-1]["input_ids"].to_numpy(zero_copy_only=True)) == 16
    assert pa.total_allocated_bytes() <= allocated_before

    ids, mask, doc_start_mask, doc_ids = (
        pa.concat_arrays([i[name] for i in items]) for name in items[0]
    )
    assert ids.filter(mask).to_pylist() == [
        token for row in rows for token in row["ids"]
    ]
    assert np.flatnonzero(doc_start_mask.filter(mask)).tolist() == [
        row["start"] for row in rows
    ]
    assert doc_ids.to_pylist() == [row["doc_id"] for row in rows]
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_files_are_memory_mapped_lazily_and_missing_file_raises(folder, tmp_path):
    paths = sorted(folder.glob("*/*/part-*"))
    original = TokenSequences(str(folder))
    missing_dir = next(
        a.parent for a, b in pairwise(paths) if a.parents[1] == b.parents[1]
    )
    for name, excluded in (("copy", []), ("holed", [missing_dir.name])):
        shutil.copytree(
            folder, tmp_path / name, ignore=shutil.ignore_patterns(*excluded)
        )
    # Deliberately corrupt all but the first and last file, so that a reader would fail if it opened them.
    for file in sorted((tmp_path / "copy").glob("*/*/part-*"))[1:-1]:
        file.write_text("damaged")
    unpickled = pickle.loads(pickle.dumps(TokenSequences(str(tmp_path / "copy"))))
    assert (len(unpickled), unpickled[0], unpickled[-1]) == (
        len(original),
        original[0],
        original[-1],
    )
    with pytest.raises(ValueError, match="missing"):
        list(TokenSequences(str(tmp_path / "holed")))


def test_empty_corpus_writes_no_files(spark, path, tmp_path):
    write_token_files(make_documents(spark, []), str(tmp_path / "none"), path, LAYOUT)
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()
    assert len(TokenSequences(str(tmp_path / "none"))) == 0


def test_query_matches_reference_tokenizer(spark, small_dir, ids_of):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(ids_of(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_sorted_tuples(queries.token_file_round_trip(spark, small_dir)) == expected
