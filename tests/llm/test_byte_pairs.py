"""Test join-based BPE encoding and decoding against the tokenizers library on full texts."""

import hashlib
import random
import struct
from collections import Counter

import pytest
from tokenizers import Tokenizer

from lampboard.llm import queries
from lampboard.llm.byte_pairs import BytePairCodec
from tests.helpers import to_multiset, get_final_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    collect_records,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"ab Z1.!'<>|é語٣_\n\t\r\x0b\x1c\x85\xa0 ᠎​́",
    *[
        "'s",
        "'ll",
        "'T",
        "  ",
        "<|endoftext|>",
        "<|end",
        "👍",
        "\U00031350",
        "\U0001e4f0",
        "the",
    ],
]


@pytest.fixture(scope="module")
def library(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def codec(spark, tokenizer_dir) -> BytePairCodec:
    return queries.load_bpe_codec(spark, str(tokenizer_dir))


@pytest.mark.parametrize("max_common", [0, 60, 250_000])
def test_encode_matches_reference_for_any_broadcast_limit(
    spark, codec, library, max_common
):
    rng = random.Random(max_common)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(1_500)]
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *texts, " ".join(random_words(1, 30_000))])
    )
    rows += [rows[20], (20, "another text"), (None, "no id"), (None, None)]
    docs_df = with_conflicting_columns(make_documents(spark, rows), "ids", "item")
    encoded_rows = collect_records(codec.encode(docs_df, docs_df.columns, max_common))
    assert Counter((row["doc_id"], row["text"]) for row in encoded_rows) == Counter(
        rows
    )
    for row in encoded_rows:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["ids"], row["packed_ids"]) == (
            ids,
            struct.pack(f"<{len(ids)}I", *ids),
        )


def test_words_split_on_pre_token_boundaries_across_unicode(spark, codec, library):
    chars = [chr(code) for code in range(1, 0x33500, 3) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(
            f"a{char}b {char}.{char} {char}1{char}\n"
            for char in chars[start : start + 50]
        )
        for start in range(0, len(chars), 50)
    ]
    words_df = make_documents(spark, enumerate(texts)).select(
        "text", codec.words().alias("words")
    )
    pre_tokenize = library.pre_tokenizer.pre_tokenize_str
    for row in collect_records(words_df):
        pre_tokens = [token for word in row["words"] for token, _ in pre_tokenize(word)]
        assert pre_tokens == [token for token, _ in pre_tokenize(row["text"])]


def test_decode_matches_reference_without_shuffle(spark, codec, library):
    rng = random.Random(1)
    id_lists = [[rng.randrange(300) for _ in range(20)] for _ in range(300)]
    id_lists += [list(range(50_257)), [], None, [50_256], [64, None, 99_999, 65]]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    decoded_df = codec.decode(encoded_df)
    non_null_ids = ([n for n in ids or [] if n is not None] for ids in id_lists)
    expected = (library.decode(ids, skip_special_tokens=False) for ids in non_null_ids)
    assert to_multiset(decoded_df) == Counter(enumerate(expected))
    assert "hashpartitioning" not in get_final_plan(decoded_df)


def test_empty_input_returns_empty_output(spark, codec):
    assert codec.decode(codec.encode(make_documents(spark, []))).isEmpty()


def test_rejects_unsupported_tokenizer_type(spark, tokenizer_dir):
    with pytest.raises(ValueError):
        BytePairCodec(spark, str(tokenizer_dir / "word_bpe_49k.json"))


def test_round_trip_query_is_lossless(spark, tiny_dir, library):
    expected = Counter()
    for doc in collect_records(queries.read_table(spark, tiny_dir, "documents")):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        expected[
            doc["doc_id"], len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads)
        ] += 1
    assert to_multiset(queries.byte_pair_round_trip(spark, tiny_dir)) == expected
