"""Test trie-based token counting against exhaustive search and a reference unigram tokenizer."""

import random
from itertools import product

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from lampboard.llm import queries
from lampboard.llm.token_counts import PrefixTrie, count_tokens, piece_scores
from tests.helpers import get_final_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    collect_records,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_path(tokenizer_dir) -> str:
    return str(tokenizer_dir / "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def expected_count(model_path):
    """Return a reference token counter that segments the whole text, without pre-tokenization or a trie."""
    model = SentencePieceProcessor(model_file=model_path)
    scores = piece_scores(model)
    fallback_pieces = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [
        *((piece, min(scores.values())) for piece in fallback_pieces),
        *scores.items(),
    ]
    reference_tokenizer = Tokenizer(Unigram(pieces, unk_id=0, byte_fallback=True))
    return lambda text: len(reference_tokenizer.encode(model.normalize(text or "")))


@pytest.mark.parametrize("max_nodes", [5, 10_000])
def test_counts_match_highest_scoring_segmentation(max_nodes):
    rng = random.Random(1)
    scores = {
        piece: -rng.uniform(1, 6) for piece in "a b c ab bc ca abc bca aab cabc".split()
    }

    def iter_segmentations(word):
        if not word:
            yield 0.0, 0
        for piece in filter(word.startswith, scores):
            yield from (
                (s + scores[piece], n + 1)
                for s, n in iter_segmentations(word[len(piece) :])
            )

    words = [
        "".join(letters) for n in range(1, 7) for letters in product("abc", repeat=n)
    ]
    rng.shuffle(words)
    trie = PrefixTrie(scores, byte_fallback=True, max_nodes=max_nodes)
    assert [trie.count([word]) for word in words] == [
        max(iter_segmentations(w))[1] for w in words
    ]
    assert len(trie) <= max_nodes + 6


def test_shared_prefix_is_scored_once(monkeypatch):
    trie = PrefixTrie({"a": -1.5, "b": -1.5}, False, 100)
    scored_prefixes = []
    original_child = trie._child

    def spy_child(parent, char):
        scored_prefixes.extend(
            prefix + char for prefix, node in trie.items() if node is parent
        )
        return original_child(parent, char)

    monkeypatch.setattr(trie, "_child", spy_child)
    assert trie.count(["aab", "aaa", "aa", "aab"]) == 11
    assert scored_prefixes == ["a", "aa", "aab", "aaa"]


def test_unknown_character_uses_byte_fallback_or_single_token():
    assert PrefixTrie({"a": -1.5}, True, 100).count(["a語a"]) == 5
    assert PrefixTrie({"a": -1.5}, False, 100).count(["a語a"]) == 3


def test_edge_case_counts_match_reference_tokenizer(spark, model_path, expected_count):
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(1, 30_000))]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "another text")]
    records = collect_records(
        count_tokens(
            with_conflicting_columns(make_documents(spark, rows), "N_Tokens"),
            model_path,
        )
    )
    assert len(records) == len(rows)
    assert [row["n_tokens"] for row in records] == [
        expected_count(row["text"]) for row in records
    ]
    assert count_tokens(make_documents(spark, []), model_path).isEmpty()


def test_query_counts_all_documents_without_shuffle(spark, tiny_dir, expected_count):
    docs = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    result = queries.token_counts(spark, tiny_dir)
    actual = {row["doc_id"]: row["n_tokens"] for row in collect_records(result)}
    assert actual == {doc["doc_id"]: expected_count(doc["text"]) for doc in docs}
    assert "Exchange" not in get_final_plan(result)
