"""Document token counting with a unigram language model.

Uses the model of Kudo, "Subword Regularization" (2018): text is segmented into the pieces with the
highest total score. The Viterbi score of a prefix doesn't depend on what follows it, so scores are
cached in a trie and reused by pre-tokens with a common prefix.
"""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from lampboard.llm.frames import configure_session

# SentencePiece encodes a space as "▁", and no piece spans a word and the following space.
_PRE_TOKEN = re.compile("▁*[^▁]+|▁+")
# Out-of-vocabulary characters score this far below the lowest-scoring piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
# Longer prefixes are rarely shared, so they are scored but not cached in the trie.
_MAX_DEPTH = 64

Node = tuple[int, float, str, tuple | None]
_ROOT: Node = (0, 0.0, "", None)


def piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Return the log-probability of each non-special piece.

    Unigram models store these directly. BPE models only rank their pieces, so probabilities are
    derived from Zipf's law; the resulting counts only approximate those of the BPE tokenizer.
    """
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(len(model))
        if not any(is_special(i) for is_special in special_checks)
    ]
    scores = model.get_score(ids)
    if all(score.is_integer() for score in scores):
        ranks = range(1, len(ids) + 1)
        total = sum(1 / rank for rank in ranks)
        scores = [-math.log(rank * total) for rank in ranks]
    return dict(zip(model.id_to_piece(ids), scores, strict=True))


class PrefixTrie(dict):
    """Character trie of pre-tokens. A lookup inserts the pre-token and returns its terminal node.

    Each node is keyed by its prefix and holds that prefix's token count, forward score, last
    character and parent. An out-of-vocabulary character counts as one token per UTF-8 byte with
    ``byte_fallback``, and as one token otherwise. The trie is cleared once it reaches ``max_nodes``
    nodes, which does not affect the counts.
    """

    def __init__(
        self, scores: Mapping[str, float], byte_fallback: bool, max_nodes: int
    ):
        super().__init__({"": _ROOT})
        self._longest = max(map(len, scores))
        self._unknown = min(scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._max_nodes = max_nodes
        # Trie of reversed pieces: each character maps to a score and a subtrie of longer suffixes.
        self._endings: dict[str, tuple[float, dict]] = {}
        for piece in scores:
            children = self._endings
            for start in reversed(range(len(piece))):
                suffix_node = scores.get(piece[start:], -math.inf), {}
                _, children = children.setdefault(piece[start], suffix_node)

    def count(self, pre_tokens: Iterable[str]) -> int:
        """Return the total token count of ``pre_tokens``."""
        return sum([self[word][0] for word in pre_tokens])

    def __missing__(self, word: str) -> Node:
        if len(self) >= self._max_nodes:
            self.clear()
            self[""] = _ROOT
        prefix = word[:_MAX_DEPTH]
        while prefix not in self:
            prefix = prefix[:-1]
        node = self[prefix]
        for char in word[len(prefix) : _MAX_DEPTH]:
            prefix += char
            self[prefix] = node = self._child(node, char)
        for start in range(_MAX_DEPTH, len(word), _MAX_DEPTH):
            chunk = word[start : start + _MAX_DEPTH]
            node = reduce(self._child, chunk, _truncate_ancestors(node, self._longest))
        return node

    def _child(self, parent: Node, char: str) -> Node:
        """Extend ``parent`` by ``char`` using the best final piece. Ties go to the longer piece."""
        score, children = self._endings.get(char, (-math.inf, {}))
        count = parent[0] + 1
        best_score = parent[1] + max(score, self._unknown)
        if score < self._unknown and self._byte_fallback:
            count = parent[0] + len(char.encode())
        _, _, prev_char, ancestor = parent
        while prev_char in children:
            score, children = children[prev_char]
            prefix_count, prefix_score, prev_char, ancestor = ancestor
            if prefix_score + score >= best_score:
                count = prefix_count + 1
                best_score = prefix_score + score
        return count, best_score, char, parent


def _truncate_ancestors(node: Node, n: int) -> Node:
    """Return ``node`` with only its ``n`` nearest ancestors, bounding path length on long words."""
    if n == 0 or node[3] is None:
        return *node[:2], "", None
    return *node[:3], _truncate_ancestors(node[3], n - 1)


def count_tokens(
    docs: DataFrame, model_path: str, max_nodes: int = 500_000
) -> DataFrame:
    """Add ``n_tokens``, the piece count of each text's best segmentation (0 if null or empty).

    ``model_path`` points to a SentencePiece model, which is also used to normalise the text. Each
    task builds its own trie of at most ``max_nodes`` nodes (about 200 bytes each), so there is no
    shuffle and a row's count depends only on its text.
    """
    configure_session(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceProcessor(model_proto=broadcast_model.value)
        byte_fallback = model.is_byte(model.piece_to_id("<0x00>"))
        trie = PrefixTrie(piece_scores(model), byte_fallback, max_nodes)
        for texts in batches:
            normalised = (model.normalize(text or "") for text in texts.to_pylist())
            yield pa.array(
                [trie.count(_PRE_TOKEN.findall(text)) for text in normalised], "int64"
            )

    return docs.withColumn("n_tokens", count_tokens_udf("text"))
