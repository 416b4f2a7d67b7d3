"""Text encoding within a task, using the ``tokenizers`` library and a per-word cache."""

import json
import string
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lampboard.llm.words import to_utf8_bytes

# Together these limit each worker's word cache to about 200 MB.
_MAX_KNOWN_WORDS = 2**20
_MAX_CACHED_BYTES = 32
_VISIBLE_ASCII = range(0x21, 0x7F)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = {0xC2, 0xE1, 0xE2, 0xE3}


@dataclass(frozen=True)
class Encoder:
    """A caching tokenizer that appends ``end_id`` to each text and adds no other tokens.

    Special tokens in the input are recognised, and truncation and padding are disabled. Broadcast
    its fields so that each worker reuses the ``known`` word cache across tasks.
    """

    tokenizer: Tokenizer
    end_id: int
    unit: np.dtype
    cut_before: np.ndarray
    cut_between: np.ndarray
    known: dict[bytes, bytes]

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Encoder":
        """Load an encoder from a ``tokenizers`` JSON file."""
        if not 0 <= end_id < 2**31:
            raise ValueError(f"{end_id} can't be the id of a token.")
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        config |= {"truncation": None, "padding": None}
        tokenizer = Tokenizer.from_str(json.dumps(config))
        dtype = np.dtype(
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )
        return cls(
            tokenizer, end_id, dtype, *_build_safe_split_tables(config), known={}
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids of dtype ``unit``. A null text yields only ``end_id``."""
        words, text_offsets = self._split(to_utf8_bytes(texts))
        dict_encoded = words.dictionary_encode()
        # Many times faster than ``to_pylist``, which first creates an Arrow scalar for each word.
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = pa.array(self._look_up(distinct_words), pa.binary())
        _, word_offsets, data = packed_ids.take(dict_encoded.indices).buffers()
        text_offsets = (
            np.frombuffer(word_offsets, np.int32)[text_offsets] // self.unit.itemsize
        )
        ids = np.insert(
            np.frombuffer(data, self.unit, text_offsets[-1]),
            text_offsets[1:],
            self.end_id,
        )
        return pa.ListArray.from_arrays(
            text_offsets + np.arange(len(text_offsets)), ids
        )

    def _split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return all words, and the index of each text's first word followed by the word count."""
        data = b"".join([*texts, b"\0"])
        text_offsets = np.cumsum([0, *map(len, texts)])
        byte_pairs = np.ndarray(len(data) - 1, ">u2", data, strides=(1,))
        is_boundary = np.zeros(len(data), bool)
        is_boundary[:-1] = self.cut_before.take(byte_pairs)
        is_boundary[1:] |= self.cut_between.take(byte_pairs)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        return words, np.searchsorted(word_offsets, text_offsets)

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        """Return the packed ids for each of the distinct ``words``, encoding only cache misses."""
        if len(self.known) > _MAX_KNOWN_WORDS:
            self.known.clear()
        packed_ids = list(map(self.known.get, words))
        miss_indices = [i for i, cached in enumerate(packed_ids) if cached is None]
        uncached_words = [words[i].decode(errors="replace") for i in miss_indices]
        encoding = self.tokenizer.encode(
            uncached_words, is_pretokenized=True, add_special_tokens=False
        )
        id_bytes = np.array(encoding.ids, self.unit).tobytes()
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(miss_indices) + 1))
            * self.unit.itemsize
        )
        for i, (start, end) in zip(
            miss_indices, pairwise(offsets.tolist()), strict=True
        ):
            packed_ids[i] = id_bytes[start:end]
            if len(words[i]) <= _MAX_CACHED_BYTES:
                self.known[words[i]] = packed_ids[i]
        return packed_ids


def _build_safe_split_tables(config: dict) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of whether text can be split before, or between, each pair of bytes.

    The byte-level pre-tokenizer starts a word at a space before a visible character, and ends one
    at a line feed or where punctuation follows a letter or digit. Other tokenizers have no known
    safe split points, so their texts are encoded without splitting.
    """
    split_before, split_between = np.zeros((2, 256, 256), bool)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    punctuation = b".,;:!?"
    added_token_bytes = [token["content"].encode() for token in added_tokens]
    if (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and set(b"".join(added_token_bytes)).isdisjoint(b" \n" + punctuation)
    ):
        lead_bytes = (
            {*_VISIBLE_ASCII, *range(0xC2, 0xF5)}
            - _WHITESPACE_LEAD_BYTES
            - {token[0] for token in added_token_bytes}
        )
        split_before[ord(" "), list(lead_bytes)] = True
        split_between[_VISIBLE_ASCII, ord("\n")] = True
        split_between[
            np.ix_(
                list((string.ascii_letters + string.digits).encode()), list(punctuation)
            )
        ] = True
    return split_before.ravel(), split_between.ravel()
