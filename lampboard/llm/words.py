"""Vectorised word tokenisation and hashing for batches of texts within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
_SLICE_BYTES = 2**19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def text_slices(texts: pa.Array) -> list[slice]:
    """Divide ``texts`` into slices of roughly equal byte size, without splitting any text."""
    end_offsets = np.cumsum([len(text) + 1 for text in to_utf8_bytes(texts)])
    split_points = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch according to the ``text_slices`` of its ``text`` column."""
    return (
        batch[text_slice]
        for batch in batches
        for text_slice in text_slices(batch["text"])
    )


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_starts_and_lengths(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a boolean mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """Combine the ``hashes`` at ascending ``offsets`` from each position into one n-gram hash."""
    offsets = list(offsets)
    n_positions = max(len(hashes) - offsets[-1], 0)
    combined = np.full(n_positions, offsets[-1], np.uint64)
    for offset in offsets:
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + n_positions]
    return splitmix64(combined)


class TokenizedTexts:
    """Word boundaries for a batch of texts, with words indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte offset ``origins[t]`` and
    has ``counts[t]`` words, starting at word index ``firsts[t]``.
    """

    def __init__(self, texts: list[bytes], separators: bytes = WHITESPACE_BYTES):
        # The padding lets ``hashes`` read eight bytes from any position in a word.
        self.data = b" ".join([*texts, b" " * 8])
        word_mask = self.data.translate(
            bytes(byte not in separators for byte in range(256))
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(word_mask, bool), prepend=False)
        )
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.origins = np.cumsum([0, *(len(text) + 1 for text in texts)])
        word_offsets = np.searchsorted(self.starts, self.origins)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, covering all of its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunk(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return splitmix64(
                (uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view("u8") * _HASH_MULTIPLIER
            )

        lengths = self.ends - self.starts
        hashes = hash_chunk(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        chunk_offsets = 8 * (concat_ranges(n_extra_chunks) + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_chunk(
                self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
            ),
        )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of ``length`` words.

        Windows never span texts.
        """
        n_windows = np.maximum(self.counts - length + 1, 0)
        text_idx = np.repeat(np.arange(len(n_windows)), n_windows)
        return text_idx, self.firsts[text_idx] + concat_ranges(n_windows)
