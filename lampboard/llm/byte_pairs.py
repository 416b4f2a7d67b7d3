"""Byte-level BPE encoding and decoding using a lookup table of the corpus' distinct words.

Each distinct word is encoded once. The most frequent words, which are also the hot keys, use a
size-bounded broadcast join; only occurrences of the remaining words are shuffled.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    isnull,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer

from lampboard.llm.frames import (
    DOC_KEY,
    Scratch,
    heavy_hitter_condition,
    document_key,
    configure_session,
    store,
)

# A word of this length and its token ids take at most 160 bytes in the broadcast table.
_MAX_COMMON_BYTES = 32
# Sending a row to Python costs as much as dozens of lookups, so each row joins several items.
# A much larger value would make the generated code too long for the JVM to compile.
_ITEMS_PER_ROW = 12
# Byte-level vocabularies map these bytes to themselves, and all others to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class BytePairCodec:
    """BPE codec whose output matches the ``tokenizers`` library for the tokenizer file at ``path``.

    Special tokens are recognised in the input but never added. Truncation and padding are disabled.
    """

    def __init__(self, spark: SparkSession, path: str):
        configure_session(spark)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        config |= {"truncation": None, "padding": None}
        self._spark = spark
        self._word_pattern = _word_pattern(config)
        tokenizer = Tokenizer.from_str(json.dumps(config))
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._vocabulary = tokenizer.get_vocab()
        # Pack intermediate ids in the smallest dtype where none can overlap the gap sentinel.
        self._unit = np.dtype(
            "<u2" if max(self._vocabulary.values()) < 0xFF00 else "<u4"
        )
        self._gap = b"\xff" * self._unit.itemsize

    def words(self) -> Column:
        """Split ``text`` into words that encode independently. The last word is always empty."""
        return regexp_extract_all(coalesce("text", lit("")), lit(self._word_pattern), 0)

    def encode(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        max_common: int = 250_000,
    ) -> DataFrame:
        """Tokenize each row of ``docs``, returning the ``keep`` columns, ``ids`` and ``packed_ids``.

        ``packed_ids`` holds the ids as little-endian unsigned 32-bit integers, as in token files.
        Null or empty text produces no ids. At most ``max_common`` words are broadcast.
        """
        with Scratch(self._spark) as scratch:
            words_df = scratch.store(self._word_table(docs), "words")
            is_short = octet_length("item") <= _MAX_COMMON_BYTES
            is_common = is_short & heavy_hitter_condition(
                words_df.filter(is_short), "item", max_common
            )
            common_df = store(
                words_df.filter(is_common).select("item", "part"), "common-words"
            )
            occurrences = docs.select(
                *document_key(), posexplode(self.words()).alias("place", "item")
            )
            unmatched_df = occurrences.join(broadcast(common_df), "item", "left_anti")
            rare_occurrences = unmatched_df.join(
                words_df.filter(~is_common), "item"
            ).select(*DOC_KEY, "place", "part")
            sorted_parts = sort_array(collect_set(struct("place", "part")))["part"]
            rare_df = (
                scratch.store(rare_occurrences, "rare-places")
                .groupBy(*DOC_KEY)
                .agg(sorted_parts.alias("rare"))
            )
            rare_df = store(rare_df, "rare-words")

        keep = [name for name in keep if name.lower() not in ("ids", "packed_ids")]
        partial_df = _lookup_and_concat(
            docs.select(
                *document_key(),
                *_alias_passthrough_columns(keep),
                self.words().alias("items"),
            ),
            common_df,
            missing=self._gap,
            finish=lambda ids: list(map(zstandard.ZstdCompressor(1).compress, ids)),
        )
        # Repartition explicitly. With no rare words, Spark would drop the join's shuffle and start
        # a second Python worker per task, which the executor then keeps alive.
        joined_df = partial_df.repartition(*DOC_KEY).join(
            rare_df.hint("merge"), DOC_KEY, "left"
        )
        encoded_df = joined_df.withColumn("whole", self._fill("joined", "rare"))
        return encoded_df.select(*_restore_passthrough_columns(keep), "whole.*")

    def decode(
        self, encoded_df: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Decode the ``ids`` of each row, returning the ``keep`` columns and ``text``.

        Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD. No shuffle is needed:
        the vocabulary is broadcast, and its size is bounded by the tokenizer file.
        """
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE}
        char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
        token_bytes = [
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token in self._vocabulary
        ]
        vocab_table = pa.table(
            {"item": list(self._vocabulary.values()), "part": token_bytes}
        )
        keep = [name for name in keep if name.lower() != "text"]
        decoded_df = _lookup_and_concat(
            encoded_df.select(
                *_alias_passthrough_columns(keep), col("ids").alias("items")
            ),
            store(self._spark.createDataFrame(vocab_table), "pieces"),
            missing=b"",
            finish=lambda texts: [
                text.decode(errors="replace").encode() for text in texts
            ],
        )
        return decoded_df.select(
            *_restore_passthrough_columns(keep),
            col("joined").cast("string").alias("text"),
        )

    def _word_table(self, docs: DataFrame) -> DataFrame:
        """Return each distinct word as ``item``, with its ``count`` and packed ids as ``part``."""
        tokenizer, dtype = self._tokenizer, self._unit

        @arrow_udf("binary")
        def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = tokenizer.value.encode
            for words in batches:
                encoding = encode(
                    words.to_pylist(), is_pretokenized=True, add_special_tokens=False
                )
                packed_ids = np.array(encoding.ids, dtype).tobytes()
                offsets = (
                    np.searchsorted(encoding.word_ids, range(len(words) + 1))
                    * dtype.itemsize
                )
                yield pa.array(
                    [
                        packed_ids[start:end]
                        for start, end in pairwise(offsets.tolist())
                    ],
                    pa.binary(),
                )

        word_counts = (
            docs.select(explode(self.words()).alias("item")).groupBy("item").count()
        )
        return word_counts.withColumn("part", encode_words("item"))

    def _fill(self, common_col: str, rare_col: str) -> Column:
        """Replace the gap sentinels in ``common_col`` with the rare words' ids, in order."""
        dtype, sentinel = self._unit, self._gap

        def merge_ids(common_ids: bytes, rare_parts: list[bytes] | None) -> np.ndarray:
            pairs = zip(
                common_ids.split(sentinel), [*(rare_parts or []), b""], strict=True
            )
            return np.frombuffer(b"".join(chain(*pairs)), dtype).astype("<i4")

        @arrow_udf("ids array<int>, packed_ids binary")
        def fill_gaps(compressed: pa.Array, rare_parts: pa.Array) -> pa.Array:
            common_ids = map(
                zstandard.ZstdDecompressor().decompress, compressed.to_pylist()
            )
            ids = list(map(merge_ids, common_ids, rare_parts.to_pylist()))
            packed_ids = pa.array(
                [doc_tokens.tobytes() for doc_tokens in ids], pa.binary()
            )
            columns = [pa.array(ids, pa.list_(pa.int32())), packed_ids]
            return pa.StructArray.from_arrays(columns, ["ids", "packed_ids"])

        return fill_gaps(common_col, rare_col)


def _word_pattern(config: dict) -> str:
    """Build a regex that splits text only at guaranteed pre-token boundaries.

    These occur before whitespace and between letters and other characters. An apostrophe, the start
    of an added token or a code point unknown to the JVM may join with what follows. In those cases
    the word extends to the next whitespace, and the tokenizer splits it further.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(token["content"][0].isalpha() for token in added_tokens)
        and not any(
            char.isspace() for token in added_tokens for char in token["content"]
        )
    )
    if not is_supported:
        raise ValueError(
            "This tokenizer doesn't encode a word independently of its neighbours."
        )
    start_chars = sorted({"'", *(token["content"][0] for token in added_tokens)})
    unsafe_chars = r"\p{Cn}" + "".join(rf"\x{{{ord(char):X}}}" for char in start_chars)
    space = r"\p{IsWhite_Space}"
    letters = r"(?>\p{L}+)(?!\p{Cn})"
    non_letters = rf"[^\p{{L}}{space}{unsafe_chars}]++(?![{unsafe_chars}])"
    # The first alternatives are fast paths for the most common cases.
    return rf" ?[a-zA-Z]+(?=[ -@\n])|[.,](?= )|{space}*+(?:{letters}|{non_letters}|[^{space}]*+)"


def _lookup_and_concat(
    df: DataFrame,
    lookup_df: DataFrame,
    missing: bytes,
    finish: Callable[[list], list[bytes]],
) -> DataFrame:
    """Join each row's ``items`` to the small ``lookup_df (item, part)`` and concatenate the parts.

    The result is post-processed in batches by ``finish`` and replaces ``items`` as ``joined``.
    Unmatched items map to ``missing``. A broadcast join preserves the order of the exploded rows,
    so they are reassembled in one streaming pass, and only the last carries the other columns.
    """
    slots = range(_ITEMS_PER_ROW)
    passthrough_schema = df.drop("items").schema
    chunk_starts = sequence(
        lit(0), greatest(size("items") - 1, lit(0)), lit(len(slots))
    )
    sized_df = df.withColumn("size", size(chunk_starts))
    chunks_df = sized_df.select(
        "*", posexplode_outer(chunk_starts).alias("place", "start")
    ).select(
        when(
            col("place") == col("size") - 1, struct("size", *passthrough_schema.names)
        ).alias("last"),
        *(get("items", col("start") + i).alias(f"item_{i}") for i in slots),
    )
    for i in slots:
        chunks_df = chunks_df.join(
            broadcast(lookup_df.toDF(f"item_{i}", f"part_{i}")), f"item_{i}", "left"
        )
    fallbacks = [when(isnull(f"item_{i}"), b"").otherwise(missing) for i in slots]
    chunk_bytes = concat(*(coalesce(f"part_{i}", fallbacks[i]) for i in slots))
    parts_df = chunks_df.select("last", chunk_bytes.alias("part"))

    def reassemble_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, n_pending = bytearray(), 0
        for batch in batches:
            column = batch["part"].cast(pa.large_binary())
            _, offsets, data = column.buffers()
            offsets = np.frombuffer(offsets, np.int64)[column.offset :]
            is_last = batch["last"].is_valid()
            stops = np.flatnonzero(is_last.to_numpy(zero_copy_only=False)) + 1
            last_chunks, joined, start = batch["last"].filter(is_last), [], 0
            for stop, n_chunks in zip(
                stops, last_chunks.field("size").to_pylist(), strict=True
            ):
                if n_pending + stop - start != n_chunks:
                    raise RuntimeError("The items of a row were not joined in order.")
                pending += data[offsets[start] : offsets[stop]]
                joined.append(pending)
                pending, n_pending, start = bytearray(), 0, stop
            pending += data[offsets[start] : offsets[len(batch)]]
            n_pending += len(batch) - start
            if joined:
                columns = {
                    name: last_chunks.field(name) for name in passthrough_schema.names
                }
                yield pa.record_batch({**columns, "joined": finish(joined)})

    return parts_df.mapInArrow(
        reassemble_rows,
        StructType([*passthrough_schema, StructField("joined", BinaryType())]),
    )


def _alias_passthrough_columns(names: Sequence[str]) -> list[Column]:
    """Alias the caller's columns to avoid collisions with internal column names."""
    escaped_names = (name.replace("`", "``") for name in names)
    return [col(f"`{name}`").alias(f"kept_{i}") for i, name in enumerate(escaped_names)]


def _restore_passthrough_columns(names: Sequence[str]) -> list[Column]:
    return [col(f"kept_{i}").alias(name) for i, name in enumerate(names)]
