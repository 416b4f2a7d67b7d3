"""Write and read token ids as memory-mappable Arrow stream files of fixed-length sequences.

Documents are concatenated in ascending id order and can span sequence boundaries. Each row of a
file is one sequence, with three fixed-size lists and the ids of the documents that start in it:

- ``input_ids``: the token ids, stored in 16 bits if the vocabulary allows.
- ``attention_mask``: false for the padding in a file's last sequence.
- ``document_start``: true for each document's first token.
- ``doc_ids``: one id for each document start.

The corpus is range-partitioned by id, and each task encodes its partition directly into files, so
token ids are neither shuffled nor stored twice. Documents never span files. Each file is written to
``part=<partition>/until=<cumulative tokens in the partition at the end of the file>``, so paths
sort in corpus order and the directory listing serves as the index.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, spark_partition_id

from lampboard.llm.encoder import Encoder
from lampboard.llm.frames import document_key, shuffle_cleanup, configure_session
from lampboard.llm.words import changes, run_starts_and_lengths
from lampboard.storage import files

_PARTITION_PATH_PATTERN = r"/part=(\d+)/until=(\d+)/[^/]+$"
_DOCUMENTS_PER_BATCH = 256
# Linux limits a process to about 65,000 memory maps, and a large corpus has millions of files.
_MAX_MAPPED_FILES = 4_096


@dataclass(frozen=True)
class TokenFileLayout:
    """Sequence, batch and file sizes for token files.

    ``end_id`` is both the end-of-document token and the padding token. ``tokens_per_file`` is a
    soft limit: a file ends after the document that reaches it.
    """

    end_id: int
    sequence_length: int = 2_048
    sequences_per_batch: int = 256
    tokens_per_file: int = 2**23

    def __post_init__(self):
        sizes = (self.sequence_length, self.sequences_per_batch, self.tokens_per_file)
        if min(sizes) < 1 or self.tokens_per_file > 2**28:
            raise ValueError(
                "Need sizes of one or more, and files of at most 2**28 tokens."
            )


def write_token_files(
    docs: DataFrame, output_dir: str, tokenizer_path: str, layout: TokenFileLayout
) -> None:
    """Encode ``docs`` with a ``tokenizers`` file and write to the new directory ``output_dir``.

    A null or empty text is encoded as just the end id, and a long text extends its file. Duplicate
    rows are all written, and many copies of one row can be split across tasks. Texts with the same
    id are ordered by hash, and null ids sort last. Extra columns are ignored, and empty input
    produces no token files.

    Output goes through Spark's text writer, so any file system is supported and retried tasks leave
    no orphaned files. As a result, file names end in ``.txt``.
    """
    spark = docs.sparkSession
    configure_session(spark)
    # Broadcast only the fields, since a worker without this package could not unpickle the class.
    encoder_broadcast = spark.sparkContext.broadcast(
        vars(Encoder.from_file(tokenizer_path, layout.end_id))
    )
    # The partition id breaks ties between duplicate rows, so a range boundary can split them.
    sort_keys = [*document_key(), spark_partition_id()]
    sorted_docs = docs.select(col("doc_id").cast("long"), "text").orderBy(*sort_keys)
    pack_partition = partial(_pack_files, shared=encoder_broadcast, layout=layout)
    streams = sorted_docs.mapInArrow(
        pack_partition, "part string, until string, value binary"
    )
    writer = streams.withColumn("value", col("value").cast("string")).write
    with shuffle_cleanup(spark):
        # The writer appends a line separator to each value, so use it as the stream's final byte.
        writer.partitionBy("part", "until").text(
            output_dir, compression="none", lineSep="\0"
        )
    encoder_broadcast.destroy()


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, excluding padding. If ``packed`` is set,
    ``ids`` is a binary column of little-endian unsigned 32-bit integers instead of an array.
    """
    configure_session(spark)
    files_df = spark.read.load(
        files.literal(input_dir), "binaryFile", recursiveFileLookup=True
    ).select(
        regexp_extract("path", _PARTITION_PATH_PATTERN, 1).cast("long").alias("part"),
        regexp_extract("path", _PARTITION_PATH_PATTERN, 2).cast("long").alias("until"),
        "content",
    )
    # Collects one row per write task, using only the paths. No file is opened.
    partition_sizes = dict(
        sorted(files_df.groupBy("part").agg(F.max("until")).collect())
    )
    partition_offsets = dict(
        zip(
            partition_sizes,
            accumulate(partition_sizes.values(), initial=0),
            strict=False,
        )
    )
    return files_df.mapInArrow(
        partial(_read_documents, origins=partition_offsets, packed=packed),
        f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
    )


class TokenSequences(Sequence):
    """Random access to the sequences in a locally mounted ``input_dir``.

    Each item maps column names to zero-copy Arrow arrays backed by the memory-mapped file. Sequence
    counts are derived from the paths, so files are mapped lazily and the object can be pickled for
    data loader workers. Reading a file with an unexpected sequence count raises ``ValueError``, for
    example when the previous file in its partition is missing.
    """

    def __init__(self, input_dir: str):
        self._paths = sorted(
            path.as_posix() for path in Path(input_dir).glob("part=*/until=*/part-*")
        )
        partition_values = [
            tuple(map(int, re.search(_PARTITION_PATH_PATTERN, path).groups()))
            for path in self._paths
        ]
        token_counts = (
            end_offset - (prev_end_offset if part == prev_part else 0)
            for (prev_part, prev_end_offset), (part, end_offset) in pairwise(
                [(None, 0), *partition_values]
            )
        )
        seq_len = (
            _memory_map_batches(self._paths[0])[0]["input_ids"].type.list_size
            if partition_values
            else 1
        )
        self._starts = list(
            accumulate((-(-n // seq_len) for n in token_counts), initial=0)
        )

    def __len__(self) -> int:
        return self._starts[-1]

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        index = range(len(self))[index]
        file_idx = bisect_right(self._starts, index) - 1
        start, end = self._starts[file_idx : file_idx + 2]
        batches = _memory_map_batches(self._paths[file_idx])
        if sum(map(len, batches)) != end - start:
            raise ValueError(
                f"{self._paths[file_idx]} is damaged, or a file before it is missing."
            )
        batch_idx, row_idx = divmod(index - start, len(batches[0]))
        return {
            name: batches[batch_idx][name][row_idx].values
            for name in batches[batch_idx].column_names
        }


@lru_cache(_MAX_MAPPED_FILES)
def _memory_map_batches(path: str) -> list[pa.RecordBatch]:
    """Return a file's record batches, which keep it mapped without holding a file descriptor."""
    with pa.memory_map(path) as source:
        return list(pa.ipc.open_stream(source))


def _pack_files(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, layout: TokenFileLayout
) -> Iterator[pa.RecordBatch]:
    """Encode a sorted partition and yield one row per output file.

    Each row holds the file's partition values and its contents without the final byte.
    """

    def encode_chunks() -> Iterator[tuple[int, int, pa.RecordBatch]]:
        encoder, end_offset = Encoder(**shared.value), 0
        for batch in batches:
            token_ids = encoder.encode(batch["text"])
            encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": token_ids})
            offsets = end_offset + token_ids.offsets.to_numpy().astype(np.int64)
            file_indices = offsets[:-1] // layout.tokens_per_file
            end_offset = offsets[-1]
            for start, n_rows in zip(
                *run_starts_and_lengths(changes(file_indices)), strict=True
            ):
                yield file_indices[start], offsets[start + n_rows], encoded.slice(
                    start, n_rows
                )

    partition_id = f"{TaskContext.get().partitionId():06d}"
    for _, file_chunks in groupby(encode_chunks(), itemgetter(0)):
        _, end_offsets, doc_batches = zip(*file_chunks, strict=True)
        stream = _serialize_documents(pa.Table.from_batches(doc_batches), layout)
        value = _to_binary_array(np.array([0, len(stream) - 1]), stream)
        yield pa.record_batch(
            {
                "part": [partition_id],
                "until": [f"{end_offsets[-1]:012d}"],
                "value": value,
            }
        )


def _serialize_documents(documents: pa.Table, layout: TokenFileLayout) -> pa.Buffer:
    seq_len = layout.sequence_length
    token_ids = pc.list_flatten(documents["ids"]).to_numpy()
    doc_lengths = pc.list_value_length(documents["ids"]).to_numpy()
    doc_starts = np.cumsum(doc_lengths) - doc_lengths
    padding = (0, -len(token_ids) % seq_len)
    is_start = np.zeros(len(token_ids), bool)
    is_start[doc_starts] = True
    flat_columns = {
        "input_ids": np.pad(token_ids, padding, constant_values=layout.end_id),
        "attention_mask": np.pad(np.ones(len(token_ids), bool), padding),
        "document_start": np.pad(is_start, padding),
    }
    columns = {
        name: pa.FixedSizeListArray.from_arrays(flat_columns[name], seq_len)
        for name in flat_columns
    }
    doc_id_offsets = np.searchsorted(
        doc_starts, np.arange(0, len(token_ids) + seq_len, seq_len)
    )
    doc_ids = pa.ListArray.from_arrays(
        doc_id_offsets, documents["doc_id"].combine_chunks()
    )
    sequences = pa.table({**columns, "doc_ids": doc_ids})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, sequences.schema) as writer:
        writer.write_table(sequences, layout.sequences_per_batch)
    return sink.getvalue()


def _read_documents(
    batches: Iterator[pa.RecordBatch], origins: dict[int, int], packed: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, end_offset, content in zip(*batch.columns, strict=True):
            sequences = pa.ipc.open_stream(content.as_buffer()).read_all()
            padded_ids, attention_mask, is_start, doc_ids = map(
                pc.list_flatten, sequences.columns
            )
            n_tokens = pc.sum(attention_mask).as_py()
            token_ids = padded_ids.to_numpy().astype("<i4")
            offsets = np.append(pc.indices_nonzero(is_start).cast(pa.int64()), n_tokens)
            token_lists = pa.ListArray.from_arrays(offsets, token_ids)
            documents = {
                "doc_id": doc_ids,
                "start": origins[part.as_py()]
                + end_offset.as_py()
                - n_tokens
                + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": (
                    _to_binary_array(4 * offsets, token_ids) if packed else token_lists
                ),
            }
            yield from pa.table(documents).to_batches(_DOCUMENTS_PER_BATCH)


def _to_binary_array(offsets: np.ndarray, data: pa.Buffer | np.ndarray) -> pa.Array:
    """Return a zero-copy binary array over ``data``, split at the given byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
