"""Select documents that resemble a target corpus using importance resampling (DSIR).

Both corpora are modeled as histograms of hashed word n-grams. A document's weight is the mean log
ratio of its n-gram buckets, and Gumbel top-k sampling turns the weights into a sample without
replacement (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).

Tokenization dominates the cost, so it runs only once: each document's bucket ids are materialized
and reused for both the histogram and the weights.
"""

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    conv,
    desc,
    floor,
    left,
    length,
    lit,
    log,
    sha2,
    struct,
    when,
)
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from lampboard.llm.frames import (
    DOC_KEY,
    Scratch,
    annotate,
    document_key,
    configure_session,
    unique_column_name,
)
from lampboard.llm.words import split_batches, to_utf8_bytes
from lampboard.operators.ordering import with_position

# Histograms are collected to the driver and log ratios are broadcast, at eight bytes per bucket.
MAX_BUCKETS = 2**22

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The pre-tokenizer needs about 100x its input size in memory, so long texts are chunked.
_CHUNK_BYTES = 2**16
# Logarithms are stored as fixed-point integers so that results don't depend on summation order.
_FIXED_POINT_SCALE = 1000
_FEATURES_SCHEMA = "doc long, variant long, lot long, n_words long, buckets binary"


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for sampling ``percent`` of the documents with at least ``min_words`` words.

    ``seed`` determines the sampling noise. A to Z are lowercased, and words are split on any
    non-alphanumeric ASCII character. Each n-gram of 1 to ``max_gram`` words is a feature, hashed
    with CRC-32 into one of ``n_buckets`` buckets.
    """

    percent: int
    seed: int = 0
    min_words: int = 20
    max_gram: int = 2
    n_buckets: int = 10_000

    def __post_init__(self):
        if not (
            0 <= self.percent <= 100
            and self.max_gram > 0 < self.n_buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"Need a percentage, some words, and 1 to {MAX_BUCKETS} buckets."
            )

    @property
    def unit(self) -> np.dtype:
        """The smallest dtype that can hold a bucket id."""
        return np.min_scalar_type(self.n_buckets - 1)


def compute_importance_weights(
    docs: DataFrame, target: DataFrame, resampling: ResamplingConfig
) -> DataFrame:
    """Score ``docs`` against ``target``, adding ``n_features``, ``weight``, ``score`` and ``rank``.

    ``weight`` is the mean log ratio of a text's features, rounded down. ``score`` adds Gumbel noise
    derived from the seed and the id. Sampled documents get a 1-based ``rank``, ordered by
    descending score and then ascending id; all others get a null rank.

    A null or empty text has no features and a weight of 0. Every row counts toward the histograms,
    but duplicate rows form a single candidate and share a rank. A row with a null id derives its
    noise from its text and sorts last in ties. An empty ``target`` is treated as uniform, so the
    rarest buckets get the highest log ratios.
    """
    ranked = _rank_documents(docs, target, resampling)
    return annotate(docs, ranked, lambda result, _: result)


def resample(
    docs: DataFrame, target: DataFrame, resampling: ResamplingConfig
) -> DataFrame:
    """Return the rows of ``docs`` that get a rank in ``compute_importance_weights``, unchanged."""
    sampled = (
        _rank_documents(docs, target, resampling)
        .filter(col("rank").isNotNull())
        .select(*DOC_KEY, "rank")
    )
    flag_col = unique_column_name(docs, "drawn")
    flagged = annotate(
        docs, sampled, lambda result, _: struct(result.isNotNull().alias(flag_col))
    )
    return flagged.filter(flag_col).drop(flag_col)


def compute_log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's fixed-point log(target / corpus frequency), with add-one smoothing."""
    corpus, target = corpus + 1.0, target + 1.0
    ratios = target * corpus.sum() / (corpus * target.sum())
    return np.array(
        [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]
    )


def _rank_documents(
    docs: DataFrame, target: DataFrame, resampling: ResamplingConfig
) -> DataFrame:
    spark = docs.sparkSession
    configure_session(spark)
    noise_key = coalesce(col("doc_id").cast("long").cast("string"), "text")
    digest = sha2(concat_ws(":", lit(str(resampling.seed)), noise_key), 256)
    random_bits = conv(left(digest, lit(8)), 16, 10).cast("long").alias("lot")
    featurize = partial(_hash_features, resampling=resampling)
    with Scratch(spark) as scratch:
        features = docs.select(*document_key(), random_bits, "text").mapInArrow(
            featurize, _FEATURES_SCHEMA
        )
        features = scratch.store(features, "features")
        target_features = target.select("text").mapInArrow(
            featurize, "n_words long, buckets binary"
        )
        log_ratios = compute_log_ratios(
            _bucket_histogram(features, resampling),
            _bucket_histogram(target_features, resampling),
        )
        weight = _mean_log_ratio(
            spark.sparkContext.broadcast(log_ratios), resampling.unit
        )
        gumbel_noise = floor(
            -_FIXED_POINT_SCALE * log(-log((col("lot") + 0.5) / 2**32))
        )
        scored = features.withColumn("weight", weight).select(
            *DOC_KEY,
            (col("n_words") >= resampling.min_words).alias("eligible"),
            (length("buckets") / resampling.unit.itemsize)
            .cast("long")
            .alias("n_features"),
            "weight",
            (col("weight") + gumbel_noise).alias("score"),
        )
        scored = scratch.store(scored.distinct(), "weights")
        sample_size = resampling.percent * scored.filter("eligible").count() // 100
        ordered = with_position(scored, [desc("eligible"), desc("score"), *DOC_KEY])
    rank = when(col("position") < sample_size, col("position") + 1)
    return ordered.withColumn("rank", rank).drop("eligible", "position")


def _bucket_histogram(features: DataFrame, resampling: ResamplingConfig) -> np.ndarray:
    """Count features per bucket, pre-aggregating in each task so hot buckets cause no skew."""
    n_buckets = resampling.n_buckets
    dtype = resampling.unit

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            np.add.at(
                counts, np.frombuffer(b"".join(batch["buckets"].to_pylist()), dtype), 1
            )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts = features.select("buckets").mapInArrow(
        count_buckets, "bucket long, n long"
    )
    buckets, totals = map(
        np.array, partial_counts.groupBy("bucket").sum("n").toArrow().columns
    )
    histogram = np.zeros(n_buckets, np.int64)
    histogram[buckets] = totals
    return histogram


def _mean_log_ratio(log_ratios: Broadcast, dtype: np.dtype) -> Column:
    @arrow_udf("long")
    def mean_log_ratio_udf(buckets: pa.Array) -> pa.Array:
        ratios_per_doc = (
            log_ratios.value[np.frombuffer(packed, dtype)]
            for packed in buckets.to_pylist()
        )
        return pa.array(
            [int(ratios.sum()) // max(len(ratios), 1) for ratios in ratios_per_doc],
            pa.int64(),
        )

    return mean_log_ratio_udf("buckets")


def _hash_features(
    batches: Iterator[pa.RecordBatch], resampling: ResamplingConfig
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``n_words`` and ``buckets``, the packed bucket ids of its n-grams."""
    splitter = Split(Regex(_SEPARATORS), behavior="removed")
    for batch in split_batches(batches):
        n_words, buckets = [], []
        for text in to_utf8_bytes(batch["text"]):
            words = _split_words(text.lower(), splitter)
            bucket_ids = _ngram_crcs(words, resampling.max_gram) % resampling.n_buckets
            n_words.append(len(words))
            buckets.append(bucket_ids.astype(resampling.unit).tobytes())
        output_batch = batch.drop_columns("text").append_column(
            "n_words", pa.array(n_words, pa.int64())
        )
        yield output_batch.append_column("buckets", pa.array(buckets, pa.binary()))


def _split_words(text: bytes, splitter: Split) -> list[bytes]:
    """Split ``text`` into words at the offsets returned by the pre-tokenizer.

    The text is decoded as Latin-1 so that character offsets equal byte offsets. All separators are
    ASCII, so this does not change word boundaries.
    """
    words = []
    start = 0
    boundary_pattern = re.compile(_SEPARATORS.encode() + rb"|\Z")
    while start < len(text):
        chunk = text[start : boundary_pattern.search(text, start + _CHUNK_BYTES).end()]
        words += [
            chunk[begin:end]
            for _, (begin, end) in splitter.pre_tokenize_str(chunk.decode("latin-1"))
        ]
        start += len(chunk)
    return words


def _ngram_crcs(words: list[bytes], max_gram: int) -> np.ndarray:
    """Return the CRC-32 of each space-joined n-gram, computed incrementally from its prefix."""
    current_crcs = list(map(zlib.crc32, words))
    all_crcs = current_crcs.copy()
    for offset in range(1, max_gram):
        current_crcs = list(
            map(zlib.crc32, words[offset:], map(zlib.crc32, repeat(b" "), current_crcs))
        )
        all_crcs += current_crcs
    return np.array(all_crcs, np.uint32)
