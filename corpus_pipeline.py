"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Every stage takes a SparkSession, the previous stage's output and the table directory. All but the
last preserve the input columns, regardless of their names; the last drops extra columns. Texts are
never truncated, and ties are broken by the smaller id. Null and empty texts pass the filters and
are dropped by source mixing; encoding them yields no token ids. Near-dedup also collapses duplicate
rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, size

from lampboard.llm.frames import Scratch, store
from lampboard.llm.lines import drop_repeated_lines
from lampboard.llm.mixing import mix_sources
from lampboard.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from lampboard.llm.queries import (
    MIXTURE,
    TOXICITY_THRESHOLD,
    load_bpe_codec,
    read_table,
    fit_toxicity_model,
)
from lampboard.llm.toxicity import drop_toxic


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fit on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line's first occurrence, recompute ``n_chars`` and drop fully duplicate texts."""
    return drop_repeated_lines(docs, length="n_chars")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    After line dedup, a near duplicate retains only the lines that differ from its original. The
    remaining documents are therefore compared on both their current and their raw text.
    """
    raw_docs = read_table(spark, sf_dir, "documents")
    return drop_near_duplicates(
        docs, SimilarityConfig(shingle_words=5, threshold=0.8), raw_docs
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return mix_sources(docs, MIXTURE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ``ids`` and flag whether it round-trips, treating null as empty."""
    codec = load_bpe_codec(spark)
    passthrough_cols = ["doc_id", "lang", "source", "text_sha256"]
    digest = sha2(coalesce("text", lit("")), 256)
    encoded = codec.encode(docs.withColumn("text_sha256", digest), passthrough_cols)
    # Materialize before decoding so that a task needs only one Python worker at a time.
    encoded = store(encoded.drop("packed_ids"), "ids")
    return codec.decode(encoded, [*passthrough_cols, "ids"]).select(
        *passthrough_cols,
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (digest == col("text_sha256")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output."""
    *upstream_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for name, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), name)
        return store(last_stage(spark, docs, sf_dir), last_name)
