"""Queries that run each operator with production settings, given a session and a data directory.

The directory contains the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables as
``<name>.parquet``. Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the
``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from lampboard.llm.byte_pairs import BytePairCodec
from lampboard.llm.importance import ResamplingConfig, compute_importance_weights
from lampboard.llm.lines import remove_repeated_lines
from lampboard.llm.manifest import write_manifest
from lampboard.llm.mixing import MixtureConfig, plan_mixture
from lampboard.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from lampboard.llm.neighbours import build_index, search
from lampboard.llm.passages import remove_repeated_passages
from lampboard.llm.sharding import write_shards
from lampboard.llm.similar_vectors import find_similar_vector_groups
from lampboard.llm.token_counts import count_tokens
from lampboard.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    write_token_files,
)
from lampboard.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from lampboard.storage import files
from lampboard.storage.scratch import new_scratch_folder

TOXICITY_THRESHOLD = 0.3
MIXTURE = MixtureConfig(weights=(3, 1, 2), scale=1.5, max_epochs=2)
N_SHARDS = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(files.literal(files.join(data_dir, f"{name}.parquet")))


def load_bpe_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the BPE tokenizer used to encode the corpus."""
    return BytePairCodec(spark, _tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"))


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out 25% for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's unigram-model tokens, keeping source and language for budgeting."""
    model_path = _tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    counts = count_tokens(read_table(spark, data_dir, "documents"), model_path)
    return counts.select("doc_id", "source", "lang", "n_tokens")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity_model(spark, data_dir))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines from each document and report the source of duplicated runs."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return cleaned.select(
        "doc_id", "n_lines", n_removed, "removed_lines", "repeated_runs", "text"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages; return the removed spans and a hash of the remaining words."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    normalised = trim(regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))
    digest = sha2(coalesce(normalised, lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest, "removed_spans")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mixture 1.5x the corpus size."""
    mixture_plan = plan_mixture(read_table(spark, data_dir, "documents"), MIXTURE)
    n_sampled = (col("copies") * col("size")).alias("taken")
    return mixture_plan.select(
        "doc_id", "size", "source_size", "target", n_sampled, "source", "copies"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=2, threshold=0.8)
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter(col("vec_id") % 100 == 0), k=10)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group embeddings with the same label and a cosine similarity of at least 0.93."""
    return find_similar_vector_groups(
        read_table(spark, data_dir, "embeddings"), 0.93, within="label"
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    codec = load_bpe_codec(spark, tokenizer_dir)
    encoded = codec.encode(read_table(spark, data_dir, "documents")).withColumns(
        {"n_tokens": size("ids").cast("long"), "ids_sha256": sha2("packed_ids", 256)}
    )
    decoded = codec.decode(encoded, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard the documents into the checkpoint directory and read them back with their shard id."""
    docs = read_table(spark, data_dir, "documents")
    return write_shards(docs, new_scratch_folder(spark, "shards"), range(N_SHARDS))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark and rank in a 25% sample."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    weighted = compute_importance_weights(
        docs, target, ResamplingConfig(percent=25, seed=7)
    )
    return weighted.select("doc_id", "n_features", "weight", "score", "rank")


def manifest_audit(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Write a manifest of ``original`` and verify ``copy`` against each document's Merkle proof."""
    manifest = write_manifest(
        original, new_scratch_folder(original.sparkSession, "manifest")
    )
    siblings = transform("proof", lambda step: concat(step["left"], step["right"]))
    digest = sha2(array_join(siblings, ""), 256).alias("proof_sha256")
    audit = manifest.verify(copy)
    return audit.select(
        "doc_id", "leaf", "subroot", "root", digest, "folded_root", "verified"
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_folder(spark, "tokens")
    tokenizer_path = _tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    write_token_files(docs, output_dir, tokenizer_path, TokenFileLayout(end_id=0))
    reloaded = read_token_files(spark, output_dir, packed=True)
    return reloaded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
