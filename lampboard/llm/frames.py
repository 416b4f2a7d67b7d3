"""Helpers for keying documents, checkpointing DataFrames and joining results back to input rows."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnull,
    lit,
    log2,
    nullif,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from lampboard.operators.ordering import rank_within_key
from lampboard.session import RUNTIME_DEFAULTS, apply_defaults, temporary_setting
from lampboard.storage import files
from lampboard.storage.scratch import new_scratch_folder

# Composite key that identifies a document within an operator. Neither column is ever null.
DOC_KEY = ["doc", "variant"]
# An id with more rows than this is treated as skewed and is not shuffled to a single task.
MAX_ROWS_PER_ID = 1_000

_SPARK_CONF_DEFAULTS = {
    **RUNTIME_DEFAULTS,
    # Python workers use memory outside the executor heap, so keep their Arrow batches small.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_DOC_ID = 2**63 - 1


def configure_session(spark: SparkSession) -> None:
    """Apply the Spark settings the operators rely on, without overriding user-set values."""
    apply_defaults(spark, _SPARK_CONF_DEFAULTS)


def document_key(*extra_columns: str) -> list[Column]:
    """Return the ``DOC_KEY`` columns: the id, and a hash of id, text and ``extra_columns``.

    ``xxhash64`` skips nulls, so a null flag for each of ``extra_columns`` is hashed as well.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("doc"),
        xxhash64("doc_id", "text", *extra_columns, *map(isnull, extra_columns)).alias(
            "variant"
        ),
    ]


def doc_id_from_key(doc: Column) -> Column:
    """Convert the key column ``doc`` back to the original, nullable ``doc_id``."""
    return nullif(doc, lit(_MAX_DOC_ID))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add each field of the struct ``fields`` as a column, replacing any of the same name."""
    struct_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(struct_col, fields)
    columns = {
        field: col(struct_col)[field]
        for field in struct_df.schema[struct_col].dataType.names
    }
    return struct_df.withColumns(columns).drop(struct_col)


def annotate(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column, list[str]], Column],
    key: list[Column] | None = None,
) -> DataFrame:
    """Add columns to ``docs`` from ``results``, a materialized table that is unique on ``DOC_KEY``.

    ``build_columns`` returns the new columns as a struct. It receives the document's result as a
    struct (null if unmatched) and the names of the join key columns, for use in a window.
    """
    join_keys = [unique_column_name(docs, name) for name in DOC_KEY]
    result_col = unique_column_name(docs, "found")
    value_cols = [name for name in results.columns if name not in DOC_KEY]
    keyed_docs = docs.withColumns(
        dict(zip(join_keys, key or document_key(), strict=True))
    )
    # Results grow with the corpus, so they aren't broadcast. Per partition they are still far
    # smaller than the texts, so use a shuffle hash join to avoid sorting the texts.
    result_structs = (
        results.select(*DOC_KEY, struct(*value_cols))
        .toDF(*join_keys, result_col)
        .hint("shuffle_hash")
    )
    joined = keyed_docs.join(result_structs, join_keys, "left")
    return with_struct_fields(joined, build_columns(col(result_col), join_keys)).drop(
        *join_keys, result_col
    )


def has_skewed_ids(docs: DataFrame) -> bool:
    """Return whether any id has more than ``MAX_ROWS_PER_ID`` rows, without reading the text."""
    id_counts = docs.groupBy("doc_id").count()
    return id_counts.agg(zeroifnull(F.max("count"))).first()[0] > MAX_ROWS_PER_ID


def annotate_with_row_number(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column, Column], Column],
    key: list[Column] | None = None,
) -> DataFrame:
    """Like ``annotate``, but pass ``build_columns`` the 1-based row number within each document.

    A window needs no extra shuffle, but puts all rows of a document in one task. If any id is
    skewed, all rows are instead numbered in sorted range partitions, which can split a hot key.
    """
    if not has_skewed_ids(docs):

        def build_with_row_number(result: Column, join_keys: list[str]) -> Column:
            return build_columns(
                result,
                row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys)),
            )

        return annotate(docs, results, build_with_row_number, key)
    row_number_col = unique_column_name(docs, "turn")
    partition_id = spark_partition_id().alias("task")
    keyed_rows = docs.select(
        *(key or document_key()), struct("*").alias("row"), partition_id
    )
    numbered = rank_within_key(keyed_rows, DOC_KEY, ["task"]).select(
        "row.*", col("rank").alias(row_number_col)
    )
    return annotate(
        numbered,
        results,
        lambda result, _: build_columns(result, col(row_number_col)),
        key,
    ).drop(row_number_col)


def heavy_hitter_condition(counts_df: DataFrame, key: str, max_rows: int) -> Column:
    """Return a predicate matching up to ``max_rows`` rows of ``counts_df``, by highest ``count``.

    Unlike a limit, this does not move rows to a single partition. It uses a histogram with at most
    a few thousand buckets, whatever the table size. A hash of ``key`` breaks ties between similar
    counts.
    """
    bucket = floor(8 * log2("count")) * 16 + pmod(xxhash64(key), lit(16))
    n_rows = 0
    for bucket_id, bucket_size in sorted(
        counts_df.groupBy(bucket).count().collect(), reverse=True
    ):
        n_rows += bucket_size
        if n_rows > max_rows:
            return bucket > bucket_id
    return lit(True)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory so that it survives executor loss."""
    return _write(df, new_scratch_folder(df.sparkSession, label))


class Scratch:
    """Context manager that materializes intermediate DataFrames and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: list[str] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        for path in self._paths:
            files.remove(self._spark, path)

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` to a new scratch directory and return a DataFrame that reads from it."""
        self._paths.append(new_scratch_folder(self._spark, label))
        return _write(df, self._paths[-1])


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Temporarily delete shuffle files after each write instead of at garbage collection."""
    return temporary_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with shuffle_cleanup(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(files.literal(path))
