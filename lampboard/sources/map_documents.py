"""Reader for the hash map interchange format: JSON objects mapping a hash to ``[type, id]``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, posexplode_outer, size, when

from lampboard.functions import json_text
from lampboard.sources.json_files import OBJECT, read_json_file
from lampboard.sources.parsing import parse_status_columns, with_parsed_columns
from lampboard.storage import files
from lampboard.storage.scratch import materialize


def read_map_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON file, or a folder written by ``write_map_json``, as ``(doc_ord, content)``.

    ``doc_ord`` is the offset of an object's first entry within the full map. A large file is read
    in parallel and split into several objects, and is only valid if all of them are.
    """
    if files.is_file(spark, path):
        return read_json_file(spark, path, OBJECT).toDF("doc_ord", "content")
    return spark.read.text(files.literal(path), wholetext=True).select(
        col("first_entry").cast("long").alias("doc_ord"), col("value").alias("content")
    )


def parse_map_documents(documents_df: DataFrame) -> DataFrame:
    """Explode documents into one row per entry, preserving entry order and duplicate keys.

    An entry is readable if its value is an array of a string followed by a string or an integer.
    A document that is not a JSON object produces one unreadable row with a null ``pos``.
    """
    parsed_df = with_parsed_columns(
        documents_df,
        document=json_text.parse_document(col("content"), "map<string, string>"),
    ).withColumn("entries", json_text.get_document_value(col("document")))
    # Drop the raw text of valid documents before exploding, to avoid copying it to every entry.
    entries_df = (
        parsed_df.withColumn("malformed", when(col("entries").isNull(), col("content")))
        .select(
            "doc_ord",
            "malformed",
            posexplode_outer("entries").alias("pos", "key", "value"),
        )
        .filter(col("pos").isNotNull() | col("malformed").isNotNull())
    )

    pair = col("pair")
    item_type = json_text.as_string(get(pair, 0))
    item_id = json_text.as_string_or_integer(get(pair, 1))
    is_readable = item_type.isNotNull() & item_id.isNotNull() & (size(pair) == 2)
    item_hash = json_text.as_string(col("key"))
    return with_parsed_columns(
        entries_df, pair=json_text.as_array(col("value"))
    ).select(
        "doc_ord",
        item_hash.alias("item_hash"),
        item_type.alias("item_type"),
        item_id.alias("item_id"),
        col("pos").cast("long"),
        *parse_status_columns(is_readable, coalesce("malformed", item_hash)),
    )


def parse_map_file(spark: SparkSession, path: str) -> DataFrame:
    """Parse the map at ``path`` like ``parse_map_documents``, as one document with ``doc_ord`` 0.

    A syntax error anywhere in the map therefore produces a single unreadable row and no entries.
    """
    parsed_df = materialize(
        parse_map_documents(read_map_documents(spark, path)), "map-entries"
    )
    malformed_df = parsed_df.filter(col("pos").isNull())
    if not malformed_df.isEmpty():
        parsed_df = malformed_df.orderBy("doc_ord").limit(1)
    global_pos = col("doc_ord") + col("pos")
    return parsed_df.withColumns({"pos": global_pos, "doc_ord": lit(0).cast("long")})
