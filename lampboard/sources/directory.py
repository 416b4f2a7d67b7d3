"""Reader for a public directory of difficulty tables. Each page is a JSON array of descriptors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from lampboard.functions import json_text
from lampboard.schemas import LANDING_SCHEMAS
from lampboard.sources.json_files import ARRAY, read_json_file
from lampboard.sources.parsing import with_parsed_columns
from lampboard.storage import files
from lampboard.storage.scratch import materialize

DEFAULT_HOST_MARKER = "//tables.example"


def read_directory(spark: SparkSession, path: str) -> DataFrame:
    """Read directory pages from a ``.parquet`` landing table, or a single page from a JSON file.

    A large file is split into several rows, each with its offset in ``first_member``. If any are
    malformed, only the first of those is returned, since a page is accepted or rejected as a whole.
    """
    path = str(path)
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(LANDING_SCHEMAS["directory_pages"]).parquet(
            files.literal(path)
        )
    page_df = read_json_file(spark, path, ARRAY).withColumn(
        "page_no", lit(1).cast("long")
    )
    page_df = materialize(page_df, "directory")
    malformed_df = (
        _parse_descriptors(page_df)
        .filter(col("descriptors").isNull())
        .select(*page_df.columns)
    )
    return (
        page_df
        if malformed_df.isEmpty()
        else malformed_df.orderBy("first_member").limit(1)
    )


def _parse_descriptors(pages_df: DataFrame) -> DataFrame:
    parsed_df = with_parsed_columns(
        pages_df, page=json_text.parse_document(col("content"), "array<string>")
    )
    return parsed_df.withColumn(
        "descriptors", json_text.get_document_value(col("page"))
    )


def scan_directory(
    pages_df: DataFrame, host_marker: str = DEFAULT_HOST_MARKER
) -> DataFrame:
    """Return one row per descriptor with a URL, ``selected`` if the URL contains ``host_marker``.

    ``pos`` counts every element of a page, so it is unaffected by invalid descriptors.
    """
    url = json_text.as_string(json_text.get_member(col("descriptor"), "url"))
    offset = (
        col("first_member")
        if "first_member" in pages_df.columns
        else lit(0).cast("long")
    )
    return (
        _parse_descriptors(pages_df)
        .select("page_no", offset, posexplode("descriptors"))
        .toDF("page_no", "first", "n", "descriptor")
        .select("page_no", (col("first") + col("n")).alias("pos"), url.alias("url"))
        .filter(col("url").isNotNull())
        .withColumn("selected", col("url").contains(host_marker))
    )


def find_unreadable_pages(pages_df: DataFrame) -> DataFrame:
    """Return the pages that are not valid JSON arrays, such as server error pages."""
    return (
        _parse_descriptors(pages_df)
        .filter(col("descriptors").isNull())
        .select("page_no", "content")
    )
