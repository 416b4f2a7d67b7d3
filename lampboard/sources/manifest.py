"""Reader for the manifest, a manually maintained, ordered list of difficulty tables."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, coalesce, col, lit

from lampboard.errors import SchemaError
from lampboard.functions.csv_text import parse_csv_record, strip_bom
from lampboard.functions.paths import is_url, resolve_path
from lampboard.schemas import LANDING_SCHEMAS
from lampboard.sources.csv_files import parse_records, read_records
from lampboard.storage import files

# Base path that the collector uses to resolve relative paths in a landing zone manifest.
LANDING_BASE_PATH = "/data/tables"


def scan_manifest(entries_df: DataFrame, base: str) -> DataFrame:
    """Flag URLs, resolve paths against ``base`` and parse the ``is_dan`` grade flag as a boolean."""
    return entries_df.select(
        "src_ord",
        "name",
        resolve_path(col("path"), base).alias("resolved_path"),
        is_url(col("path")).alias("is_url"),
        coalesce(col("is_dan").rlike(r"(?i)\A(1|true)\z"), lit(False)).alias("is_dan"),
    )


def read_manifest(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """Read and normalize the manifest from a ``.parquet`` landing table or a CSV file.

    A CSV file must have ``name`` and ``path`` columns; ``is_dan`` is optional. Its relative paths
    are resolved against its parent folder unless ``base`` is given.
    """
    path = str(path)
    if path.rstrip("/").endswith(".parquet"):
        entries_df = spark.read.schema(LANDING_SCHEMAS["table_manifest"]).parquet(
            files.literal(path)
        )
        return scan_manifest(entries_df, LANDING_BASE_PATH if base is None else base)
    entries_df = _read_manifest_file(spark, path)
    return scan_manifest(entries_df, posixpath.dirname(path) if base is None else base)


def _read_manifest_file(spark: SparkSession, path: str) -> DataFrame:
    header_names = parse_csv_record(strip_bom(col("header")))
    has_required_columns = array_contains(header_names, "name") & array_contains(
        header_names, "path"
    )
    records_df = read_records(spark, [path]).select(
        col("row_ord").alias("src_ord"),
        coalesce(has_required_columns, lit(False)).alias("has_columns"),
        "header",
        "line",
    )
    entries_df = parse_records(
        records_df, {name: name for name in ("name", "path", "is_dan")}
    )
    invalid_row = (
        entries_df.filter(~col("has_columns") | ~col("readable"))
        .orderBy("src_ord")
        .first()
    )
    if invalid_row and not invalid_row.has_columns:
        raise SchemaError(f"{path} needs a header with the columns name and path")
    if invalid_row:
        raise SchemaError(
            f"line {invalid_row.src_ord + 1} of {path} is not a valid CSV record"
        )
    return entries_df
