"""Parser for manually maintained difficulty tables: CSV files with columns matched by header."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lampboard.functions.levels import known_item_type
from lampboard.schemas import CATALOG_COLUMNS
from lampboard.sources.csv_files import parse_records


def parse_local_lines(
    lines_df: DataFrame, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse raw CSV records into the catalog columns, all as strings.

    Rows with an unknown item type are kept with a null type. ``headers`` maps catalog columns to
    CSV header names where the two differ.
    """
    header_by_column = {
        name: (headers or {}).get(name, name) for name in CATALOG_COLUMNS
    }
    return parse_records(lines_df, header_by_column).withColumn(
        "item_type", known_item_type(col("item_type"))
    )
