"""Parser for downloaded difficulty tables, with one open-schema JSON object per row."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lampboard.functions import json_text
from lampboard.functions.missing import blank_to_null
from lampboard.schemas import CHART
from lampboard.sources.parsing import parse_status_columns, with_parsed_columns

# Maps each catalog column to its key in the JSON payload.
PAYLOAD_KEYS = {
    "item_id": "bmsid",
    "item_hash": "md5",
    "level": "level",
    "title": "title",
}


def parse_payloads(df: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Replace ``payload`` with one string column per entry in ``keys``, keeping other columns.

    A payload is readable if it is a single valid JSON object. String and integer values are
    returned as strings; missing keys, empty strings and values of other types become null.
    """
    payload_schema = json_text.object_schema(*keys.values())
    passthrough_cols = [name for name in df.columns if name != "payload"]
    parsed_df = with_parsed_columns(
        df, document=json_text.parse_document(col("payload"), payload_schema)
    )
    fields = col("fields")
    return parsed_df.withColumn(
        "fields", json_text.get_document_value(col("document"))
    ).select(
        *passthrough_cols,
        *(
            blank_to_null(
                json_text.as_string_or_integer(fields[json_text.tag_key(key)])
            ).alias(name)
            for name, key in keys.items()
        ),
        *parse_status_columns(fields.isNotNull(), col("payload")),
    )


def parse_remote_rows(
    df: DataFrame, keys: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse raw downloaded rows into the catalog columns and deduplicate them.

    Downloaded tables can't represent courses, so every row is initially typed as a chart and later
    corrected by reconciliation. ``keys`` overrides entries in ``PAYLOAD_KEYS``. Deduplication runs
    after parsing to keep the wide payloads out of the shuffle.
    """
    charts_df = df.withColumn("item_type", lit(CHART))
    return parse_payloads(charts_df, {**PAYLOAD_KEYS, **(keys or {})}).distinct()
