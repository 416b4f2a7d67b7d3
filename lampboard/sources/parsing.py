"""Helpers shared by the source parsers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, when


def with_parsed_columns(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines a projected expression into every downstream filter that references it. Wrapping
    the expressions in a generator prevents this.
    """
    fields = [expression.alias(name) for name, expression in expressions.items()]
    return df.select("*", inline(array(struct(*fields))))


def filter_readable(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed rows, without the parse status columns."""
    return parsed_df.filter("readable").drop("readable", "raw")


def filter_unreadable(parsed_df: DataFrame, *position_cols: str) -> DataFrame:
    """Return ``position_cols`` and the raw text of the rows that failed to parse."""
    return parsed_df.filter(~col("readable")).select(*position_cols, "raw")


def parse_status_columns(is_readable: Column, raw_text: Column) -> list[Column]:
    """Build a parser's trailing status columns. Raw text is only kept for rejected rows."""
    return [is_readable.alias("readable"), when(~is_readable, raw_text).alias("raw")]
