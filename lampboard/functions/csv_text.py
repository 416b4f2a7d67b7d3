"""Strict parsing and formatting of RFC 4180 CSV records in a string column.

``from_csv`` needs the column order in advance and silently repairs malformed quoting.
Each difficulty table has its own header, and malformed records must be detected.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    typeof,
    when,
)

from lampboard.functions.missing import blank_to_null

# Possessive quantifiers keep matching linear in time and free of recursion on long fields.
_UNCLOSED_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'{_UNCLOSED_QUOTED_FIELD}"|[^",\r\n]*+'
_RECORD = rf"(?:{_FIELD})(?:,(?:{_FIELD}))*+"


def strip_bom(text: Column) -> Column:
    """Remove the leading byte order mark that some editors add to a file's first line."""
    return when(text.startswith("\N{BOM}"), substr(text, lit(2))).otherwise(text)


def has_unclosed_quote(text: Column) -> Column:
    """Return whether ``text`` is a partial record that ends inside a quoted field."""
    return text.rlike(rf"\A(?:(?:{_FIELD}),)*+{_UNCLOSED_QUOTED_FIELD}\z")


def is_valid_record(text: Column) -> Column:
    """Return whether ``text`` is one valid, non-empty record without a line terminator."""
    return (text != "") & text.rlike(rf"\A{_RECORD}\z")


def format_csv_record(values: Iterable[Column]) -> Column:
    """Format ``values`` as one CSV record, with minimal quoting and nulls as empty fields."""

    def format_field(value: Column) -> Column:
        text = value.cast("string")
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        # The type is resolved at planning time, so bigint columns skip the regex.
        needs_quotes = (typeof(value) != "bigint") & text.rlike(r'[,"\r\n]')
        return when(needs_quotes, quoted).otherwise(coalesce(text, lit("")))

    return concat_ws(",", *map(format_field, values))


def _split_raw_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them; null if it fails ``is_valid_record``."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"))
    return when(is_valid_record(record), fields)


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def parse_csv_record(record: Column) -> Column:
    """Parse a record into an array of decoded fields; null if the record is invalid."""
    is_unquoted = record.rlike(r'\A[^"\r\n]++\z')
    decoded = transform(_split_raw_fields(record), _unquote)
    return when(is_unquoted, split(record, ",")).otherwise(decoded)


def get_field_by_name(name: str, header: Column, fields: Column) -> Column:
    """Return the field for the first header column called ``name``; null if missing or empty."""
    return blank_to_null(get(fields, (array_position(header, name) - 1).cast("int")))
