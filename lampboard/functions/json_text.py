"""Strict parsing of JSON whose value types are not known in advance.

With a string schema, ``from_json`` can't distinguish the string ``"1.5"`` from the number ``1.5``,
and it ignores anything after the first value. Every JSON string, including keys, is therefore
prefixed with a tag before Spark parses the document. A parsed value that starts with the tag was a
string; anything else is the JSON text of a number, boolean, array or object.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    lit,
    map_keys,
    regexp_replace,
    substr,
    when,
)

_STRING_TAG = "s"
_AFTER_OPENING_QUOTE = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def tag_key(key: str) -> str:
    """Return the tagged name of an object's ``key`` in a parsed document."""
    return _STRING_TAG + key


def object_schema(*keys: str) -> str:
    """Build a DDL schema that reads only ``keys``. A duplicate JSON key keeps its last value."""
    return "struct<{}>".format(", ".join(f"`{tag_key(key)}`: string" for key in keys))


def parse_document(text: Column, value_type: str) -> Column:
    """Parse ``text`` as ``value_type``. Use ``get_document_value`` to extract the result.

    The text is wrapped in an envelope between two untagged sentinel keys, which the input can't
    forge. The parsed envelope has exactly those two keys only if the text was a single value.
    """
    envelope = concat(
        lit('{"envelope": {"value": '),
        regexp_replace(text, _AFTER_OPENING_QUOTE, f'"{_STRING_TAG}$1'),
        lit(', "end": null}}'),
    )
    return from_json(
        envelope,
        f"envelope map<string, {value_type}>, damage string",
        _STRICT_JSON_OPTIONS,
    )


def get_document_value(parsed: Column) -> Column:
    """Extract a parsed document's value; null if it was not valid JSON of the expected type."""
    envelope = parsed["envelope"]
    is_single_value = map_keys(envelope) == array(lit("value"), lit("end"))
    return when(parsed["damage"].isNull() & is_single_value, envelope["value"])


def as_string(value: Column) -> Column:
    """Return the decoded text of a JSON string or key; null for any other type."""
    return when(value.startswith(_STRING_TAG), substr(value, lit(len(_STRING_TAG) + 1)))


def as_string_or_integer(value: Column) -> Column:
    """Return a JSON string or integer as text; null for any other type."""
    return coalesce(as_string(value), when(value.rlike(r"\A-?[0-9]+\z"), value))


def as_array(value: Column) -> Column:
    """Return the elements of a nested JSON array; null for any other type."""
    return from_json(when(value.startswith("["), value), "array<string>")


def get_member(value: Column, key: str) -> Column:
    """Return the value of ``key`` in a nested JSON object; null if ``value`` is not an object."""
    return from_json(when(value.startswith("{"), value), object_schema(key))[
        tag_key(key)
    ]
