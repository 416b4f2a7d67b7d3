"""The ways in which difficulty tables say that they don't know a value."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, lit, nullif
from pyspark.sql.types import NumericType, StringType, StructField

# Placeholders that table authors write for an unknown id or hash.
EMPTY_TEXTS = ("", "0")
PLACEHOLDERS = (*EMPTY_TEXTS, 0)
# What a missing value turns into on its way through a spreadsheet or data frame.
NAN_TEXT = "nan"


def quoted_col(name: str) -> Column:
    """The column with exactly this ``name``, in which a dot or a backtick means nothing."""
    return col("`{}`".format(name.replace("`", "``")))


def blank_to_null(text: Column) -> Column:
    """Null for empty text. Nothing is trimmed."""
    return nullif(text, lit(""))


def is_empty(text: Column, placeholders: Sequence[str] = EMPTY_TEXTS) -> Column:
    """Whether ``text`` is null or one of ``placeholders``. The result is never null."""
    return text.isNull() | text.isin(list(placeholders))


def all_non_empty(
    columns: Iterable[str], placeholders: Sequence[str] = EMPTY_TEXTS
) -> Column:
    """Whether none of the named text columns is empty."""
    return reduce(and_, (~is_empty(quoted_col(name), placeholders) for name in columns))


def all_not_null(*columns: str) -> Column:
    """Whether all of the named columns have a value.

    Unlike ``dropna``, a filter by this reaches the scan. It also equals the filter that a join on
    these columns implies, so two branches of a plan can still share a shuffle.
    """
    return reduce(and_, (quoted_col(name).isNotNull() for name in columns))


def is_empty_cell(
    field: StructField, placeholders: Sequence[str | int] = PLACEHOLDERS
) -> Column:
    """Whether the column ``field`` is null, NaN or one of the ``placeholders`` of its own kind.

    Texts apply to text columns and numbers to numeric ones. Other columns have no placeholders.
    """
    value = quoted_col(field.name)
    texts = [each for each in placeholders if isinstance(each, str)]
    if isinstance(field.dataType, NumericType):
        numbers = [each for each in placeholders if not isinstance(each, str)]
        return value.isNull() | isnan(value) | value.isin(numbers)
    return (
        is_empty(value, texts)
        if isinstance(field.dataType, StringType)
        else value.isNull()
    )


def flag_empty_cells(
    table: DataFrame,
    columns: Sequence[str] | None = None,
    placeholders: Sequence[str | int] = PLACEHOLDERS,
) -> DataFrame:
    """Replace each cell of ``columns`` (all by default) by whether it ``is_empty_cell``."""
    names = columns or table.columns
    return table.withColumns(
        {n: is_empty_cell(table.schema[n], placeholders) for n in names}
    )


def fill_null_strings(table: DataFrame) -> DataFrame:
    """Replace null by empty text in every text column, for consumers that know no null."""
    return table.fillna("")
