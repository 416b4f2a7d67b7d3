"""Column expressions for the free-text columns of a difficulty table."""

from pyspark.sql import Column
from pyspark.sql.functions import length, regexp_extract, regexp_replace, when

from lampboard.schemas import CHART, COURSE


def known_item_type(item_type: Column) -> Column:
    """Return ``item_type`` if it exactly matches ``CHART`` or ``COURSE``, else null."""
    return when(item_type.isin(CHART, COURSE), item_type)


def has_valid_item_id(item_type: Column, item_id: Column) -> Column:
    """Return whether type and id are non-null and the id isn't the placeholder 0. Never null."""
    return item_type.isNotNull() & item_id.isNotNull() & (item_id != "0")


def integer_level(level: Column) -> Column:
    """Cast a grade level to long; null unless it is 1 to 18 ASCII digits with an optional sign."""
    return when(level.rlike(r"\A[+-]?[0-9]{1,18}\z"), level.try_cast("long"))


def level_number(level: Column) -> Column:
    """Extract the first number from a level such as ``◆12+``; null unless it has 1 to 9 digits."""
    digits = regexp_extract(level, "[0-9]+", 0)
    return when(length(digits).between(1, 9), digits.try_cast("long"))


def numeric_id_order(item_id: Column) -> list[Column]:
    """Return sort keys that order all-digit ids of any length numerically, before other ids."""
    digits = when(item_id.rlike(r"\A[0-9]+\z"), regexp_replace(item_id, r"\A0+", ""))
    return [digits.isNull(), length(digits), digits, item_id]
