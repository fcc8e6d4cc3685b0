"""Validation and typing of comma-separated change messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text patterns accepted by the feed validators.
INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Accepted spellings of a boolean flag, compared in lower case.
TRUE_FLAGS = ("t", "true")
FALSE_FLAGS = ("f", "false")


def fields(value: Column) -> Column:
    """Split a message on every comma; there is no quoting."""
    return F.split(value, ",", -1)


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split message, null when absent."""
    return F.get(parts, index)


def as_long(text: Column) -> Column:
    """Integer text as BIGINT, null when it is not an integer that fits."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def as_decimal_number(text: Column) -> Column:
    """Plain decimal text such as ``-0.93`` as DOUBLE, else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def as_datetime(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text of a real calendar instant, else null."""
    return F.when(text.rlike(DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def is_blank(text: Column) -> Column:
    return text.isNull() | (text == F.lit(""))


def optional_datetime_ok(text: Column) -> Column:
    """True when the field is empty or a real date-time."""
    return is_blank(text) | as_datetime(text).isNotNull()
