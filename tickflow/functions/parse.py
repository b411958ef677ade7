"""Strict text parsers for feed fields, as JVM-side column expressions.

Spark's casts are looser than the feed format (a cast to date accepts
``2020``, a cast to timestamp accepts a time with no fraction, a cast to int
trims spaces), so each parser checks the text shape with a regular
expression first and then uses ``try_cast``, which gives null instead of an
error.  A null result means the field does not parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Text shapes of the feed fields. \z, unlike $, lets no line break follow.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}\z"
INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _guarded(text: Column, pattern: str, type_name: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(type_name))


def parse_date(text: Column) -> Column:
    """``YYYY-MM-DD`` that names a real calendar date, else null."""
    return _guarded(text, DATE_PATTERN, "date")


def parse_timestamp(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS.f`` with 1 to 6 fraction digits, as a zone-less timestamp."""
    return _guarded(text, TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_int(text: Column) -> Column:
    """A 32-bit integer literal, else null."""
    return _guarded(text, INT_PATTERN, "int")


def parse_decimal(text: Column, price_type: DecimalType) -> Column:
    """A decimal literal rounded half up to the scale of ``price_type``."""
    return _guarded(text, DECIMAL_PATTERN, price_type.simpleString())
