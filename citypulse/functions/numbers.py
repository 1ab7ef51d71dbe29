"""Strict number parsing: malformed text becomes null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def parse_int(c: Column) -> Column:
    """Integer after trimming spaces; blank, fractional or overflowing text gives null."""
    s = F.trim(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def parse_decimal(c: Column) -> Column:
    """Double from plain decimal text (no NaN, infinity or hexadecimal forms)."""
    s = F.trim(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
