"""Column expressions: parsing, normalisation, geometry and statistics.

Each function takes and returns ``pyspark.sql.Column`` objects built from Spark's
built-in expressions, so they stay inside whole-stage code generation.
"""

from citypulse.functions.text import (
    blank_to_null,
    compose_address,
    normalise_address,
    normalise_zip,
    strip_text,
)
from citypulse.functions.times import parse_date, parse_wallclock
from citypulse.functions.numbers import parse_decimal, parse_int
from citypulse.functions.airports import airport_code, airport_zone

__all__ = [
    "airport_code", "airport_zone", "blank_to_null", "compose_address", "normalise_address",
    "normalise_zip", "parse_date", "parse_decimal", "parse_int", "parse_wallclock", "strip_text",
]
