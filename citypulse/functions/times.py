"""Wall-clock time and date parsing with ordered fallback layouts.

Each layout is tried only on text whose shape matches it (a regular expression
derived from the layout), so a row never pays for a failed parse attempt.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELDS = [("yyyy", "[0-9]{4}"), ("MM", "[0-9]{2}"), ("dd", "[0-9]{2}"), ("HH", "[0-9]{2}"),
           ("hh", "[0-9]{2}"), ("mm", "[0-9]{2}"), ("ss", "[0-9]{2}"), ("M", "[0-9]{1,2}"),
           ("d", "[0-9]{1,2}"), ("H", "[0-9]{1,2}"), ("h", "[0-9]{1,2}"), ("m", "[0-9]{1,2}"),
           ("s", "[0-9]{1,2}"), ("a", "[AaPp][Mm]")]


def layout_shape(layout: str) -> str:
    """Regular expression matching the text shape of a datetime layout."""
    out, i = [], 0
    while i < len(layout):
        for token, rx in _FIELDS:
            if layout.startswith(token, i):
                out.append(rx)
                i += len(token)
                break
        else:
            out.append(re.escape(layout[i]))
            i += 1
    return "^" + "".join(out) + "$"


def _ntz_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


#: The layout that Spark's cast reads too, several times as fast as a formatter does.
_ISO = "yyyy-MM-dd HH:mm:ss"


def _wallclock(c: Column, layout: str) -> Column:
    if layout == _ISO:
        # A cast ignores space around the text, so the shape must end with the text, not before a last line break.
        return F.when(c.rlike(layout_shape(layout)[:-1] + r"\z"), c.try_cast("timestamp_ntz"))
    # The text is read as a UTC instant and shifted onto the zone-less epoch, so the
    # wall-clock value is kept exactly whatever the session time zone is (no DST gaps).
    instant = F.try_to_timestamp(F.concat(c, F.lit(" +00:00")), F.lit(layout + " XXX"))
    return F.when(c.rlike(layout_shape(layout)),
                  F.timestamp_add("MICROSECOND", F.unix_micros(instant), _ntz_epoch()))


def parse_wallclock(c: Column, layouts: Sequence[str]) -> Column:
    """First layout that parses wins; impossible dates and bad text give null."""
    return F.coalesce(*[_wallclock(c, f) for f in layouts])


def parse_date(c: Column, layouts: Sequence[str]) -> Column:
    """Date from the first matching layout; impossible dates give null."""
    return F.coalesce(*[F.when(c.rlike(layout_shape(f)), F.try_to_date(c, f)) for f in layouts])
