"""Text clean-up rules for addresses, codes and ZIPs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citypulse.constants import ADDRESS_KEPT_CHARS

# A ZIP text: one to five ASCII digits, optionally followed by '.0' or a '-' and four digits.
ZIP_PATTERN = r"^([0-9]{1,5})(\.0|-[0-9]{4})?\z"


def blank_to_null(c: Column) -> Column:
    """Empty text becomes null."""
    return F.nullif(c, F.lit(""))


def strip_text(c: Column) -> Column:
    """Remove surrounding spaces and double quotes; blank becomes null."""
    return blank_to_null(F.trim(c, F.lit(' "')))


def normalise_address(c: Column) -> Column:
    """First place of an event location, with odd characters turned into spaces.

    The text loses surrounding spaces and quotes, is cut before its first comma,
    every character outside letters, digits, colon, apostrophe and space becomes a
    space, runs of spaces collapse to one and the result is trimmed. Case is kept.
    """
    first = F.substring_index(F.trim(c, F.lit(' "')), ",", 1)
    cleaned = F.regexp_replace(first, f"[^{ADDRESS_KEPT_CHARS}]", " ")
    collapsed = F.regexp_replace(cleaned, " {2,}", " ")
    return blank_to_null(F.trim(collapsed))


def normalise_zip(c: Column) -> Column:
    """Five-character ZIP code, or null when the text is not a ZIP.

    A trailing '.0' or ZIP+4 suffix is dropped and lost leading zeros come back.
    """
    s = strip_text(c)
    return F.when(s.rlike(ZIP_PATTERN), F.lpad(F.regexp_extract(s, ZIP_PATTERN, 1), 5, "0"))


def compose_address(building: Column, street: Column) -> Column:
    """Building and street joined by one space, skipping nulls; null when both are null."""
    return blank_to_null(F.concat_ws(" ", building, street))
