"""Strict parsing of raw gateway text into typed vote columns.

Gateways send every field as text.  These expressions accept exactly one
layout per field and return null for anything else, so a parse never guesses.
Patterns end with ``\\z``, the very end of the text; ``$`` would also accept a
line terminator there.  They are built-in column expressions (regular expressions plus ``try_``
functions), so a bad value never raises under ANSI mode and no Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import SCORE_RANGE, VOTE_MODES

# Leading and trailing white space (space, tab, line breaks, form feeds).
_EDGE_SPACE = r"^\s+|\s+\z"
# Vote times: four-digit year, dash, month, dash, day, one space, then hours
# 00 to 23, minutes and seconds 00 to 59.  Calendar validity (no 30 February)
# is left to try_make_timestamp_ntz.
TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\z"
# A plain decimal integer: digits only, no sign, point or exponent.
INTEGER_PATTERN = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text without leading and trailing white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def strict_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text (after trimming) as a zone-less timestamp.

    Any other layout, or a time that does not exist on the calendar, is null.
    The value is built from its fields, so the session time zone plays no part.
    """
    text = trimmed(c)
    part = [F.regexp_extract(text, TIMESTAMP_PATTERN, i).try_cast("int") for i in range(1, 7)]
    return F.when(text.rlike(TIMESTAMP_PATTERN),
                  F.try_make_timestamp_ntz(*part[:5], part[5].cast("decimal(8,6)")))


def standard_time_text(c: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` and ``dd/MM/yyyy HH:mm`` text as ``yyyy-MM-dd HH:mm:ss``; other text only trimmed."""
    text = F.regexp_replace(trimmed(c), r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})\z", "$1 $2")
    return F.regexp_replace(text, r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2})\z", "$3-$2-$1 $4:00")


def strict_long(c: Column | str) -> Column:
    """Plain decimal integer text (after trimming) as a bigint, else null."""
    text = trimmed(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def is_strict_long(c: Column | str) -> Column:
    return F.coalesce(trimmed(c).rlike(INTEGER_PATTERN), F.lit(False)) & \
        strict_long(c).isNotNull()


def score_digit(c: Column | str) -> Column:
    """A single digit within the allowed score range, as int; else null."""
    low, high = SCORE_RANGE
    text = trimmed(c)
    return F.when(text.rlike(rf"^[{low}-{high}]\z"), text.try_cast("int"))


def score_is_valid(c: Column | str) -> Column:
    """True for a score digit, an empty text or a null (no score given)."""
    text = trimmed(c)
    return F.coalesce((text == "") | score_digit(c).isNotNull(), F.lit(True))


def valid_mode(c: Column | str) -> Column:
    """True when the mode is exactly one of the allowed voting modes."""
    return F.coalesce(_col(c).isin(*VOTE_MODES), F.lit(False))
