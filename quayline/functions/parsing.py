"""Parsers from raw feed text to typed columns.

Every parser trims surrounding white space, accepts only the plain shape of its
type and returns NULL for anything else, so a bad value never fails a load.
All of them are built-in Spark expressions and stay inside whole-stage code
generation. ``strict_cast`` keeps the ANSI behaviour (bad text raises) for
callers that want a load to stop on dirty input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes, after trimming: an optionally signed whole number; a
# plain decimal without grouping commas, currency signs or exponent; a
# yyyy-mm-dd date; a yyyy-mm-dd hh:mm timestamp with optional :ss and up to
# six fraction digits, date and time separated by a space or a T.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?$"

KINDS = ("text", "bigint", "int", "double", "date", "timestamp", "boolean")


# White space of Unicode: ASCII controls and space, next line, no-break spaces,
# spaces of set widths, line and paragraph separators, ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
               "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text without white space of any kind at either end."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_bigint(c: Column | str) -> Column:
    t = trimmed(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def parse_int(c: Column | str) -> Column:
    t = trimmed(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("int"))


def parse_double(c: Column | str) -> Column:
    t = trimmed(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def parse_date(c: Column | str) -> Column:
    """A real calendar day in yyyy-mm-dd; impossible days such as 2026-02-30 give NULL."""
    t = trimmed(c)
    return F.when(t.rlike(ISO_DATE), t.try_cast("date"))


def parse_timestamp(c: Column | str) -> Column:
    """Minute, second or microsecond precision, read as UTC whatever the session time zone.

    Spark's cast reads both the space and the ``T`` separator; once the shape
    is checked, seconds are added when missing and a ``Z`` marks the text as
    UTC, so the instant does not depend on ``spark.sql.session.timeZone``.
    """
    t = trimmed(c)
    with_seconds = F.when(F.length(t) == 16, F.concat(t, F.lit(":00"))).otherwise(t)
    return F.when(t.rlike(ISO_TIMESTAMP), F.concat(with_seconds, F.lit("Z")).try_cast("timestamp"))


def utc_instant(text: str) -> Column:
    """A literal instant written as ``yyyy-mm-dd hh:mm[:ss]`` in UTC."""
    return parse_timestamp(F.lit(text))


def parse_boolean(c: Column | str) -> Column:
    """``true`` or ``false`` in any letter case; anything else is NULL."""
    t = F.lower(trimmed(c))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def parse_text(c: Column | str) -> Column:
    """Text columns are kept exactly as sent (case and spaces included)."""
    return _col(c)


_PARSERS = {
    "text": parse_text,
    "bigint": parse_bigint,
    "int": parse_int,
    "double": parse_double,
    "date": parse_date,
    "timestamp": parse_timestamp,
    "boolean": parse_boolean,
}


def parse_as(c: Column | str, kind: str) -> Column:
    """Lenient parse of raw text into ``kind`` (one of ``KINDS``)."""
    return _PARSERS[kind](c)


def parses_as(c: Column | str, kind: str) -> Column:
    """True when non-NULL raw text parses as ``kind``; NULL input gives NULL."""
    return F.when(_col(c).isNotNull(), parse_as(c, kind).isNotNull())


def safe_cast(c: Column | str, spark_type: str) -> Column:
    """``try_cast``: Spark's own cast rules, bad text becomes NULL."""
    return _col(c).try_cast(spark_type)


def strict_cast(c: Column | str, spark_type: str) -> Column:
    """ANSI cast: bad text raises an error when the query runs."""
    return _col(c).cast(spark_type)
