"""Two timestamp rules: the lenient shape test of validation, and the
stricter text-to-instant rule of a ``TIMESTAMP`` destination column.

Validation only asks whether the first field *looks like*
``yyyy-MM-dd HH:mm:ss.SSSSSS`` to a lenient parser: any digit count, negative
or out-of-range parts, spaces before a number, an exponent and trailing text
all pass; a ``T`` separator, a missing fraction, a date alone, quotes and
empty text do not.  The parsed value is thrown away, so only the shape matters.

The destination then decides whether the text names a real instant; rows
that pass validation but fail here are refused by the sink.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One number as a lenient date parser reads it: optional spaces, optional
# minus, decimal digits, optional exponent.
LENIENT_NUMBER = r" *-?\p{Nd}+(?:E-?\p{Nd}+)?"

# Shape of the first field: N-N-N N:N:N.N at the start; trailing text allowed.
LENIENT_TIMESTAMP_SHAPE = (
    "^{n}-{n}-{n} {n}:{n}:{n}\\.{n}".format(n=LENIENT_NUMBER)
)

# Text a TIMESTAMP column takes (outer spaces ignored): 4-digit year, 1-2 digit
# parts, 1-6 fraction digits, then optionally Z, " UTC" or a +hh:mm/-hh:mm offset.
WAREHOUSE_TIMESTAMP = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
    r"\.([0-9]{1,6})(Z| UTC|[+-][0-9]{2}:[0-9]{2})?$"
)

# Spark datetime pattern for that text once its zone is Z or an offset:
# one-letter fields take 1 or 2 digits, SSSSSS takes 1 to 6.
PARSE_PATTERN = "yyyy-M-d H:m:s.SSSSSSXXX"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_lenient_timestamp_shape(text: str | Column) -> Column:
    """True when the text starts with the lenient timestamp shape.

    Null text gives null, which callers treat as not valid.
    """
    return _col(text).rlike(LENIENT_TIMESTAMP_SHAPE)


def warehouse_timestamp(text: str | Column) -> Column:
    """The instant a ``TIMESTAMP`` column stores for ``text``, or null if the
    column would refuse it.

    One regex test of the layout, one rewrite that turns a missing zone or
    `` UTC`` into ``Z``, then Spark's own datetime parser, which checks the
    calendar (month, day of month, hour, minute, second 0-59) and offsets up
    to 18 hours.  Year 0 is refused separately.  The result does not depend
    on the session time zone.
    """
    s = F.trim(_col(text))
    with_zone = F.regexp_replace(s, r"(\.[0-9]{1,6})(?:Z| UTC)?$", "$1Z")
    parsed = F.try_to_timestamp(with_zone, F.lit(PARSE_PATTERN))
    return F.when(s.rlike(WAREHOUSE_TIMESTAMP) & ~s.startswith("0000"), parsed)


def warehouse_timestamp_problem(text: str | Column, value: str | Column) -> Column:
    """Why a ``TIMESTAMP`` column refuses ``text`` given the ``value`` it
    would store (null when it takes it, or when the text is null)."""
    t, v = _col(text), _col(value)
    return (
        F.when(t.isNull() | v.isNotNull(), F.lit(None).cast("string"))
        .when(~F.trim(t).rlike(WAREHOUSE_TIMESTAMP), F.concat(
            F.lit("Could not parse '"), t,
            F.lit("' as a timestamp. Required format is YYYY-MM-DD HH:MM:SS.ffffff[ zone]")))
        .otherwise(F.concat(F.lit("Invalid timestamp '"), t, F.lit("': it names no real instant")))
    )
