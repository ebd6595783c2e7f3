"""Strict parsing of the day-first text times of the CRM exports.

Values come out as ``timestamp_ntz`` (no zone is ever given). Parsing is strict:
NULL, empty, ISO-formatted, impossible (31 February) or any other text gives NULL.

The text must have the exact shape of the format; the value is then assembled
from its fixed-position parts with ``try_make_timestamp_ntz``, which rejects
impossible dates and times. This is independent of the session time zone and
several times cheaper than a pattern-driven parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# dd-MM-yyyy HH:mm:ss and dd-MM-yyyy, digits only.
_TS_SHAPE = r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}$"
_DATE_SHAPE = r"^\d{2}-\d{2}-\d{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _num(c: Column, pos: int, n: int) -> Column:
    return c.substr(pos, n).cast("int")


def parse_day_first_timestamp(c: Column | str) -> Column:
    """``dd-MM-yyyy HH:mm:ss`` text to ``timestamp_ntz``; anything else is NULL."""
    c = _col(c)
    value = F.try_make_timestamp_ntz(
        _num(c, 7, 4), _num(c, 4, 2), _num(c, 1, 2), _num(c, 12, 2), _num(c, 15, 2),
        c.substr(18, 2).cast("decimal(8,6)"),
    )
    return F.when(c.rlike(_TS_SHAPE) & (_num(c, 18, 2) < 60), value)


def parse_day_first_date(c: Column | str) -> Column:
    """``dd-MM-yyyy`` text to a midnight ``timestamp_ntz``; anything else is NULL."""
    c = _col(c)
    zero = F.lit(0)
    value = F.try_make_timestamp_ntz(
        _num(c, 7, 4), _num(c, 4, 2), _num(c, 1, 2), zero, zero, zero.cast("decimal(8,6)")
    )
    return F.when(c.rlike(_DATE_SHAPE), value)


def bad_time_text(raw: Column | str, parsed: Column) -> Column:
    """True where time text is present but did not parse."""
    return _col(raw).isNotNull() & parsed.isNull()


def wall_micros(t: Column | str) -> Column:
    """Microseconds of wall-clock time since 1970, so that differences don't depend on the session's time zone."""
    t = _col(t)
    minutes = (F.unix_date(F.to_date(t)).cast("long") * 24 + F.hour(t)) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")
