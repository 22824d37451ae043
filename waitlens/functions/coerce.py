"""Typing of collector text.

Collector files hold every field as text, with ``N/A`` for absent values and a
repeated header line before each appended poll. These expressions never raise
under ANSI mode: anything that does not parse becomes NULL or the documented
default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the collector writes for an absent field.
MISSING_MARKER = "N/A"

# Update-time layouts the collectors write: ISO-8601 with milliseconds and a
# zone designator ("2026-04-07T23:55:23.000Z"), and a space-separated form with
# an offset ("2026-04-07 23:55:23+02:00").
INSTANT_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "yyyy-MM-dd HH:mm:ssXXX")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_marker(c: str | Column, marker: str = MISSING_MARKER) -> Column:
    """The text value, with the missing-value marker turned into NULL."""
    c = _col(c)
    return F.when(c == F.lit(marker), F.lit(None).cast("string")).otherwise(c)


def flag_from_text(c: str | Column) -> Column:
    """Operating flag: false only for the text ``False``; anything else, NULL included, is true."""
    return ~F.coalesce(_col(c) == F.lit("False"), F.lit(False))


def int_from_text(c: str | Column, default: int | None = 0) -> Column:
    """Whole number from numeric text, truncated toward zero (``12.7`` is 12).

    Through a decimal, so ids of up to 19 digits stay exact. Text that is not a
    number, or one beyond 64 bits, gives ``default``.
    """
    c = _col(c)
    # Casting rounds at the 18th decimal; cut there before.
    cut = F.when(F.length(c) > 18, F.regexp_replace(c, r"(\.[0-9]{18})[0-9]+", "$1")).otherwise(c)
    value = cut.try_cast("decimal(38,18)").try_cast("long")
    return value if default is None else F.coalesce(value, F.lit(default).cast("long"))


def instant_from_text(c: str | Column, strict: bool = False) -> Column:
    """UTC instant from either collector layout; NULL for anything else (headers, ``N/A``).

    With ``strict``, text that is no instant stops the job instead.
    """
    c = _col(c)
    found = F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in INSTANT_FORMATS])
    if not strict:
        return found
    return F.when(c.isNotNull() & found.isNull(), F.raise_error(F.concat(F.lit("no update time: "), c)).cast("timestamp")).otherwise(found)
