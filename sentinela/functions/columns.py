"""Column -> Column helpers.  All are built-in Spark expressions, so they stay
inside whole-stage code generation and never leave the JVM."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EARTH_RADIUS_KM = 6371.0088

_INTEGER_TEXT = r"^ *[0-9]+ *\z"


def _integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def parse_code(column: str | Column, dtype: T.DataType) -> Column:
    """A coded field as INT, whatever its stored type.

    Integers are kept as given (NULL if they overflow INT).  Text counts when it
    is digits with optional surrounding spaces, leading zeros allowed; anything
    else (``''``, ``'13.0'``, letters) is NULL.
    """
    c = F.col(column) if isinstance(column, str) else column
    if _integral(dtype):
        return c.try_cast("int")
    if isinstance(dtype, T.StringType):
        return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))
    raise TypeError(f"a code column must be text or an integer, not {dtype.simpleString()}")


def integer_text(column: str | Column) -> Column:
    """Text holding a whole number (digits, optional surrounding spaces) as INT."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))


def parse_compact_date(column: str | Column) -> Column:
    """``yyyyMMdd`` text to DATE: exactly 8 digits forming a real date, else NULL.

    ISO text, padded or short text and impossible days (``20230230``) are NULL.
    """
    c = F.col(column) if isinstance(column, str) else column
    # ISO text is read much faster than text with a pattern.  With a 1 in front, 8
    # characters make a number of 9 digits only if all of them are digits.
    digits = (F.octet_length(c) == 8) & (F.concat(F.lit("1"), c).try_cast("int") >= 100_000_000)
    iso = F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))
    return F.when(digits, iso.try_cast("date"))


def age_years(notification_year: str | Column, birth_year: str | Column) -> Column:
    """Notification year minus birth year; NULL unless both are integer text.

    Birthdays are ignored and the result may be negative (a future birth year)."""
    return integer_text(notification_year) - integer_text(birth_year)


def decode(code: Column, codebook: Mapping, default: str) -> Column:
    """Map a code to its label; NULL and unlisted codes take ``default``.

    The code is named once: conditions would repeat how it is parsed for every
    label, and the JVM never compiles methods that grow too long."""
    labels = F.create_map(*[F.lit(part) for pair in codebook.items() for part in pair])
    return F.coalesce(F.try_element_at(labels, code), F.lit(default))


def month_start(date: str | Column) -> Column:
    """First day of the month of a DATE, as DATE."""
    c = F.col(date) if isinstance(date, str) else date
    return F.trunc(c, "month")


def month_of_year(date: str | Column) -> Column:
    """Calendar month of a DATE as a double, 1.0 to 12.0."""
    c = F.col(date) if isinstance(date, str) else date
    return F.month(c).cast("double")


def annual_sine(month: Column) -> Column:
    """sin(2·pi·m/12) for a calendar month m given as double."""
    return F.sin(F.lit(2.0 * math.pi) * month / F.lit(12.0))


def annual_cosine(month: Column) -> Column:
    """cos(2·pi·m/12) for a calendar month m given as double."""
    return F.cos(F.lit(2.0 * math.pi) * month / F.lit(12.0))


def nan_to_null(column: str | Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    c = F.col(column) if isinstance(column, str) else column
    return F.nanvl(c, F.lit(None).cast("double"))


def is_finite_position(lat: str | Column, lon: str | Column) -> Column:
    """Both coordinates present and not NaN."""
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    return la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371.0088 km.

    Longitude differences wrap naturally through the sine.  The haversine term
    is clamped to [0, 1] only after NULL inputs have been excluded by the caller:
    ``least`` skips NULLs and would turn a missing coordinate into a distance.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a position on the unit sphere."""
    p, lmb = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(lmb), F.cos(p) * F.sin(lmb), F.sin(p)


def calendar_day(column: str | Column, dtype: T.DataType) -> Column:
    """The calendar date of a midnight time stamp, with no time-zone shift.

    ``timestamp_ntz`` and ``date`` values are cast directly; a zoned timestamp
    is read as UTC wall-clock time so the session time zone cannot move it.
    """
    c = F.col(column) if isinstance(column, str) else column
    if isinstance(dtype, T.TimestampType):
        return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))
    return c.cast("date")
