"""Scalar column functions and codebooks."""

from sentinela.functions import codebooks
from sentinela.functions.columns import (
    EARTH_RADIUS_KM,
    age_years,
    annual_cosine,
    annual_sine,
    calendar_day,
    decode,
    haversine_km,
    integer_text,
    is_finite_position,
    month_of_year,
    month_start,
    nan_to_null,
    parse_code,
    parse_compact_date,
    unit_vector,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "age_years",
    "annual_cosine",
    "annual_sine",
    "calendar_day",
    "codebooks",
    "decode",
    "haversine_km",
    "integer_text",
    "is_finite_position",
    "month_of_year",
    "month_start",
    "nan_to_null",
    "parse_code",
    "parse_compact_date",
    "unit_vector",
]
