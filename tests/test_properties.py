"""Property checks of the text rules against plain-Python statements of them."""

from __future__ import annotations

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from sentinela.functions.columns import parse_code, parse_compact_date

INT_MAX = 2**31 - 1


def code_rule(text):
    if text is None or not re.fullmatch(r" *[0-9]+ *", text):
        return None
    value = int(text.strip(" "))
    return value if value <= INT_MAX else None


def date_rule(text):
    if text is None or not re.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        return datetime.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


codes = st.lists(st.one_of(st.none(), st.text(alphabet=" 0123456789.+-xA\t", max_size=12)), max_size=60)
dates = st.lists(st.one_of(
    st.none(),
    st.builds(lambda y, m, d, pad: f"{pad}{y:04d}{m:02d}{d:02d}",
              st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["", "", " "])),
    st.text(alphabet="0123456789- ", max_size=10)), max_size=60)


@settings(max_examples=15, deadline=None)
@given(codes)
def test_codes_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", T.StringType())]))
    got = [r[0] for r in df.select(parse_code("v", T.StringType())).collect()]
    assert got == [code_rule(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(dates)
def test_dates_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", T.StringType())]))
    got = [r[0] for r in df.select(parse_compact_date("v")).collect()]
    assert got == [date_rule(v) for v in values]
