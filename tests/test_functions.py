"""Scalar rules: codes, dates, age and labels, with expected values written
out by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.functions import columns
from sentinela.functions import codebooks as cb
from sentinela.functions.columns import (
    age_years,
    calendar_day,
    decode,
    haversine_km,
    nan_to_null,
    parse_code,
    parse_compact_date,
)


def one_column(spark, values, dtype):
    schema = T.StructType([T.StructField("v", dtype)])
    return spark.createDataFrame([(v,) for v in values], schema)


def test_text_codes(spark):
    values = ["13", "013", " 13", "13 ", "13.0", "", "x", None, "1\n", "99999999999"]
    df = one_column(spark, values, T.StringType())
    got = [r[0] for r in df.select(parse_code("v", T.StringType())).collect()]
    assert got == [13, 13, 13, 13, None, None, None, None, None, None]


@pytest.mark.parametrize("dtype", [T.IntegerType(), T.LongType()])
def test_integer_codes(spark, dtype):
    df = one_column(spark, [13, 5, None, -1], dtype)
    got = [r[0] for r in df.select(parse_code("v", dtype)).collect()]
    assert got == [13, 5, None, -1]


def test_compact_dates(spark):
    values = ["20240115", "20240230", "2024-01-15", " 20240115", "2024011", "", None, "202401150",
              "20240229", "20230229"]
    got = [r[0] for r in one_column(spark, values, T.StringType())
           .select(parse_compact_date("v")).collect()]
    assert got == [datetime.date(2024, 1, 15), None, None, None, None, None, None, None,
                   datetime.date(2024, 2, 29), None]


def test_age(spark):
    rows = [("2024", "1990"), ("2024", "2030"), ("2024", "1990.0"), ("2024", ""), ("2024", "IGN"),
            (None, "1990"), (" 2024", " 1990 ")]
    df = spark.createDataFrame(rows, "y string, b string")
    got = [r[0] for r in df.select(age_years("y", "b")).collect()]
    assert got == [34, -6, None, None, None, None, 34]


def test_outcome_labels(spark):
    codes = [1, 2, 3, 4, 9, 7, None]
    df = one_column(spark, codes, T.IntegerType())
    got = [r[0] for r in df.select(decode(F.col("v"), cb.OUTCOME, cb.OUTCOME_DEFAULT)).collect()]
    assert got == ["Cura", "Óbito pela doença", "Óbito por outras causas", "Óbito em investigação",
                   "Ignorado", "Não informado", "Não informado"]


def test_other_labels(spark):
    df = one_column(spark, [1, 2, 3, 4, 5, 9, 10, 11, 12, 13, None], T.IntegerType())
    v = F.col("v")
    rows = df.select(
        decode(v, cb.HOSPITALISED, cb.HOSPITALISED_DEFAULT),
        decode(v, cb.CLASSIFICATION, cb.CLASSIFICATION_DEFAULT),
        decode(v, cb.CRITERION, cb.CRITERION_DEFAULT),
        decode(v, cb.LAB_RESULT, cb.LAB_RESULT_DEFAULT)).collect()
    hosp, cls, crit, lab = zip(*rows)
    assert hosp == ("Sim", "Não", "Não Informado", "Não Informado", "Não Informado", "Ignorado",
                    "Não Informado", "Não Informado", "Não Informado", "Não Informado", "Não Informado")
    assert cls == ("Outro/Em Investigação",) * 4 + ("Descartado",) + ("Outro/Em Investigação",) + (
        "Dengue", "Dengue com Sinais de Alarme", "Dengue Grave", "Chikungunya", "Outro/Em Investigação")
    assert crit == ("Laboratorial", "Clínico-epidemiológico", "Em investigação") + ("Ignorado",) * 8
    assert lab == ("Reagente", "Não Reagente", "Inconclusivo", "Não realizado") + ("Não Informado",) * 7


def test_nan_and_day(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "v double")
    assert [r[0] for r in df.select(nan_to_null("v")).collect()] == [None, 1.5, None]
    ts = spark.createDataFrame([(datetime.datetime(2024, 3, 1, 0, 0),)], "t timestamp_ntz")
    assert ts.select(calendar_day("t", T.TimestampNTZType())).first()[0] == datetime.date(2024, 3, 1)


def test_haversine_wraps_the_date_line(spark):
    df = spark.createDataFrame([(0.0, 179.9, 0.0, -179.9), (0.0, 179.9, 0.0, 178.0)], "a double, b double, c double, d double")
    near, far = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert near == pytest.approx(22.239, abs=0.01)
    assert far > near


def test_compact_dates_equal_the_pattern(spark):
    # Made up: text that is nearly a date.
    odd = ["20240229", "20230229", "00000101", "09991231", "2023011 ", " 2023011", "2023-1-1", "+2023011", "2023011T",
           "20230100", "20231301", "2023010.", "99991231", "", None]
    rows = spark.createDataFrame([(text,) for text in odd], "text string").select(
        columns.parse_compact_date("text").alias("found"),
        F.expr(r"CASE WHEN text RLIKE '^[0-9]{8}$' THEN try_to_date(text, 'yyyyMMdd') END").alias("wanted"))
    assert rows.where("NOT found <=> wanted").count() == 0 and rows.where("found IS NOT NULL").count() >= 3
