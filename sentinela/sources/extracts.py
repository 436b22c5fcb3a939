"""Yearly notification extracts: field list, schema check and stacking.

The yearly exports share field names but drift in column order and in the
type of coded fields (int, text, bigint).  Each extract is projected and typed
*before* the union, so a drifting or unused column can never break it, and the
union is by name.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.functions.columns import parse_code
from sentinela.sources.tables import extract_name

# The 20 case fields read from every extract, in the order of the typed union,
# with their kind: "date" text (yyyyMMdd), plain "text", or integer "code".
CASE_FIELDS = (
    ("DT_NOTIFIC", "date"),
    ("NU_ANO", "text"),
    ("ID_MUNICIP", "text"),
    ("ANO_NASC", "text"),
    ("CS_SEXO", "text"),
    ("CS_GESTANT", "code"),
    ("DT_INVEST", "date"),
    ("DT_CHIK_S1", "date"),
    ("DT_CHIK_S2", "date"),
    ("RES_CHIKS1", "code"),
    ("RES_CHIKS2", "code"),
    ("DT_SORO", "date"),
    ("RESUL_SORO", "code"),
    ("HOSPITALIZ", "code"),
    ("COUFINF", "code"),
    ("CLASSI_FIN", "code"),
    ("CRITERIO", "code"),
    ("DOENCA_TRA", "code"),
    ("CLINC_CHIK", "code"),
    ("EVOLUCAO", "code"),
)
FIELD_NAMES = tuple(name for name, _ in CASE_FIELDS)
CODE_FIELDS = tuple(name for name, kind in CASE_FIELDS if kind == "code")

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class MissingFieldError(ValueError):
    """An extract lacks one of the required case fields."""


def _usable(kind: str, dtype: T.DataType | None) -> bool:
    if dtype is None:
        return False
    if kind == "code":
        return isinstance(dtype, (T.StringType, *_INTEGRAL))
    return isinstance(dtype, T.StringType)


def schema_check_rows(table_name: str, schema: T.StructType) -> list[tuple]:
    """(table_name, field, present, source_type, usable) for each case field."""
    types = {f.name: f.dataType for f in schema.fields}
    rows = []
    for name, kind in CASE_FIELDS:
        dtype = types.get(name)
        rows.append((table_name, name, dtype is not None,
                     None if dtype is None else dtype.simpleString(), _usable(kind, dtype)))
    return rows


SCHEMA_CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("present", T.BooleanType()),
    T.StructField("source_type", T.StringType()),
    T.StructField("usable", T.BooleanType()),
])


def extract_schema_check(spark: SparkSession, extracts: Mapping[int, DataFrame]) -> DataFrame:
    """One row per (extract, required field) describing presence and type.

    Only the extracts' schemas are read (file footers), never their rows."""
    rows = []
    for year, df in sorted(extracts.items()):
        rows.extend(schema_check_rows(extract_name(year), df.schema))
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


def require_fields(name: str, schema: T.StructType) -> None:
    """Raise ``MissingFieldError`` unless every case field is present."""
    present = set(schema.fieldNames())
    missing = [f for f in FIELD_NAMES if f not in present]
    if missing:
        raise MissingFieldError(f"{name} lacks required case field(s): {', '.join(missing)}")


def _text(df: DataFrame, name: str) -> F.Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return F.col(name)
    if isinstance(dtype, _INTEGRAL):
        return F.col(name).cast("string")
    if isinstance(dtype, T.DateType):
        return F.date_format(F.col(name), "yyyyMMdd")
    raise TypeError(f"field {name} must be text, not {dtype.simpleString()}")


def typed_case_fields(df: DataFrame, year: int | None = None, name: str = "extract",
                      extra_text=()) -> DataFrame:
    """Project one extract to the 20 case fields: text unchanged, codes as INT.

    Other columns are ignored unless named in ``extra_text`` (kept as text);
    a missing field raises ``MissingFieldError``.  ``source_year`` is added
    when ``year`` is given.
    """
    require_fields(name, df.schema)
    missing = [f for f in extra_text if f not in df.columns]
    if missing:
        raise MissingFieldError(f"{name} lacks field(s): {', '.join(missing)}")
    cols = []
    for field, kind in CASE_FIELDS:
        if kind == "code":
            cols.append(parse_code(field, df.schema[field].dataType).alias(field))
        else:
            cols.append(_text(df, field).alias(field))
    if year is not None:
        cols.append(F.lit(year).cast("int").alias("source_year"))
    cols.extend(_text(df, f).alias(f) for f in extra_text)
    return df.select(*cols)


def union_extracts(extracts: Mapping[int, DataFrame], extra_text=()) -> DataFrame:
    """UNION ALL of the typed extracts by column name; repeated rows are kept."""
    typed = [typed_case_fields(df, year, extract_name(year), extra_text)
             for year, df in sorted(extracts.items())]
    return functools.reduce(DataFrame.unionByName, typed)
