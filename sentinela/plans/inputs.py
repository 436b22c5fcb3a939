"""Shared building blocks of the jobs: each turns a ``TableSource`` into the
lazy DataFrame that several jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions import codebooks
from sentinela.operators.cases import attach_geography, cases_in_municipalities, clean_cases
from sentinela.operators.geography import geography_dimension
from sentinela.sources.extracts import union_extracts
from sentinela.sources.tables import TableSource, parquet_dir


def source(spark: SparkSession, data_dir: str) -> TableSource:
    """Raw tables stored as ``<data_dir>/<name>.parquet``."""
    return parquet_dir(spark, data_dir)


def typed_cases(src: TableSource, extra_text=()) -> DataFrame:
    """The four extracts stacked by name into the 20 typed fields (plus any
    ``extra_text`` fields, as text)."""
    return union_extracts(src.extracts(), extra_text)


def geography(src: TableSource) -> DataFrame:
    """The municipal geography dimension of a source."""
    return geography_dimension(src.municipalities(), src.states())


def prepared_cases(src: TableSource, keep=(), extra_text=()) -> DataFrame:
    """Stage 1 as a lazy plan: the 25 prepared columns, one row per extract row.

    ``extra_text`` names further raw text fields to read; ``keep`` names the
    typed or geography columns to carry after the prepared ones."""
    typed = typed_cases(src, extra_text)
    cleaned = clean_cases(typed, [k for k in keep if k in typed.columns])
    return attach_geography(cleaned, geography(src), keep)


def confirmed_cases(src: TableSource, keep=(), extra_text=()) -> DataFrame:
    """Prepared rows of confirmed cases (``keep`` and ``extra_text`` as in
    ``prepared_cases``).

    Filters on the typed code (13) before decoding, which is the same rows as
    its label: the code filter reaches the Parquet reader for
    integer-typed extracts and skips the decoding of every other row."""
    typed = typed_cases(src, extra_text).where(F.col("CLASSI_FIN") == F.lit(codebooks.CONFIRMED_CODE))
    cleaned = clean_cases(typed, [k for k in keep if k in typed.columns])
    return attach_geography(cleaned, geography(src), keep)


def municipal_cases(src: TableSource, confirmed_only: bool = False) -> DataFrame:
    """Cleaned cases matched exactly to a geography key (unmatched left out)."""
    typed = typed_cases(src)
    if confirmed_only:
        typed = typed.where(F.col("CLASSI_FIN") == F.lit(codebooks.CONFIRMED_CODE))
    return cases_in_municipalities(clean_cases(typed), geography(src))


# ---------------------------------------------------------------------------
# The prepared cases in DuckDB SQL, used by tests as an
# independent statement of the stage-1 rules.  Tables are views named as the
# raw tables.  Labels are written out by hand here on purpose.

CODE_FIELDS_SQL = ("CS_GESTANT", "RES_CHIKS1", "RES_CHIKS2", "RESUL_SORO", "HOSPITALIZ", "COUFINF",
                    "CLASSI_FIN", "CRITERIO", "DOENCA_TRA", "CLINC_CHIK", "EVOLUCAO")
_TEXT_FIELDS_SQL = ("DT_NOTIFIC", "NU_ANO", "ID_MUNICIP", "ANO_NASC", "CS_SEXO", "DT_INVEST",
                    "DT_CHIK_S1", "DT_CHIK_S2", "DT_SORO")


def _code_sql(col: str) -> str:
    text = f"CAST({col} AS VARCHAR)"
    return (f"CASE WHEN typeof({col}) = 'VARCHAR' THEN (CASE WHEN regexp_full_match({text}, ' *[0-9]+ *') "
            f"THEN TRY_CAST(trim({text}) AS INTEGER) END) ELSE TRY_CAST({col} AS INTEGER) END AS {col}")


def _typed_select_sql(year: int) -> str:
    cols = [*_TEXT_FIELDS_SQL, *[_code_sql(c) for c in CODE_FIELDS_SQL], f"{year} AS source_year"]
    return f"SELECT {', '.join(cols)} FROM notif_{year}"


def date_sql(col: str) -> str:
    """DuckDB expression: ``yyyyMMdd`` text to DATE by the stage-1 rule."""
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime({col}, '%Y%m%d') AS DATE) END")


def int_text_sql(col: str) -> str:
    """DuckDB expression: integer text (optional surrounding spaces) to INTEGER."""
    return f"CASE WHEN regexp_full_match({col}, ' *[0-9]+ *') THEN TRY_CAST(trim({col}) AS INTEGER) END"


def _lab_sql(col: str) -> str:
    return (f"CASE {col} WHEN 1 THEN 'Reagente' WHEN 2 THEN 'Não Reagente' WHEN 3 THEN 'Inconclusivo' "
            f"WHEN 4 THEN 'Não realizado' ELSE 'Não Informado' END")


TYPED_CASES_SQL = "typed AS (" + " UNION ALL ".join(_typed_select_sql(y) for y in (2022, 2023, 2024, 2025)) + ")"

GEOGRAPHY_SQL = """geo AS (
  SELECT g.k AS id_municipio_6_digitos, g.codigo_ibge, g.nome AS nome_municipio,
         g.latitude AS lat_municipio, g.longitude AS lon_municipio,
         s.uf, s.nome AS nome_estado, s.regiao, g.codigo_uf
  FROM (SELECT m.*, substr(CAST(m.codigo_ibge AS VARCHAR), 1, 6) AS k,
               row_number() OVER (PARTITION BY substr(CAST(m.codigo_ibge AS VARCHAR), 1, 6)
                                  ORDER BY m.codigo_ibge) AS rn
        FROM municipalities m) g
  LEFT JOIN states s ON g.codigo_uf = s.codigo_uf
  WHERE g.rn = 1)"""

PREPARED_CASES_SQL = f"""prepared AS (
  SELECT {date_sql('t.DT_NOTIFIC')} AS data_notificacao,
         t.NU_ANO AS ano_notificacao,
         coalesce(g.nome_municipio, 'Desconhecido') AS nome_municipio,
         coalesce(g.uf, 'Desconhecido') AS uf,
         g.nome_estado, g.regiao, g.lat_municipio, g.lon_municipio,
         {int_text_sql('t.NU_ANO')} - {int_text_sql('t.ANO_NASC')} AS idade,
         CASE WHEN t.CS_SEXO = 'M' THEN 'Masculino' WHEN t.CS_SEXO = 'F' THEN 'Feminino'
              ELSE 'Ignorado' END AS sexo,
         t.CS_GESTANT AS gestante,
         CASE t.CLASSI_FIN WHEN 5 THEN 'Descartado' WHEN 10 THEN 'Dengue'
              WHEN 11 THEN 'Dengue com Sinais de Alarme' WHEN 12 THEN 'Dengue Grave'
              WHEN 13 THEN '{codebooks.CONFIRMED}' ELSE 'Outro/Em Investigação' END AS classificacao_final,
         CASE t.CRITERIO WHEN 1 THEN 'Laboratorial' WHEN 2 THEN 'Clínico-epidemiológico'
              WHEN 3 THEN 'Em investigação' ELSE 'Ignorado' END AS criterio_confirmacao,
         CASE t.HOSPITALIZ WHEN 1 THEN 'Sim' WHEN 2 THEN 'Não' WHEN 9 THEN 'Ignorado'
              ELSE 'Não Informado' END AS foi_hospitalizado,
         CASE t.EVOLUCAO WHEN 1 THEN 'Cura' WHEN 2 THEN 'Óbito pela doença'
              WHEN 3 THEN 'Óbito por outras causas' WHEN 4 THEN 'Óbito em investigação'
              WHEN 9 THEN 'Ignorado' ELSE 'Não informado' END AS evolucao_caso,
         t.DOENCA_TRA AS e_doenca_trabalho,
         t.CLINC_CHIK AS suspeita_clinica_chik,
         {date_sql('t.DT_INVEST')} AS data_investigacao,
         {date_sql('t.DT_SORO')} AS data_sorologia,
         {_lab_sql('t.RESUL_SORO')} AS resultado_sorologia,
         {date_sql('t.DT_CHIK_S1')} AS data_chik_s1,
         {_lab_sql('t.RES_CHIKS1')} AS resultado_chik_1,
         {date_sql('t.DT_CHIK_S2')} AS data_chik_s2,
         {_lab_sql('t.RES_CHIKS2')} AS resultado_chik_2,
         t.COUFINF AS id_uf_infeccao,
         g.codigo_ibge, g.codigo_uf, g.id_municipio_6_digitos AS id_municipio, t.ID_MUNICIP,
         g.uf AS geo_uf,
         t.CLASSI_FIN
  FROM typed t LEFT JOIN geo g ON t.ID_MUNICIP = g.id_municipio_6_digitos)"""

CASES_CTES_SQL = f"WITH {TYPED_CASES_SQL},\n{GEOGRAPHY_SQL},\n{PREPARED_CASES_SQL}"

PREPARED_COLUMNS_SQL = (
    "data_notificacao, ano_notificacao, nome_municipio, uf, nome_estado, regiao, lat_municipio, "
    "lon_municipio, idade, sexo, gestante, classificacao_final, criterio_confirmacao, "
    "foi_hospitalizado, evolucao_caso, e_doenca_trabalho, suspeita_clinica_chik, data_investigacao, "
    "data_sorologia, resultado_sorologia, data_chik_s1, resultado_chik_1, data_chik_s2, "
    "resultado_chik_2, id_uf_infeccao")

PREPARE_CASES_SQL = f"{CASES_CTES_SQL}\nSELECT {PREPARED_COLUMNS_SQL} FROM prepared"
