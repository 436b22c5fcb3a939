"""Stage 1 operators: clean and decode case fields, attach geography."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.functions import codebooks as cb
from sentinela.functions.columns import age_years, decode, parse_compact_date
from sentinela.operators.joins import bounded_broadcast

PREPARED_COLUMNS = (
    "data_notificacao", "ano_notificacao", "nome_municipio", "uf", "nome_estado", "regiao",
    "lat_municipio", "lon_municipio", "idade", "sexo", "gestante", "classificacao_final",
    "criterio_confirmacao", "foi_hospitalizado", "evolucao_caso", "e_doenca_trabalho",
    "suspeita_clinica_chik", "data_investigacao", "data_sorologia", "resultado_sorologia",
    "data_chik_s1", "resultado_chik_1", "data_chik_s2", "resultado_chik_2", "id_uf_infeccao",
)


def clean_cases(typed: DataFrame, keep=()) -> DataFrame:
    """Typed case fields -> cleaned and decoded case columns.

    Keeps the raw municipality code as ``id_municipio_6_digitos`` for the
    geography join, plus the typed columns named in ``keep``.  One ``select``,
    so Catalyst sees a single projection.
    """
    c = F.col
    return typed.select(
        parse_compact_date("DT_NOTIFIC").alias("data_notificacao"),
        c("NU_ANO").alias("ano_notificacao"),
        c("ID_MUNICIP").alias("id_municipio_6_digitos"),
        age_years("NU_ANO", "ANO_NASC").alias("idade"),
        F.when(c("CS_SEXO") == "M", cb.SEX["M"])
         .when(c("CS_SEXO") == "F", cb.SEX["F"])
         .otherwise(cb.SEX_DEFAULT).alias("sexo"),
        c("CS_GESTANT").alias("gestante"),
        decode(c("CLASSI_FIN"), cb.CLASSIFICATION, cb.CLASSIFICATION_DEFAULT).alias("classificacao_final"),
        decode(c("CRITERIO"), cb.CRITERION, cb.CRITERION_DEFAULT).alias("criterio_confirmacao"),
        decode(c("HOSPITALIZ"), cb.HOSPITALISED, cb.HOSPITALISED_DEFAULT).alias("foi_hospitalizado"),
        decode(c("EVOLUCAO"), cb.OUTCOME, cb.OUTCOME_DEFAULT).alias("evolucao_caso"),
        c("DOENCA_TRA").alias("e_doenca_trabalho"),
        c("CLINC_CHIK").alias("suspeita_clinica_chik"),
        parse_compact_date("DT_INVEST").alias("data_investigacao"),
        parse_compact_date("DT_SORO").alias("data_sorologia"),
        decode(c("RESUL_SORO"), cb.LAB_RESULT, cb.LAB_RESULT_DEFAULT).alias("resultado_sorologia"),
        parse_compact_date("DT_CHIK_S1").alias("data_chik_s1"),
        decode(c("RES_CHIKS1"), cb.LAB_RESULT, cb.LAB_RESULT_DEFAULT).alias("resultado_chik_1"),
        parse_compact_date("DT_CHIK_S2").alias("data_chik_s2"),
        decode(c("RES_CHIKS2"), cb.LAB_RESULT, cb.LAB_RESULT_DEFAULT).alias("resultado_chik_2"),
        c("COUFINF").alias("id_uf_infeccao"),
        *[c(k) for k in keep],
    )


def attach_geography(cleaned: DataFrame, geography: DataFrame, keep=()) -> DataFrame:
    """Left join on the exact municipality text, then the 25 prepared columns.

    The geography side is broadcast, so the hot
    municipality (a large share of all cases) never lands in one shuffle task.
    Unmatched rows get 'Desconhecido' name and ``uf``; a matched municipality
    without a state also gets ``uf`` 'Desconhecido'.  ``keep`` names further
    columns of either side to append after the prepared ones.
    """
    geo = geography.select(
        "id_municipio_6_digitos", "nome_municipio", "uf", "nome_estado", "regiao",
        "lat_municipio", "lon_municipio",
        *[k for k in keep if k in geography.columns and k != "id_municipio_6_digitos"])
    joined = cleaned.join(bounded_broadcast(geo), "id_municipio_6_digitos", "left")
    fill = {
        "nome_municipio": F.coalesce(F.col("nome_municipio"), F.lit(cb.UNKNOWN_PLACE)).alias("nome_municipio"),
        "uf": F.coalesce(F.col("uf"), F.lit(cb.UNKNOWN_PLACE)).alias("uf"),
    }
    return joined.select(*[fill.get(name, F.col(name)) for name in PREPARED_COLUMNS], *keep)


def cases_in_municipalities(cleaned: DataFrame, geography: DataFrame) -> DataFrame:
    """Cleaned cases whose raw code equals a geography key exactly (inner join).

    Adds ``id_municipio``, ``nome_municipio``, ``uf``, ``regiao`` and
    ``codigo_uf`` of the matched municipality; unmatched rows are left out."""
    geo = geography.select(
        F.col("id_municipio_6_digitos"), "nome_municipio", "uf", "regiao", "codigo_uf")
    return (cleaned.join(bounded_broadcast(geo), "id_municipio_6_digitos", "inner")
            .withColumnRenamed("id_municipio_6_digitos", "id_municipio"))


def is_confirmed(column: str = "classificacao_final") -> F.Column:
    """Final classification is a confirmed case."""
    return F.col(column) == F.lit(cb.CONFIRMED)
