"""Municipal geography dimension and its join to cases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.operators.joins import bounded_broadcast

GEOGRAPHY_COLUMNS = (
    "id_municipio_6_digitos", "codigo_ibge", "nome_municipio", "lat_municipio",
    "lon_municipio", "uf", "nome_estado", "regiao",
)


def municipality_key(codigo_ibge) -> F.Column:
    """First six characters of the official code as decimal text (no padding)."""
    c = F.col(codigo_ibge) if isinstance(codigo_ibge, str) else codigo_ibge
    return F.substring(c.cast("string"), 1, 6)


def geography_dimension(municipalities: DataFrame, states: DataFrame) -> DataFrame:
    """One row per 6-digit municipality key with name, position, state and region.

    Within a key the record with the lowest ``codigo_ibge`` wins (exact repeats
    collapse).  Municipalities whose state is missing keep NULL state fields.
    Also carries ``codigo_uf`` for joins by state code.
    """
    best = (
        municipalities
        .select(municipality_key("codigo_ibge").alias("id_municipio_6_digitos"),
                F.struct("codigo_ibge", "nome", "latitude", "longitude", "codigo_uf").alias("m"),
                F.col("codigo_ibge").alias("_code"))
        .groupBy("id_municipio_6_digitos")
        .agg(F.min_by("m", "_code").alias("m"))
        .select("id_municipio_6_digitos", "m.*")
    )
    st = states.select("codigo_uf", "uf", F.col("nome").alias("nome_estado"), "regiao")
    return (
        best.join(bounded_broadcast(st), "codigo_uf", "left")
        .select(
            "id_municipio_6_digitos", "codigo_ibge",
            F.col("nome").alias("nome_municipio"),
            F.col("latitude").alias("lat_municipio"),
            F.col("longitude").alias("lon_municipio"),
            "uf", "nome_estado", "regiao", "codigo_uf",
        )
    )
