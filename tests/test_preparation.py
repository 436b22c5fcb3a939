"""Stacking extracts, the geography dimension and prepared cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sentinela.operators.cases import PREPARED_COLUMNS, attach_geography, clean_cases
from sentinela.operators.geography import geography_dimension
from sentinela.sources.extracts import (
    FIELD_NAMES,
    MissingFieldError,
    extract_schema_check,
    typed_case_fields,
    union_extracts,
)

TEXT_DEFAULTS = {f: None for f in FIELD_NAMES}


def extract(spark, rows, codes_as="int", reverse=False, extra=False, drop=None):
    """A small made-up extract with every case field."""
    names = [f for f in FIELD_NAMES if f != drop]
    ddl = []
    for f in names:
        code = f in ("CS_GESTANT", "RES_CHIKS1", "RES_CHIKS2", "RESUL_SORO", "HOSPITALIZ", "COUFINF",
                     "CLASSI_FIN", "CRITERIO", "DOENCA_TRA", "CLINC_CHIK", "EVOLUCAO")
        ddl.append(f"{f} {codes_as if code else 'string'}")
    if extra:
        ddl.append("DS_OBS string")
    if reverse:
        ddl.reverse()
    cols = [d.split()[0] for d in ddl]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, ", ".join(ddl))


def test_union_by_name_keeps_repeats(spark):
    a = extract(spark, [{"DT_NOTIFIC": "20230101", "CLASSI_FIN": 13}] * 2)
    b = extract(spark, [{"DT_NOTIFIC": "20240101", "CLASSI_FIN": " 013"}, {"CLASSI_FIN": "13.0"}],
                codes_as="string", reverse=True, extra=True)
    c = extract(spark, [{"NU_ANO": "2025", "CLASSI_FIN": 5}], codes_as="bigint")
    out = union_extracts({2023: a, 2024: b, 2025: c})
    assert out.columns == [*FIELD_NAMES, "source_year"]
    rows = sorted(((r.source_year, r.DT_NOTIFIC or "", r.CLASSI_FIN) for r in out.collect()),
                  key=repr)
    assert rows == sorted([(2023, "20230101", 13), (2023, "20230101", 13), (2024, "", None),
                           (2024, "20240101", 13), (2025, "", 5)], key=repr)


def test_missing_field_fails(spark):
    bad = extract(spark, [{}], drop="EVOLUCAO")
    with pytest.raises(MissingFieldError, match="EVOLUCAO"):
        typed_case_fields(bad, 2022, "notif_2022")


def test_schema_check(spark):
    good = extract(spark, [{}], codes_as="string")
    bad = extract(spark, [{}], drop="NU_ANO")
    rows = {(r.table_name, r.field): r for r in extract_schema_check(spark, {2022: good, 2023: bad}).collect()}
    assert len(rows) == 40
    assert rows[("notif_2022", "CLASSI_FIN")].source_type == "string"
    assert rows[("notif_2022", "CLASSI_FIN")].usable
    assert not rows[("notif_2023", "NU_ANO")].present
    assert rows[("notif_2023", "NU_ANO")].source_type is None
    assert not rows[("notif_2023", "NU_ANO")].usable


def geo(spark):
    # Made-up registry rows: a repeated key with a second check digit and a
    # municipality whose state is missing.
    muni = spark.createDataFrame(
        [(3550309, "SAO PAULO", -23.6, -46.6, 35), (3550308, "São Paulo", -23.5, -46.6, 35),
         (3550308, "São Paulo", -23.5, -46.6, 35), (12345, "Curta", 1.0, 2.0, 99)],
        "codigo_ibge bigint, nome string, latitude double, longitude double, codigo_uf int")
    states = spark.createDataFrame([(35, "SP", "São Paulo", "Sudeste")],
                                   "codigo_uf int, uf string, nome string, regiao string")
    return geography_dimension(muni, states)


def test_geography_lowest_code_wins(spark):
    rows = {r.id_municipio_6_digitos: r for r in geo(spark).collect()}
    assert set(rows) == {"355030", "12345"}
    assert rows["355030"].codigo_ibge == 3550308
    assert rows["355030"].nome_municipio == "São Paulo"
    assert rows["355030"].regiao == "Sudeste"
    assert rows["12345"].uf is None


def test_prepared_rows_and_unknown_places(spark):
    cases = extract(spark, [
        {"ID_MUNICIP": "355030", "NU_ANO": "2024", "ANO_NASC": "1990", "CS_SEXO": "F", "CLASSI_FIN": 13},
        {"ID_MUNICIP": "999999", "CS_SEXO": "m"},
        {"ID_MUNICIP": "12345", "EVOLUCAO": 2},
        {"ID_MUNICIP": None},
    ])
    typed = typed_case_fields(cases, 2024)
    out = attach_geography(clean_cases(typed), geo(spark))
    assert tuple(out.columns) == PREPARED_COLUMNS
    rows = out.collect()
    assert len(rows) == 4
    by_name = sorted(((r.nome_municipio, r.uf, r.regiao, r.sexo, r.idade) for r in rows), key=repr)
    assert by_name == sorted([("Curta", "Desconhecido", None, "Ignorado", None),
                              ("Desconhecido", "Desconhecido", None, "Ignorado", None),
                              ("Desconhecido", "Desconhecido", None, "Ignorado", None),
                              ("São Paulo", "SP", "Sudeste", "Feminino", 34)], key=repr)
    assert out.where(F.col("classificacao_final").isNull()).count() == 0
