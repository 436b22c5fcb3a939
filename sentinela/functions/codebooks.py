"""Labels of the coded notification fields.

The labels are the published data contract of the prepared case table, so they
stay in Portuguese exactly as downstream users filter on them.  Note the two
spellings of the default: the outcome uses ``Não informado`` while the other
coded fields use ``Não Informado``.
"""

from __future__ import annotations

# Sex (CS_SEXO): exact text code -> label; anything else is "Ignorado".
SEX = {"M": "Masculino", "F": "Feminino"}
SEX_DEFAULT = "Ignorado"

# Case outcome (EVOLUCAO).
OUTCOME = {
    1: "Cura",
    2: "Óbito pela doença",
    3: "Óbito por outras causas",
    4: "Óbito em investigação",
    9: "Ignorado",
}
OUTCOME_DEFAULT = "Não informado"

# Hospitalisation (HOSPITALIZ).
HOSPITALISED = {1: "Sim", 2: "Não", 9: "Ignorado"}
HOSPITALISED_DEFAULT = "Não Informado"

# Final classification (CLASSI_FIN); 13 is a confirmed case.
CLASSIFICATION = {
    5: "Descartado",
    10: "Dengue",
    11: "Dengue com Sinais de Alarme",
    12: "Dengue Grave",
    13: "Chikungunya",
}
CLASSIFICATION_DEFAULT = "Outro/Em Investigação"

# Confirmation criterion (CRITERIO).
CRITERION = {1: "Laboratorial", 2: "Clínico-epidemiológico", 3: "Em investigação"}
CRITERION_DEFAULT = "Ignorado"

# Laboratory results (RESUL_SORO, RES_CHIKS1, RES_CHIKS2).
LAB_RESULT = {1: "Reagente", 2: "Não Reagente", 3: "Inconclusivo", 4: "Não realizado"}
LAB_RESULT_DEFAULT = "Não Informado"

CONFIRMED_CODE = 13
CONFIRMED = CLASSIFICATION[CONFIRMED_CODE]
UNKNOWN_PLACE = "Desconhecido"
HOSPITALISED_YES = HOSPITALISED[1]
HOSPITALISED_NO = HOSPITALISED[2]
DEATH_BY_DISEASE = OUTCOME[2]
