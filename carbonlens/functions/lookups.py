"""Fixed lookups: country spellings, type labels, model constants.

Every operator takes these as overridable arguments; the values here are
only defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Registry country spellings recoded to the spelling that world maps use
# (exact whole-value match).
COUNTRY_ALIASES = {
    "United States": "United States of America",
    "Congo, The Democratic Republic of the": "Democratic Republic of the Congo",
    "Tanzania, United Republic of": "United Republic of Tanzania",
    "Lao People's Democratic Republic": "Laos",
    "Viet Nam": "Vietnam",
    "Korea, Republic of": "South Korea",
}

# Built-in Portuguese display labels for project types, used when no
# labels table is supplied.  "Bodigester" is the registry's own spelling.
PROJECT_TYPE_PT = {
    "Afforestation + Reforestation": "Florestamento e Reflorestamento",
    "Avoided Grassland Conversion": "Conversão de Pastagem Evitada",
    "Biomass": "Biomassa",
    "Centralized Solar": "Energia Solar Centralizada",
    "Clean Water": "Água Limpa",
    "Compost": "Compostagem",
    "Cookstove": "Fogões Eficientes",
    "Distributed Solar": "Energia Solar Distribuída",
    "Energy Efficiency": "Eficiência Energética",
    "Landfill": "Aterro Sanitário",
    "Waste Diversion": "Desvio de Resíduos",
    "Renewable Energy": "Energia Renovável",
    "Advanced Refrigerant": "Refrigerante Avançado",
    "Manure Bodigester": "Biodigestor de Esterco",
    "Road Construction": "Construção de Estradas",
    "Gas Leak Repair": "Reparo de Vazamento de Gás",
    "Wind": "Energia Eólica",
}

# Published linear price model: intercept, per tonne of CO2 reduced, per
# year of duration, and the premiums of the two indicator types.
PRICE_MODEL = {
    "intercept": -1.2345,
    "co2_reduced": 0.0005,
    "project_duration": 0.1234,
    "type_effects": {"Forestry": 0.5678, "Renewable Energy": 0.3456},
}

# Project types that get their own indicator column in the price regression.
PRICE_MODEL_TYPES = {"type_forestry": "Forestry", "type_renewable_energy": "Renewable Energy"}

# Accepted ranges of the pricing inputs.
MIN_DURATION_YEARS = 1
MAX_DURATION_YEARS = 30

# Kilograms of CO2 one tree absorbs in a year.
KG_CO2_PER_TREE = 22.0

# Display names of the two project segments, by ascending centroid CO2.
SEGMENT_LABELS = ("Cluster 0 (Pequeno Volume)", "Cluster 1 (Grande Volume)")

# Volume used when a credit source carries no quantity column at all.
DEFAULT_VOLUME = 100.0


def map_literal(mapping: dict) -> Column:
    """A MapType literal from a small Python dict."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def recode(c: Column, mapping: dict) -> Column:
    """Exact whole-value recode; values not in the mapping (and NULL) pass through."""
    if not mapping:
        return c
    return F.coalesce(F.try_element_at(map_literal(mapping), c), c)
