"""The country to continent lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Continent names that have their own code; any other value is coded as
# ANTARCTICA.  Matching is exact (case and spaces matter).
CONTINENT_CODES = {
    "Europe": "EUROPE",
    "Americas": "AMERICAS",
    "Africa": "AFRICA",
    "Asia": "ASIA",
    "Oceania": "OCEANIA",
}
FALLBACK_CODE = "ANTARCTICA"


def load_continent_lookup(lookup: DataFrame) -> DataFrame:
    """The lookup as it stands: repeats and padded keys kept."""
    return lookup.select(F.col("country").cast("string"), F.col("continent").cast("string"))


def clean_continent_lookup(lookup: DataFrame) -> DataFrame:
    """Country names trimmed of surrounding white space; repeated rows removed.

    A country that still maps to two continents keeps both rows.
    """
    return (load_continent_lookup(lookup)
            .select(F.regexp_replace("country", r"^\s+|\s+$", "").alias("country"), "continent")
            .distinct())


def continent_codes(lookup: DataFrame) -> DataFrame:
    """Each lookup row with its upper-case continent code."""
    code = F.lit(FALLBACK_CODE)
    for name, value in CONTINENT_CODES.items():
        code = F.when(F.col("continent") == F.lit(name), F.lit(value)).otherwise(code)
    return load_continent_lookup(lookup).withColumn("continent_code", code)
