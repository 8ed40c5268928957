"""Bring legacy 9-column quote rows to the active 11-column layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow.functions.text import parse_number_text

# Legacy weather column -> active name.
WEATHER_RENAMES = {"Temperature_C": "temperature", "Humidity_Pct": "humidity", "Rainfall_Mm": "rainfall"}


def harmonize_legacy_layout(df: DataFrame) -> DataFrame:
    """Rename the weather columns, parse the text numbers, add null min and max prices.

    The four quantity columns come out as double: legacy prices may carry
    fractions, which a long would truncate.
    """
    return df.select(
        "batch_id",
        "Date",
        "District",
        "APMC_Name",
        "Commodity",
        parse_number_text("Arrival_Quantity_Qtl").alias("Arrival_Quantity_Qtl"),
        F.lit(None).cast("double").alias("Min_Price_Rs_Qtl"),
        F.lit(None).cast("double").alias("Max_Price_Rs_Qtl"),
        parse_number_text("Modal_Price_Rs_Qtl").alias("Modal_Price_Rs_Qtl"),
        *[F.col(old).alias(new) for old, new in WEATHER_RENAMES.items()],
    )


def parse_sql(col: str) -> str:
    """Reference SQL of ``parse_number_text``."""
    s = f"replace(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'), ',', '')"
    return f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({s} AS DOUBLE) END"


# Reference SQL (DuckDB dialect) of the harmonized legacy rows, for the tests.
HARMONIZED_LEGACY_SQL = f"""
SELECT batch_id, Date, District, APMC_Name, Commodity,
       {parse_sql('Arrival_Quantity_Qtl')} AS Arrival_Quantity_Qtl,
       NULL::DOUBLE AS Min_Price_Rs_Qtl, NULL::DOUBLE AS Max_Price_Rs_Qtl,
       {parse_sql('Modal_Price_Rs_Qtl')} AS Modal_Price_Rs_Qtl,
       Temperature_C AS temperature, Humidity_Pct AS humidity, Rainfall_Mm AS rainfall
FROM quotes_legacy
"""


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate per-district or per-run results by column name, keeping duplicates.

    Columns missing from some inputs come out null.
    """
    if not dfs:
        raise ValueError("union_batches needs at least one DataFrame")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
