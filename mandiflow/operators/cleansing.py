"""Repair quotes and lookups before features are built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow import schemas
from mandiflow.operators import prices, quality
from mandiflow.operators.joins import bounded_broadcast

QUOTE_KEY = ["Date", "District", "APMC_Name", "Commodity"]
READING = ["temperature", "humidity", "rainfall"]
# Of several quotes of one market, day and commodity, the greatest by these columns in turn stays.
LATEST_FIRST = ["batch_id", "landed_at", *schemas.QUANTITY_COLUMNS, *READING]


def check_quotes(raw: DataFrame) -> DataFrame:
    """Every quote with its broken rules, its market's recent median price, and whether it is ``clean``."""
    checked = quality.validate_raw_quotes(prices.price_outliers(raw))
    return checked.withColumn("clean", F.col("valid") & ~F.col("outlier"))


def repair_labels(df: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace the spellings of ``variants`` (``quality.label_variant_report``) by the lookup's label."""
    for column, kind in [("District", "district"), ("Commodity", "commodity")]:
        known = variants.where(F.col("kind") == kind).select(F.col("value").alias(column), "canonical")
        joined = df.join(bounded_broadcast(known), column, "left")
        df = joined.withColumn(column, F.coalesce("canonical", column)).select(*df.columns)
    return df


def latest_quote(df: DataFrame) -> DataFrame:
    """One row per market, day and commodity: the one landed last, ties by the greatest values.

    ``max`` of a struct combines in the map tasks, so a key with very many rows is no
    burden, and it prefers values to nulls.
    """
    best = df.groupBy(*QUOTE_KEY).agg(F.max(F.struct(*LATEST_FIRST)).alias("best"))
    return best.select(*QUOTE_KEY, "best.*").select(*schemas.RAW_COLUMNS)


def fill_weather(df: DataFrame, readings: DataFrame) -> DataFrame:
    """Fill each missing weather value from the reading of the row's day and district, if there is one.

    Only rows that lack a value are joined.  ``df`` and ``readings`` are read twice, so pass written tables.
    """
    lacking = F.lit(False)
    for c in READING:
        lacking = lacking | F.col(c).isNull()
    known = readings.select("Date", "District", *[F.col(c).alias(f"read_{c}") for c in READING])
    joined = df.where(lacking).join(known, ["Date", "District"], "left")
    filled = joined.withColumns({c: F.coalesce(c, f"read_{c}") for c in READING}).select(*df.columns)
    return df.where(~lacking).unionByName(filled)


def settle_lookup(lookup: DataFrame, key: str) -> DataFrame:
    """One row per label; a column keeps its value only if all rows that have one agree."""
    rest = [c for c in lookup.columns if c != key]
    agreed = [F.when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in rest]
    return lookup.groupBy(key).agg(*agreed).select(*lookup.columns)
