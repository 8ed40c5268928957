"""The feature table built from cleansed quotes and settled lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow import schemas
from mandiflow.operators import cleansing, quality, weather
from mandiflow.operators.prices import PRICE_OUTLIERS_SQL
from mandiflow.plans.feature_table import CONTRACT_SELECT, build_feature_table, category_index_sql, encoded_sql, enriched_sql, features_sql
from mandiflow.session import shared_dir
from mandiflow.sources import store


def publish_cleansed_features(
    spark: SparkSession,
    raw: DataFrame,
    responses: DataFrame,
    soil: DataFrame,
    crop: DataFrame,
    out_root: str,
    run_ts: str,
) -> DataFrame:
    """Check the quotes, set bad ones apart, and publish features of the rest below ``out_root``.

    One write splits the checked quotes: ``checked/clean=false`` is the quarantine, with
    the rules a quote breaks and the median it is far from.  Clean quotes get the lookups'
    spelling of labels, then one of each market, day and commodity stays, and missing
    weather is filled from the stored responses.  Returns the published table read back.
    """
    shared_dir(spark)
    checked = cleansing.check_quotes(raw)
    checked.write.mode("overwrite").partitionBy("clean").parquet(f"{out_root}/checked")
    clean = spark.read.schema(checked.schema).parquet(f"{out_root}/checked").where("clean").select(*schemas.RAW_COLUMNS)
    # One row per wrong spelling: computed once, joined twice.
    variants = quality.label_variant_report(raw, soil, crop).checkpoint(eager=True)
    # The dictionary is fitted on the quotes before they are coded, so they and the readings are read twice.
    quotes = store.staged(cleansing.latest_quote(cleansing.repair_labels(clean, variants)), f"{out_root}/latest")
    readings = store.staged(weather.weather_reading_per_key(responses), f"{out_root}/readings")
    quotes = cleansing.fill_weather(quotes, readings)
    features = build_feature_table(quotes, cleansing.settle_lookup(soil, "District"), cleansing.settle_lookup(crop, "Commodity"))
    path = store.write_feature_parquet(features, out_root, run_ts)
    return spark.read.schema(schemas.FEATURE_TABLE).parquet(path)


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    """The quotes that were set apart, with the reasons."""
    return spark.read.parquet(f"{out_root}/checked").where(~F.col("clean")).drop("clean", "valid")


# Reference SQL (DuckDB dialect), for the tests.
_CHECKED = quality.VALIDATED_QUOTES_SQL.replace("FROM quotes_raw", f"FROM ({PRICE_OUTLIERS_SQL}) checked")


def canonical_sql(column: str, lookup: str) -> str:
    form = "lower(nfc_normalize(trim(regexp_replace({}, '\\s+', ' ', 'g'))))"
    return (
        f"CASE WHEN {column} IN (SELECT {column} FROM {lookup}) THEN {column} ELSE "
        f"coalesce((SELECT min(l.{column}) FROM {lookup} l WHERE {form.format(f'l.{column}')} = {form.format(f'q.{column}')}), {column}) END"
    )


def _settled(lookup: str, key: str, columns: list[str]) -> str:
    agreed = ", ".join(f"CASE WHEN count(DISTINCT {c}) = 1 THEN min({c}) END AS {c}" for c in columns)
    return f"(SELECT {key}, {agreed} FROM {lookup} GROUP BY {key})"


_LATEST = ", ".join(f"{c} DESC NULLS LAST" for c in cleansing.LATEST_FIRST)

CLEANSED_QUOTES_SQL = f"""
SELECT r.* REPLACE (coalesce(r.temperature, w.temperature) AS temperature, coalesce(r.humidity, w.humidity) AS humidity,
                    coalesce(r.rainfall, w.rainfall) AS rainfall)
FROM (SELECT * EXCLUDE (valid, reasons, n_recent, recent_median, outlier)
      FROM (SELECT q.* REPLACE ({canonical_sql('District', 'soil_lookup')} AS District,
                                {canonical_sql('Commodity', 'crop_metadata')} AS Commodity)
            FROM ({_CHECKED}) q WHERE valid AND NOT outlier) c
      QUALIFY row_number() OVER (PARTITION BY Date, District, APMC_Name, Commodity ORDER BY {_LATEST}) = 1) r
LEFT JOIN ({weather.WEATHER_READING_PER_KEY_SQL}) w ON w.Date = r.Date AND w.District = r.District
"""

_FEATURES = (
    features_sql(enriched_sql(CLEANSED_QUOTES_SQL))
    .replace("LEFT JOIN soil_lookup s", f"LEFT JOIN {_settled('soil_lookup', 'District', schemas.SOIL_ATTRIBUTES)} s")
    .replace("LEFT JOIN crop_metadata c", f"LEFT JOIN {_settled('crop_metadata', 'Commodity', schemas.CROP_ATTRIBUTES)} c")
)

CLEANSED_FEATURES_SQL = encoded_sql("SELECT * FROM rows", category_index_sql("SELECT * FROM rows"), CONTRACT_SELECT).replace(
    "WITH f AS", f"WITH rows AS MATERIALIZED ({_FEATURES}), f AS", 1
)
