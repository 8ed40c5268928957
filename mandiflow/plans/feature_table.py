"""Build the ML-ready feature table from raw quotes and the two lookups.

Plan: quotes are counted per district and commodity, which is all that the category
dictionary needs; codes are put on the rows of the two lookups; then quotes are joined
once with each (broadcast behind a size check), filled, and five formulas computed in
one projection.  The fact table is scanned twice, reading only the columns each pass
needs; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mandiflow import schemas
from mandiflow.functions import features as fx
from mandiflow.operators.contract import pad_missing_columns
from mandiflow.operators.encoding import code_lookup, fit_category_index, join_coded_lookup
from mandiflow.operators.enrich import impute_constants, join_crop, join_soil
from mandiflow.session import shared_dir


def add_agronomic_features(df: DataFrame) -> DataFrame:
    """NPK_Ratio, Temp_Humidity_Index and Rainfall_pH_Interaction."""
    return df.withColumns(
        {
            "NPK_Ratio": fx.npk_ratio(),
            "Temp_Humidity_Index": fx.temp_humidity_index(),
            "Rainfall_pH_Interaction": fx.rainfall_ph_interaction(),
        }
    )


def add_profitability_features(df: DataFrame) -> DataFrame:
    """Revenue_Per_Ha, then Price_to_Cost_Ratio from it."""
    df = df.withColumn("Revenue_Per_Ha", fx.revenue_per_ha())
    return df.withColumn("Price_to_Cost_Ratio", fx.price_to_cost_ratio())


def add_features(df: DataFrame) -> DataFrame:
    return add_profitability_features(add_agronomic_features(df))


def build_feature_table(
    raw: DataFrame,
    soil: DataFrame,
    crop: DataFrame,
    by: list[str] | None = None,
    schema: T.StructType = schemas.FEATURE_TABLE,
    keep: list[str] | None = None,
) -> DataFrame:
    """Quotes in, the fixed feature table out, with category codes ranked over this output.

    ``by``: rank the codes within each group (e.g. per ``batch_id``).  ``keep``: extra
    columns placed before the contract columns (e.g. ``batch_id``).
    """
    by = by or []
    shared_dir(raw.sparkSession)
    counts = raw.groupBy(*by, "District", "Commodity").agg(F.count("*").alias("n_quotes"))
    labels = join_crop(join_soil(counts, soil), crop)
    # Each of these small tables is used several times.
    index = fit_category_index(labels, by=by, weight=F.col("n_quotes")).checkpoint(eager=True)
    rows = raw
    for lookup, key, columns in [(soil, "District", schemas.SOIL_ATTRIBUTES), (crop, "Commodity", schemas.CROP_ATTRIBUTES)]:
        coded = code_lookup(lookup.select(key, *columns), key, index, by).checkpoint(eager=True)
        rows = join_coded_lookup(rows, coded, key, by)
    feats = add_features(impute_constants(rows))
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return pad_missing_columns(feats, schema).select(*(keep or []), *typed)


# Reference SQL (DuckDB dialect) for the feature table over quotes_raw,
# soil_lookup and crop_metadata: used by the tests as an independent check.
ENRICHED_QUOTES_SQL = """
SELECT q.batch_id, q.Date, q.District, q.APMC_Name, q.Commodity,
       q.Arrival_Quantity_Qtl, q.Min_Price_Rs_Qtl, q.Max_Price_Rs_Qtl, q.Modal_Price_Rs_Qtl,
       q.temperature, q.humidity,
       CASE WHEN q.rainfall IS NULL OR isnan(q.rainfall) THEN 0.0::DOUBLE ELSE q.rainfall END AS rainfall,
       q.landed_at,
       s.Soil_Type, s.N, s.P, s.K, s.ph, s.Nutrient_Balance,
       c.Season, c.Water_Requirement,
       coalesce(c.Typical_Costs_Rs_per_Ha, 0)::BIGINT AS Typical_Costs_Rs_per_Ha,
       CASE WHEN c.Average_Yield_Tons_per_Ha IS NULL OR isnan(c.Average_Yield_Tons_per_Ha)
            THEN 0.0::DOUBLE ELSE c.Average_Yield_Tons_per_Ha END AS Average_Yield_Tons_per_Ha,
       c.Export_Potential
FROM quotes_raw q
LEFT JOIN soil_lookup s ON q.District = s.District
LEFT JOIN crop_metadata c ON q.Commodity = c.Commodity
"""

FEATURES_SQL = f"""
SELECT *,
  N / (P + K + 0.01::DOUBLE) AS NPK_Ratio,
  (1.8::DOUBLE * temperature + 32::DOUBLE)
    - ((0.55::DOUBLE - 0.0055::DOUBLE * humidity) * (1.8::DOUBLE * temperature - 26::DOUBLE)) AS Temp_Humidity_Index,
  rainfall * ph AS Rainfall_pH_Interaction,
  Average_Yield_Tons_per_Ha * 10::DOUBLE * Modal_Price_Rs_Qtl AS Revenue_Per_Ha,
  CASE WHEN Typical_Costs_Rs_per_Ha > 0
       THEN (Average_Yield_Tons_per_Ha * 10::DOUBLE * Modal_Price_Rs_Qtl) / Typical_Costs_Rs_per_Ha
       ELSE 0.0::DOUBLE END AS Price_to_Cost_Ratio
FROM ({ENRICHED_QUOTES_SQL}) e
"""


def category_index_sql(rows_sql: str) -> str:
    """Reference SQL of the category dictionary over the rows of ``rows_sql``."""
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS col, {c} AS label FROM ({rows_sql}) r{i} WHERE {c} IS NOT NULL"
        for i, c in enumerate(schemas.CATEGORICAL_COLUMNS)
    )
    return f"""
SELECT col AS "column", label,
       (row_number() OVER (PARTITION BY col ORDER BY n DESC, label ASC) - 1)::DOUBLE AS code,
       n AS n_rows,
       count(*) OVER (PARTITION BY col)::BIGINT AS n_labels
FROM (SELECT col, label, count(*)::BIGINT AS n FROM ({parts}) u GROUP BY col, label) g
"""


def encoded_sql(rows_sql: str, index_sql: str, select: str) -> str:
    """Reference SQL that codes the rows of ``rows_sql`` with the dictionary ``index_sql``."""
    joins = []
    for i, c in enumerate(schemas.CATEGORICAL_COLUMNS):
        joins.append(
            f"LEFT JOIN (SELECT label, code FROM idx WHERE \"column\" = '{c}') d{i} ON f.{c} = d{i}.label"
        )
    codes = ",\n  ".join(
        f"coalesce(d{i}.code, (SELECT count(*) FROM idx WHERE \"column\" = '{c}')::DOUBLE) AS {c}_Encoded"
        for i, c in enumerate(schemas.CATEGORICAL_COLUMNS)
    )
    return f"""
WITH f AS ({rows_sql}), idx AS ({index_sql})
SELECT {select},
  {codes}
FROM f
{chr(10).join(joins)}
"""


CONTRACT_SELECT = ", ".join(
    f"f.{c}" for c in schemas.FEATURE_COLUMNS if not c.endswith("_Encoded")
)

FEATURE_TABLE_SQL = encoded_sql(
    FEATURES_SQL, category_index_sql(FEATURES_SQL), CONTRACT_SELECT
)

_ID_SELECT = "batch_id, Date, District, APMC_Name, Commodity"

AGRONOMIC_FEATURES_SQL = f"""
SELECT {_ID_SELECT}, NPK_Ratio, Temp_Humidity_Index, Rainfall_pH_Interaction FROM ({FEATURES_SQL}) f
"""

PROFITABILITY_FEATURES_SQL = f"""
SELECT {_ID_SELECT}, Revenue_Per_Ha, Price_to_Cost_Ratio FROM ({FEATURES_SQL}) f
"""

CATEGORY_INDEX_SQL = category_index_sql(ENRICHED_QUOTES_SQL)

SAVED_INDEX_CODES_SQL = encoded_sql(
    ENRICHED_QUOTES_SQL,
    category_index_sql(f"SELECT * FROM ({ENRICHED_QUOTES_SQL}) e WHERE Date <= '2023-12-31'"),
    "f.batch_id, f.Date, f.District, f.APMC_Name, f.Commodity",
)

# The feature table over the newest batch alone (codes ranked within it).
LATEST_BATCH_FEATURES_SQL = FEATURE_TABLE_SQL.replace(
    "FROM quotes_raw q", "FROM (SELECT * FROM quotes_raw WHERE batch_id = (SELECT max(batch_id) FROM quotes_raw)) q"
)

# Streamed feature rows: the full feature table, coded with the saved dictionary.
FEATURES_WITH_SAVED_INDEX_SQL = encoded_sql(
    FEATURES_SQL,
    category_index_sql(f"SELECT * FROM ({ENRICHED_QUOTES_SQL}) e WHERE Date <= '2023-12-31'"),
    CONTRACT_SELECT,
)

PROFITABILITY_SUMMARY_SQL = f"""
SELECT District, Commodity, count(*) AS n_rows, count(Price_to_Cost_Ratio) AS n_ratio,
       avg(Price_to_Cost_Ratio) AS mean_price_to_cost, max(Price_to_Cost_Ratio) AS max_price_to_cost
FROM ({FEATURES_SQL}) f GROUP BY District, Commodity
"""


def enriched_sql(source_sql: str, extra: list[str] | None = None) -> str:
    """Reference SQL of the enriched rows of any quote relation, passing ``extra`` columns through."""
    passthrough = "".join(f"q.{c}, " for c in (extra or []))
    return ENRICHED_QUOTES_SQL.replace("SELECT q.batch_id,", f"SELECT {passthrough}q.batch_id,").replace(
        "FROM quotes_raw q", f"FROM ({source_sql}) q"
    )


def features_sql(rows_sql: str) -> str:
    return FEATURES_SQL.replace(f"FROM ({ENRICHED_QUOTES_SQL}) e", f"FROM ({rows_sql}) e")


def grouped_index_sql(rows_sql: str, by: str) -> str:
    """Reference SQL of one category dictionary per value of column ``by``."""
    parts = " UNION ALL ".join(
        f"SELECT {by}, '{c}' AS col, {c} AS label FROM ({rows_sql}) r{i} WHERE {c} IS NOT NULL"
        for i, c in enumerate(schemas.CATEGORICAL_COLUMNS)
    )
    return f"""
SELECT {by}, col AS "column", label,
       (row_number() OVER (PARTITION BY {by}, col ORDER BY n DESC, label ASC) - 1)::DOUBLE AS code,
       count(*) OVER (PARTITION BY {by}, col)::BIGINT AS n_labels
FROM (SELECT {by}, col, label, count(*)::BIGINT AS n FROM ({parts}) u GROUP BY {by}, col, label) g
"""


def grouped_encoded_sql(rows_sql: str, index_sql: str, select: str, by: str) -> str:
    """Reference SQL coding each row with the dictionary of its ``by`` group."""
    joins = "\n".join(
        f"LEFT JOIN (SELECT {by}, label, code FROM idx WHERE \"column\" = '{c}') d{i} "
        f"ON f.{c} = d{i}.label AND f.{by} = d{i}.{by}"
        for i, c in enumerate(schemas.CATEGORICAL_COLUMNS)
    )
    codes = ",\n  ".join(
        f"coalesce(d{i}.code, (SELECT count(*) FROM idx x WHERE x.\"column\" = '{c}' AND x.{by} = f.{by})::DOUBLE)"
        f" AS {c}_Encoded"
        for i, c in enumerate(schemas.CATEGORICAL_COLUMNS)
    )
    return f"""
WITH f AS ({rows_sql}), idx AS ({index_sql})
SELECT {select},
  {codes}
FROM f
{joins}
"""


# Every batch transformed on its own: codes ranked within the batch.
PER_BATCH_FEATURES_SQL = grouped_encoded_sql(
    FEATURES_SQL, grouped_index_sql(FEATURES_SQL, "batch_id"), "f.batch_id, " + CONTRACT_SELECT, "batch_id"
)

# Labels whose code differs between a batch's own fit and its predecessor's.
CATEGORY_DRIFT_SQL = f"""
WITH idx AS ({grouped_index_sql(ENRICHED_QUOTES_SQL, "batch_id")}),
pairs AS (SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS prev_batch_id
          FROM (SELECT DISTINCT batch_id FROM quotes_raw) b),
cur AS (SELECT p.batch_id, p.prev_batch_id, i."column", i.label, i.code
        FROM pairs p JOIN idx i ON i.batch_id = p.batch_id WHERE p.prev_batch_id IS NOT NULL),
prv AS (SELECT p.batch_id, p.prev_batch_id, i."column", i.label, i.code AS prev_code
        FROM pairs p JOIN idx i ON i.batch_id = p.prev_batch_id WHERE p.prev_batch_id IS NOT NULL)
SELECT coalesce(cur.batch_id, prv.batch_id) AS batch_id,
       coalesce(cur.prev_batch_id, prv.prev_batch_id) AS prev_batch_id,
       coalesce(cur."column", prv."column") AS "column", coalesce(cur.label, prv.label) AS label,
       cur.code, prv.prev_code
FROM cur FULL OUTER JOIN prv
  ON cur.batch_id = prv.batch_id AND cur."column" = prv."column" AND cur.label = prv.label
WHERE cur.code IS DISTINCT FROM prv.prev_code
"""


def _all_layouts_source() -> str:
    from mandiflow.operators.legacy import HARMONIZED_LEGACY_SQL

    cols = "batch_id, Date, District, APMC_Name, Commodity, " + ", ".join(
        f"{c}::DOUBLE AS {c}" for c in schemas.QUANTITY_COLUMNS
    ) + ", temperature, humidity, rainfall"
    return (
        f"SELECT 'active' AS source, {cols}, NULL::TIMESTAMPTZ AS landed_at FROM quotes_raw "
        f"UNION ALL SELECT 'legacy' AS source, {cols}, NULL::TIMESTAMPTZ AS landed_at "
        f"FROM ({HARMONIZED_LEGACY_SQL}) h"
    )


_ALL_LAYOUT_FEATURES = features_sql(enriched_sql(_all_layouts_source(), ["source"]))

# Active and legacy quotes in one feature table, codes ranked over the union.
ALL_LAYOUTS_FEATURES_SQL = encoded_sql(
    _ALL_LAYOUT_FEATURES, category_index_sql(_ALL_LAYOUT_FEATURES), "f.source, " + CONTRACT_SELECT
)
