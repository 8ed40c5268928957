"""Declared schemas and column contracts.

Every table is read with an explicit schema so a drifted file fails loudly
instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_I = T.IntegerType()
_B = T.BooleanType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw quotes in the active 11-column layout, plus the run stamp and landing time.
QUOTES_RAW = _struct(
    ("batch_id", _S),
    ("Date", _S),
    ("District", _S),
    ("APMC_Name", _S),
    ("Commodity", _S),
    ("Arrival_Quantity_Qtl", _L),
    ("Min_Price_Rs_Qtl", _L),
    ("Max_Price_Rs_Qtl", _L),
    ("Modal_Price_Rs_Qtl", _L),
    ("temperature", _D),
    ("humidity", _D),
    ("rainfall", _D),
    ("landed_at", _TS),
)
RAW_COLUMNS = QUOTES_RAW.fieldNames()
# The 11 columns of an active-layout record (no run stamp, no landing time).
ACTIVE_LAYOUT = RAW_COLUMNS[1:12]
QUANTITY_COLUMNS = [
    "Arrival_Quantity_Qtl",
    "Min_Price_Rs_Qtl",
    "Max_Price_Rs_Qtl",
    "Modal_Price_Rs_Qtl",
]

# Older 9-column layout: numbers as text and differently named weather columns.
QUOTES_LEGACY = _struct(
    ("batch_id", _S),
    ("Date", _S),
    ("District", _S),
    ("APMC_Name", _S),
    ("Commodity", _S),
    ("Modal_Price_Rs_Qtl", _S),
    ("Arrival_Quantity_Qtl", _S),
    ("Temperature_C", _D),
    ("Humidity_Pct", _D),
    ("Rainfall_Mm", _D),
)

# Quotes read from stored pages and weather responses: quantities may carry
# fractions, and both outcomes are kept.
QUOTES_SCRAPED = _struct(
    ("batch_id", _S),
    ("Date", _S),
    ("District", _S),
    ("APMC_Name", _S),
    ("Commodity", _S),
    ("Arrival_Quantity_Qtl", _D),
    ("Min_Price_Rs_Qtl", _D),
    ("Max_Price_Rs_Qtl", _D),
    ("Modal_Price_Rs_Qtl", _D),
    ("temperature", _D),
    ("humidity", _D),
    ("rainfall", _D),
    ("page_status", _S),
    ("weather_status", _S),
)

# Quotes read from every row of the stored pages.
QUOTES_HARVESTED = _struct(
    ("page_id", _L),
    ("row_pos", _I),
    ("batch_id", _S),
    ("Date", _S),
    ("District", _S),
    ("APMC_Name", _S),
    ("Commodity", _S),
    ("Arrival_Quantity_Qtl", _D),
    ("Min_Price_Rs_Qtl", _D),
    ("Max_Price_Rs_Qtl", _D),
    ("Modal_Price_Rs_Qtl", _D),
    ("temperature", _D),
    ("humidity", _D),
    ("rainfall", _D),
)

LEDGER = _struct(("date_scraped", _S), ("district", _S), ("apmc", _S), ("commodity", _S))
LEDGER_COLUMNS = LEDGER.fieldNames()

WEATHER_RESPONSES = _struct(
    ("response_id", _L),
    ("Date", _S),
    ("District", _S),
    ("provider", _S),
    ("status", _I),
    ("fetched_at", _TS),
    ("body", _S),
)

PRICE_PAGES = _struct(
    ("page_id", _L),
    ("Date", _S),
    ("District", _S),
    ("Commodity", _S),
    ("fetched_at", _TS),
    ("html", _S),
)

SHARED_PAGES = _struct(("page_id", _L), ("url", _S), ("html", _S))

SOIL = _struct(
    ("District", _S),
    ("Soil_Type", _S),
    ("N", _L),
    ("P", _L),
    ("K", _L),
    ("ph", _D),
    ("Nutrient_Balance", _S),
)
SOIL_ATTRIBUTES = SOIL.fieldNames()[1:]

CROP = _struct(
    ("Commodity", _S),
    ("Season", _S),
    ("Water_Requirement", _S),
    ("Typical_Costs_Rs_per_Ha", _L),
    ("Average_Yield_Tons_per_Ha", _D),
    ("Export_Potential", _S),
)
CROP_ATTRIBUTES = CROP.fieldNames()[1:]

SCOPE_TARGETS = _struct(
    ("State", _S), ("District", _S), ("Commodity", _S), ("active", _B), ("priority", _I)
)

TABLES: dict[str, T.StructType] = {
    "quotes_raw": QUOTES_RAW,
    "quotes_legacy": QUOTES_LEGACY,
    "ingest_log": LEDGER,
    "weather_responses": WEATHER_RESPONSES,
    "price_pages": PRICE_PAGES,
    "soil_lookup": SOIL,
    "crop_metadata": CROP,
    "scope_targets": SCOPE_TARGETS,
    "pages": SHARED_PAGES,
}

# Columns the categorical encoder codes, in the order their codes are published.
CATEGORICAL_COLUMNS = [
    "Soil_Type",
    "Water_Requirement",
    "Season",
    "Export_Potential",
    "District",
    "Commodity",
]

# The published feature table: names and order are fixed.
FEATURE_TABLE = _struct(
    ("N", _L),
    ("P", _L),
    ("K", _L),
    ("temperature", _D),
    ("humidity", _D),
    ("ph", _D),
    ("rainfall", _D),
    ("Commodity", _S),
    ("Season", _S),
    ("District", _S),
    ("APMC_Name", _S),
    ("Date", _S),
    ("Soil_Type", _S),
    ("Water_Requirement", _S),
    ("Modal_Price_Rs_Qtl", _L),
    ("Min_Price_Rs_Qtl", _L),
    ("Max_Price_Rs_Qtl", _L),
    ("Arrival_Quantity_Qtl", _L),
    ("Typical_Costs_Rs_per_Ha", _L),
    ("Export_Potential", _S),
    ("Average_Yield_Tons_per_Ha", _D),
    ("NPK_Ratio", _D),
    ("Temp_Humidity_Index", _D),
    ("Rainfall_pH_Interaction", _D),
    ("Price_to_Cost_Ratio", _D),
    ("Nutrient_Balance", _S),
    ("Soil_Type_Encoded", _D),
    ("Water_Requirement_Encoded", _D),
    ("Season_Encoded", _D),
    ("Export_Potential_Encoded", _D),
    ("District_Encoded", _D),
    ("Commodity_Encoded", _D),
)
FEATURE_COLUMNS = FEATURE_TABLE.fieldNames()

# The same table with the four quantity columns widened to double, for
# inputs whose prices may carry fractions (harmonized legacy rows).
FEATURE_TABLE_WIDE = T.StructType(
    [
        T.StructField(f.name, _D if f.name in QUANTITY_COLUMNS else f.dataType, True)
        for f in FEATURE_TABLE.fields
    ]
)

CATEGORY_INDEX = _struct(
    ("column", _S), ("label", _S), ("code", _D), ("n_rows", _L), ("n_labels", _L)
)

WEEKLY_REVISIONS = _struct(
    ("week_start", T.DateType()),
    ("District", _S),
    ("Commodity", _S),
    ("revision", T.IntegerType()),
    ("published_on", T.DateType()),
    ("n_quotes", _L),
    ("total_arrival_qtl", _L),
    ("turnover_rs", _L),
    ("mean_price", _D),
    ("change_ratio", _D),
)

# Largest number of data rows one spreadsheet worksheet holds under its header.
WORKSHEET_MAX_DATA_ROWS = 1_048_575
