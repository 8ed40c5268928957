"""One store for raw batches of every layout, read back as one table.

Batches are landed as they are, below a folder per layout with its declared
schema, so a batch in one layout never breaks reads of another.  Conversion to
the active layout happens when the store is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow import schemas
from mandiflow.operators.legacy import HARMONIZED_LEGACY_SQL, harmonize_legacy_layout, union_batches
from mandiflow.sources.store import read_or_empty

LAYOUTS = {
    "active": schemas.QUOTES_RAW,
    "legacy": schemas.QUOTES_LEGACY,
    "scraped": schemas.QUOTES_SCRAPED,
    "harvested": schemas.QUOTES_HARVESTED,
}


def land_batches(df: DataFrame, store: str, layout: str) -> None:
    """Land the batches of ``df`` unconverted; a batch landed before in this layout is replaced."""
    (
        df.select(*LAYOUTS[layout].fieldNames())
        .hint("rebalance", "batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(f"{store}/{layout}")
    )


def read_layout(spark: SparkSession, store: str, layout: str) -> DataFrame:
    """The rows landed in one layout, as they were landed."""
    return read_or_empty(spark, f"{store}/{layout}", LAYOUTS[layout])


def read_batches(spark: SparkSession, store: str) -> DataFrame:
    """All landed rows in the active layout with their ``layout``; quantities are doubles."""
    rows = {layout: read_layout(spark, store, layout) for layout in LAYOUTS}
    rows["active"] = rows["active"].withColumns({c: F.col(c).cast("double") for c in schemas.QUANTITY_COLUMNS})
    rows["legacy"] = harmonize_legacy_layout(rows["legacy"])
    tagged = [df.withColumn("layout", F.lit(layout)) for layout, df in rows.items()]
    return union_batches(*tagged).select("layout", *schemas.RAW_COLUMNS)


# Reference SQL (DuckDB dialect) of a store that holds both quote tables, for the tests.
ALL_LAYOUTS_SQL = f"""
SELECT 'active' AS layout, * REPLACE (
    Arrival_Quantity_Qtl::DOUBLE AS Arrival_Quantity_Qtl, Min_Price_Rs_Qtl::DOUBLE AS Min_Price_Rs_Qtl,
    Max_Price_Rs_Qtl::DOUBLE AS Max_Price_Rs_Qtl, Modal_Price_Rs_Qtl::DOUBLE AS Modal_Price_Rs_Qtl)
FROM quotes_raw
UNION ALL BY NAME
SELECT 'legacy' AS layout, * FROM ({HARMONIZED_LEGACY_SQL}) l
"""
