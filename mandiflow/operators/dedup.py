"""First-row-per-key selection and repeat reports.

"First" is taken with an aggregation, not a window: ``min`` of a struct whose
leading fields are the ordering keys.  The aggregation combines map-side, so a
key that holds a large share of the rows never lands whole in one task.
Remaining ties are broken by the other columns, which makes the choice
deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow.operators.joins import bounded_broadcast
from mandiflow.session import shared_dir

KEY3 = ["Date", "District", "Commodity"]
FIRST_LANDED = ["landed_at", "APMC_Name", "batch_id"]


def first_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per ``keys``: the smallest by ``order_by`` (nulls first), ties by the rest."""
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    best = F.min(F.struct(*[F.col(c) for c in order_by + rest])).alias("__r")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(c) if c in keys else F.col(f"__r.{c}").alias(c) for c in df.columns])


def dedup_first_per_key(df: DataFrame, keys: list[str] | None = None, order_by: list[str] | None = None) -> DataFrame:
    """Keep the first landed quote per (Date, District, Commodity)."""
    return first_per_key(df, keys or KEY3, order_by or FIRST_LANDED)


def exact_duplicate_rows(df: DataFrame) -> DataFrame:
    """Whole rows occurring two or more times (nulls equal), with ``n_copies``.

    Equal rows have equal hashes, so hashes are counted first and only rows whose hash
    occurs again are compared in full.  A task then holds one number per row, not the
    row.  ``df`` is read twice.
    """
    shared_dir(df.sparkSession)
    row_hash = F.xxhash64(*df.columns).alias("__hash")
    again = df.groupBy(row_hash).agg(F.count(F.lit(1)).alias("__n")).where("__n >= 2").select("__hash")
    again = bounded_broadcast(again.checkpoint(eager=True))
    return (
        df.withColumn("__hash", row_hash)
        .join(again, "__hash", "left_semi")
        .groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def repeated_key_report(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keys quoted more than once, with the number of markets, batches and modal prices."""
    keys = keys or KEY3
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("APMC_Name").alias("n_markets"),
            F.countDistinct("batch_id").alias("n_batches"),
            F.countDistinct("Modal_Price_Rs_Qtl").alias("n_modal"),
        )
        .where(F.col("n_rows") >= 2)
    )


# Reference SQL (DuckDB dialect), for the tests.  Ties beyond the ordering
# keys are broken by the remaining columns, nulls first, as above.
_REST_ORDER = (
    "Arrival_Quantity_Qtl NULLS FIRST, Min_Price_Rs_Qtl NULLS FIRST, Max_Price_Rs_Qtl NULLS FIRST, "
    "Modal_Price_Rs_Qtl NULLS FIRST, temperature NULLS FIRST, humidity NULLS FIRST, rainfall NULLS FIRST"
)

FIRST_QUOTE_PER_KEY_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Date, District, Commodity
                               ORDER BY landed_at, APMC_Name, batch_id, {_REST_ORDER}) AS rn
  FROM quotes_raw) t
WHERE rn = 1
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT *, count(*) AS n_copies FROM quotes_raw GROUP BY ALL HAVING count(*) >= 2
"""

REPEATED_KEY_REPORT_SQL = """
SELECT Date, District, Commodity, count(*) AS n_rows, count(DISTINCT APMC_Name) AS n_markets,
       count(DISTINCT batch_id) AS n_batches, count(DISTINCT Modal_Price_Rs_Qtl) AS n_modal
FROM quotes_raw GROUP BY Date, District, Commodity HAVING count(*) >= 2
"""
