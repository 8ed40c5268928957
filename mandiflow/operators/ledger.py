"""The ingestion ledger: which (day, district, market, commodity) keys are done.

The ledger is a key table; these operators compare it with landed quotes.
Joins with the ledger shuffle on the key (the ledger grows with the data, so
it is never broadcast); hot districts are spread across days and
commodities, and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow import schemas
from mandiflow.operators.dedup import first_per_key
from mandiflow.operators.scope import KEY3, ledger_keys3

LEDGER_FROM_QUOTES = {
    "date_scraped": "Date",
    "district": "District",
    "apmc": "APMC_Name",
    "commodity": "Commodity",
}


def landed_keys(df: DataFrame) -> DataFrame:
    """Distinct (Date, District, APMC_Name, Commodity) of quotes, as ledger rows."""
    return df.select(*[F.col(q).alias(k) for k, q in LEDGER_FROM_QUOTES.items()]).distinct()


def new_ledger_rows(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed keys not yet in the ledger with all four columns equal."""
    return landed_keys(df).join(ledger.select(*schemas.LEDGER_COLUMNS), schemas.LEDGER_COLUMNS, "left_anti")


def ledger_reconciliation(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keys logged but never landed ('logged_only') and landed but never logged ('landed_only')."""
    landed = landed_keys(df)
    logged = ledger.select(*schemas.LEDGER_COLUMNS).distinct()
    cols = schemas.LEDGER_COLUMNS
    return (
        logged.join(landed, cols, "left_anti")
        .withColumn("side", F.lit("logged_only"))
        .unionByName(landed.join(logged, cols, "left_anti").withColumn("side", F.lit("landed_only")))
    )


def unlogged_landings(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed keys that the ledger lacks, logged by the first batch that landed them."""
    keys = [F.col(q).alias(k) for k, q in LEDGER_FROM_QUOTES.items()]
    landed = df.groupBy(*keys).agg(F.min("batch_id").alias("logged_by"))
    return landed.join(ledger.select(*schemas.LEDGER_COLUMNS), schemas.LEDGER_COLUMNS, "left_anti")


def rebuild_ledger(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger and the landed keys it lacks, without repeats; idempotent.

    A ledger store keeps its run column: a run that is restarted after the repair
    still recognizes the keys it landed itself.
    """
    missing = unlogged_landings(df, ledger).select(ledger.columns)
    return ledger.unionByName(missing).dropDuplicates(schemas.LEDGER_COLUMNS)


def batch_summary(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per batch: rows, rows new against the ledger, rows skipped, distinct keys.

    Rows are first counted per (batch, key), so the ledger probe and the
    per-batch totals work on keys, not on every row.
    """
    per_key = df.groupBy("batch_id", *KEY3).agg(F.count(F.lit(1)).alias("__n"))
    logged = ledger_keys3(ledger).distinct().withColumn("__logged", F.lit(True))
    marked = per_key.join(logged, KEY3, "left")
    return (
        marked.groupBy("batch_id")
        .agg(
            F.sum("__n").cast("long").alias("rows"),
            F.sum(F.when(F.col("__logged"), F.col("__n")).otherwise(0)).cast("long").alias("skipped"),
            F.count(F.lit(1)).cast("long").alias("distinct_keys"),
        )
        .select("batch_id", "rows", (F.col("rows") - F.col("skipped")).alias("new_rows"), "skipped", "distinct_keys")
    )


def replay_runs_in_order(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """All landed batches replayed as successive extractor runs.

    Each run emits a row when its key is neither in the ledger nor emitted by
    an earlier run, and its emitted keys then join the ledger.  That sequence
    has a closed form: per key not in the starting ledger, the first row by
    (batch_id, landed_at, APMC_Name).  So no run-by-run loop is needed.
    """
    pending = df.join(ledger_keys3(ledger), KEY3, "left_anti")
    return first_per_key(pending, KEY3, ["batch_id", "landed_at", "APMC_Name"])


# Reference SQL (DuckDB dialect), for the tests.
_LANDED_KEYS = "SELECT DISTINCT Date AS date_scraped, District AS district, APMC_Name AS apmc, Commodity AS commodity FROM quotes_raw"

NEW_LEDGER_ROWS_SQL = f"""
SELECT * FROM ({_LANDED_KEYS}) k
WHERE NOT EXISTS (SELECT 1 FROM ingest_log l WHERE l.date_scraped = k.date_scraped AND l.district = k.district
                  AND l.apmc = k.apmc AND l.commodity = k.commodity)
"""

LEDGER_RECONCILIATION_SQL = f"""
SELECT *, 'logged_only' AS side FROM (SELECT * FROM ingest_log EXCEPT SELECT * FROM ({_LANDED_KEYS}) k) a
UNION ALL
SELECT *, 'landed_only' AS side FROM (SELECT * FROM ({_LANDED_KEYS}) k EXCEPT SELECT * FROM ingest_log) b
"""

REBUILT_LEDGER_SQL = f"""
SELECT date_scraped, district, apmc, commodity FROM ingest_log UNION SELECT * FROM ({_LANDED_KEYS}) k
"""

BATCH_SUMMARY_SQL = """
SELECT q.batch_id, count(*) AS rows,
       count(*) - count(l.date_scraped) AS new_rows, count(l.date_scraped) AS skipped,
       count(DISTINCT (q.Date, q.District, q.Commodity)) AS distinct_keys
FROM quotes_raw q
LEFT JOIN (SELECT DISTINCT date_scraped, district, commodity FROM ingest_log) l
  ON l.date_scraped = q.Date AND l.district = q.District AND l.commodity = q.Commodity
GROUP BY q.batch_id
"""

REPLAYED_RUNS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT q.*, row_number() OVER (PARTITION BY Date, District, Commodity
     ORDER BY batch_id, landed_at, APMC_Name, Arrival_Quantity_Qtl NULLS FIRST, Min_Price_Rs_Qtl NULLS FIRST,
              Max_Price_Rs_Qtl NULLS FIRST, Modal_Price_Rs_Qtl NULLS FIRST, temperature NULLS FIRST,
              humidity NULLS FIRST, rainfall NULLS FIRST) AS rn
  FROM quotes_raw q
  WHERE NOT EXISTS (SELECT 1 FROM ingest_log l
                    WHERE l.date_scraped = q.Date AND l.district = q.District AND l.commodity = q.Commodity)) t
WHERE rn = 1
"""
