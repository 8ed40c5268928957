"""Extractor runs: new quotes against the ledger, landed as a batch and logged.

Order of writes: the batch is landed first, then its keys are logged.  A
stop between the two leaves landed but unlogged keys, which a retry (or
``rebuild_ledger``) repairs; the reverse order could lose a day's rows.
Keys a run logged itself are ignored when that run is retried, so a retry
returns the same rows and rewrites the same batch partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow import schemas
from mandiflow.functions.text import market_name, parse_number_text, row_date
from mandiflow.operators import ledger as ledger_ops
from mandiflow.operators import pages as page_ops
from mandiflow.operators import scope as scope_ops
from mandiflow.operators import weather as weather_ops
from mandiflow.operators.dedup import dedup_first_per_key
from mandiflow.session import shared_dir
from mandiflow.sources import layouts, store


def _ledger_for_run(spark: SparkSession, ledger_path: str, run_batch: str) -> DataFrame:
    """The ledger as a run sees it: without the keys that run logged itself."""
    led = store.read_ledger(spark, ledger_path)
    return led.where(F.col("logged_by").isNull() | (F.col("logged_by") != F.lit(run_batch)))


def select_new_quotes(raw: DataFrame, scope: DataFrame, ledger: DataFrame) -> DataFrame:
    """In-scope quotes whose (Date, District, Commodity) is not logged, first landed per key."""
    candidates = scope_ops.anti_join_ledger(scope_ops.filter_scope(raw, scope), ledger)
    return dedup_first_per_key(candidates)


def ingest_new_quotes(
    spark: SparkSession,
    raw: DataFrame,
    scope: DataFrame,
    ledger_path: str,
    batch_store: str,
    new_batch_id: str,
    require_rows: bool = False,
) -> DataFrame:
    """Select the new quotes, land them as batch ``new_batch_id``, then log their keys.

    The selection is checkpointed to the shared folder once, so landing,
    logging and the returned rows all see the same rows even though the
    ledger changes in between.  No new rows: nothing is landed or logged,
    and with ``require_rows`` the run fails with ``EmptyRunError``.
    """
    shared_dir(spark)
    logged = store.in_range_of(_ledger_for_run(spark, ledger_path, new_batch_id), "date_scraped", raw.select("Date"))
    rows = select_new_quotes(raw, scope, logged)
    rows = rows.checkpoint(eager=True)
    if rows.isEmpty():
        if require_rows:
            raise EmptyRunError(f"run {new_batch_id} found no new quotes")
        return rows.select(*schemas.RAW_COLUMNS[:12])
    store.land_raw_batch(rows, batch_store, new_batch_id)
    landed = store.read_batch_store(spark, batch_store).where(F.col("batch_id") == F.lit(new_batch_id))
    store.append_ledger(spark, ledger_path, ledger_ops.landed_keys(landed), logged_by=new_batch_id)
    return rows.select(*schemas.RAW_COLUMNS[:12])


# Output of the legacy extractor: the active layout with double quantities
# and the two outcome labels.
PAYLOAD_COLUMNS = [
    "Date",
    "District",
    "APMC_Name",
    "Commodity",
    "Arrival_Quantity_Qtl",
    "Min_Price_Rs_Qtl",
    "Max_Price_Rs_Qtl",
    "Modal_Price_Rs_Qtl",
    "temperature",
    "humidity",
    "rainfall",
    "page_status",
    "weather_status",
]


RECORD_COLUMNS = PAYLOAD_COLUMNS[:8]


class EmptyRunError(RuntimeError):
    """Raised when a run that must land rows finds none."""


def assemble_market_records(quotes: DataFrame, run_ts=None, keep: list[str] | None = None) -> DataFrame:
    """Shape scraped quotes into raw records: day, district, market, commodity, quantities.

    ``quotes`` carries District, Commodity and what else was read: without a Date the
    record is of the run day, without an APMC_Name it is of the district's main yard, and
    missing quantities are null.  ``keep``: columns placed before the record.
    """
    found = {
        "Date": F.col("Date") if "Date" in quotes.columns else row_date(F.lit(run_ts).cast("timestamp")),
        "APMC_Name": F.col("APMC_Name") if "APMC_Name" in quotes.columns else market_name("District"),
    }
    for c in schemas.QUANTITY_COLUMNS:
        found[c] = (F.col(c) if c in quotes.columns else F.lit(None)).cast("double")
    return quotes.select(*(keep or []), *[found.get(c, F.col(c)).alias(c) for c in RECORD_COLUMNS])


def join_weather(df: DataFrame, readings: DataFrame) -> DataFrame:
    """Attach temperature, humidity and rainfall of the row's (Date, District).

    ``readings`` must hold one row per key (``weather_reading_per_key``), so
    the left join never multiplies rows; rows without a reading keep nulls.
    """
    reading = readings.select("Date", "District", "temperature", "humidity", "rainfall")
    base = df.drop(*[c for c in ("temperature", "humidity", "rainfall") if c in df.columns])
    return base.join(reading, ["Date", "District"], "left")


def quotes_from_payloads(pending: DataFrame, price_pages: DataFrame, responses: DataFrame) -> DataFrame:
    """One active-layout row per pending (Date, District, Commodity) from stored payloads.

    Quote texts come from the request's latest page ('no_page' without one);
    weather is the key's latest ok reading, else the outcome of its latest
    response ('missing' without any).  Failed scrapes are still rows.
    """
    placeholders = page_ops.grid_placeholders(pending, page_ops.extract_market_quote(price_pages))
    per_key = weather_ops.weather_per_key(responses)
    df = placeholders.join(per_key, ["Date", "District"], "left")
    status = F.when(F.col("ok"), F.lit("ok")).otherwise(F.coalesce(F.col("latest_status"), F.lit("missing")))
    read = {
        "Arrival_Quantity_Qtl": parse_number_text("arrival_text"),
        "Modal_Price_Rs_Qtl": parse_number_text("modal_text"),
        "weather_status": status,
    }
    extra = PAYLOAD_COLUMNS[len(RECORD_COLUMNS) :]
    return assemble_market_records(df.withColumns(read), keep=extra).select(*PAYLOAD_COLUMNS)


def ingest_from_payloads(
    spark: SparkSession,
    pending: DataFrame,
    price_pages: DataFrame,
    responses: DataFrame,
    ledger_path: str,
    batch_store: str,
    new_batch_id: str,
) -> DataFrame:
    """Legacy extractor run: rows from payloads, landed as one batch, every key logged.

    ``batch_store`` holds batches of several layouts (``sources.layouts``).
    Failed scrapes are logged as done too, so they are not retried for that
    day; their ``page_status`` lets callers find them.
    """
    shared_dir(spark)
    rows = quotes_from_payloads(pending, price_pages, responses).checkpoint(eager=True)
    if rows.isEmpty():
        return rows
    layouts.land_batches(rows.withColumn("batch_id", F.lit(new_batch_id)), batch_store, "scraped")
    store.append_ledger(spark, ledger_path, ledger_ops.landed_keys(rows), logged_by=new_batch_id)
    return rows


# Reference SQL (DuckDB dialect) of the rows a run lands, for the tests.
NEW_IN_SCOPE_QUOTES_SQL = """
SELECT * EXCLUDE (rn, landed_at) FROM (
  SELECT q.*, row_number() OVER (PARTITION BY Date, District, Commodity
     ORDER BY landed_at, APMC_Name, batch_id, Arrival_Quantity_Qtl NULLS FIRST, Min_Price_Rs_Qtl NULLS FIRST,
              Max_Price_Rs_Qtl NULLS FIRST, Modal_Price_Rs_Qtl NULLS FIRST, temperature NULLS FIRST,
              humidity NULLS FIRST, rainfall NULLS FIRST) AS rn
  FROM quotes_raw q
  WHERE EXISTS (SELECT 1 FROM scope_targets s WHERE s.active AND s.District = q.District AND s.Commodity = q.Commodity)
    AND NOT EXISTS (SELECT 1 FROM ingest_log l
                    WHERE l.date_scraped = q.Date AND l.district = q.District AND l.commodity = q.Commodity)) t
WHERE rn = 1
"""
