"""Raw quote records from every row of the stored price pages, landed as one batch per run."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mandiflow import schemas
from mandiflow.functions.text import batch_stamp, parse_number_text
from mandiflow.operators import pages as page_ops
from mandiflow.operators import weather as weather_ops
from mandiflow.operators.joins import bounded_broadcast
from mandiflow.operators.legacy import parse_sql
from mandiflow.plans.ingest import assemble_market_records, join_weather
from mandiflow.sources import layouts

log = logging.getLogger(__name__)

# Cells of a data row, counted from 0, and how many a whole row has.
MARKET_CELL, MODAL_CELL, MIN_CELL, MAX_CELL, ARRIVAL_CELL, DATE_CELL = 1, 3, 4, 5, 6, 7
WHOLE_ROW_CELLS = 9
_DATE = "dd MMM yyyy"


def reported_date(text: Column) -> Column:
    """Text like '05 Jan 2024' as 'yyyy-MM-dd', null if it is no such date."""
    day = F.try_to_timestamp(text, F.lit(_DATE))
    return F.when(F.date_format(day, _DATE) == text, F.date_format(day, "yyyy-MM-dd"))


def fetch_runs(pages: DataFrame) -> DataFrame:
    """One row per UTC day with fetched pages, stamped with the time of its last page."""
    day = F.to_date("fetched_at").alias("fetch_day")
    return pages.groupBy(day).agg(batch_stamp(F.max("fetched_at")).alias("batch_id"))


def harvest_records(pages: DataFrame, responses: DataFrame, seen: Observation | None = None) -> DataFrame:
    """One raw record per whole table row, with its page, run and weather.

    ``seen`` receives ``table_rows`` and ``short_rows``, counted while the records are written.
    """
    rows = page_ops.table_rows_with_page(pages)
    if seen:
        short = F.col("n_cells") < WHOLE_ROW_CELLS
        rows = rows.observe(seen, F.count("*").alias("table_rows"), F.count_if(short).alias("short_rows"))
    cells = {
        "Date": reported_date(F.get("cells", F.lit(DATE_CELL))),
        "APMC_Name": F.get("cells", F.lit(MARKET_CELL)),
        "Modal_Price_Rs_Qtl": parse_number_text(F.get("cells", F.lit(MODAL_CELL))),
        "Min_Price_Rs_Qtl": parse_number_text(F.get("cells", F.lit(MIN_CELL))),
        "Max_Price_Rs_Qtl": parse_number_text(F.get("cells", F.lit(MAX_CELL))),
        "Arrival_Quantity_Qtl": parse_number_text(F.get("cells", F.lit(ARRIVAL_CELL))),
    }
    whole = rows.where(F.col("n_cells") >= WHOLE_ROW_CELLS).withColumn("fetch_day", F.to_date("fetched_at"))
    stamped = whole.join(bounded_broadcast(fetch_runs(pages)), "fetch_day")
    records = assemble_market_records(stamped.withColumns(cells), keep=["page_id", "row_pos", "batch_id"])
    return join_weather(records, weather_ops.weather_reading_per_key(responses)).select(*schemas.QUOTES_HARVESTED.fieldNames())


def harvest_page_tables(spark: SparkSession, pages: DataFrame, responses: DataFrame, batch_store: str) -> DataFrame:
    """Land the records, one batch per run; landing a run again replaces it.  Returns the landed rows.

    Rows with too few cells are counted during the write and reported as a warning.
    """
    seen = Observation("page_tables")
    layouts.land_batches(harvest_records(pages, responses, seen), batch_store, "harvested")
    if seen.get.get("short_rows"):
        log.warning("%d of %d table rows have too few cells", seen.get["short_rows"], seen.get["table_rows"])
    return layouts.read_layout(spark, batch_store, "harvested")


# Reference SQL (DuckDB dialect) over the extracted rows and page statuses, which
# the caller registers as views page_rows and page_status, for the tests.
HARVESTED_SQL = f"""
WITH runs AS (SELECT fetched_at::DATE AS day, strftime(max(fetched_at), '%Y%m%d_%H%M%S') AS batch_id FROM price_pages GROUP BY 1),
records AS (
  SELECT r.page_id, r.row_pos, u.batch_id, strftime(try_strptime(r.cells[8], '%d %b %Y'), '%Y-%m-%d') AS Date, p.District,
         r.cells[2] AS APMC_Name, p.Commodity, {parse_sql('r.cells[7]')} AS Arrival_Quantity_Qtl,
         {parse_sql('r.cells[5]')} AS Min_Price_Rs_Qtl, {parse_sql('r.cells[6]')} AS Max_Price_Rs_Qtl,
         {parse_sql('r.cells[4]')} AS Modal_Price_Rs_Qtl
  FROM page_rows r JOIN price_pages p USING (page_id) JOIN page_status s USING (page_id) JOIN runs u ON u.day = p.fetched_at::DATE
  WHERE r.n_cells >= 9 AND s.page_status <> 'no_data')
SELECT r.*, w.temperature, w.humidity, w.rainfall
FROM records r LEFT JOIN ({weather_ops.WEATHER_READING_PER_KEY_SQL}) w ON w.Date = r.Date AND w.District = r.District
"""
