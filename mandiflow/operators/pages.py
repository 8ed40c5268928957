"""Stored price report pages: table rows, page status, the latest quote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow.functions import html as hx
from mandiflow.operators.parallel import spread_rows

# Cells a data row must have for its quote to be read.
MIN_ROW_CELLS = 7
# 0-based cell positions of the modal price and the arrivals in a data row.
MODAL_CELL = 3
ARRIVAL_CELL = 6


def _with_rows(pages: DataFrame) -> DataFrame:
    """Pages with ``__rows``: the first table's body rows (null without a table)."""
    return spread_rows(pages).withColumn("__table", hx.first_table("html")).withColumn(
        "__rows", F.when(F.col("__table").isNotNull(), hx.body_rows(F.col("__table")))
    )


def extract_table_rows(pages: DataFrame) -> DataFrame:
    """One row per page and body row: row_pos, n_cells and the cleaned cells."""
    rows = _with_rows(pages).select("page_id", F.posexplode("__rows").alias("row_pos", "__row"))
    return rows.select(
        "page_id",
        F.col("row_pos").cast("int").alias("row_pos"),
        hx.row_cells(F.col("__row")).alias("cells"),
    ).select("page_id", "row_pos", F.size("cells").cast("int").alias("n_cells"), "cells")


def table_rows_with_page(pages: DataFrame) -> DataFrame:
    """The rows of ``extract_table_rows`` with their page's columns, without pages that say they hold no data."""
    rows = _with_rows(pages).where(~hx.no_data_heading("html"))
    page = [c for c in pages.columns if c != "html"]
    cells = rows.select(*page, F.posexplode("__rows").alias("row_pos", "__row"))
    cells = cells.select(*page, "row_pos", hx.row_cells(F.col("__row")).alias("cells"))
    return cells.withColumn("n_cells", F.size("cells"))


def _status(df: DataFrame) -> DataFrame:
    n_rows = F.coalesce(F.size("__rows"), F.lit(0))
    first_cells = hx.row_cells(F.get(F.col("__rows"), 0))
    df = df.withColumn("n_rows", n_rows.cast("int")).withColumn(
        "__first", F.when(F.col("n_rows") > 0, first_cells)
    )
    status = (
        F.when(hx.no_data_heading("html"), F.lit("no_data"))
        .when(~hx.has_table("html"), F.lit("no_table"))
        .when(F.col("n_rows") == 0, F.lit("no_rows"))
        .when(F.size("__first") < MIN_ROW_CELLS, F.lit("short_row"))
        .otherwise(F.lit("ok"))
    )
    return df.withColumn("page_status", status)


def classify_price_pages(pages: DataFrame) -> DataFrame:
    """Page status (no_data, no_table, no_rows, short_row, ok) and body row count."""
    df = _status(_with_rows(pages))
    return df.select("page_id", "Date", "District", "Commodity", "page_status", "n_rows")


def classify_shared_pages(pages: DataFrame) -> DataFrame:
    """The same rules over any (page_id, html) table; a null html has no table."""
    df = _status(_with_rows(pages))
    return df.select("page_id", "page_status", "n_rows")


def extract_market_quote(pages: DataFrame, price_idx: int = MODAL_CELL, arrival_idx: int = ARRIVAL_CELL) -> DataFrame:
    """Modal price and arrival texts from the first body row of ok pages (commas kept)."""
    df = _status(_with_rows(pages))
    ok = F.col("page_status") == F.lit("ok")
    return df.select(
        "page_id",
        "Date",
        "District",
        "Commodity",
        "page_status",
        F.when(ok, F.get(F.col("__first"), price_idx)).alias("modal_text"),
        F.when(ok, F.get(F.col("__first"), arrival_idx)).alias("arrival_text"),
        *[c for c in pages.columns if c == "fetched_at"],
    )


def page_status_summary(classified: DataFrame) -> DataFrame:
    """Pages per (District, status) and the distinct (Date, Commodity) requests among them."""
    return classified.groupBy("District", "page_status").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_distinct("Date", "Commodity").alias("n_requests"),
    )


def latest_page_per_request(quotes: DataFrame) -> DataFrame:
    """Per (Date, District, Commodity): the page with the latest fetched_at, then greater page_id."""
    best = quotes.groupBy("Date", "District", "Commodity").agg(
        F.max(F.struct("fetched_at", "page_id", "page_status", "modal_text", "arrival_text")).alias("__r")
    )
    return best.select(
        "Date", "District", "Commodity", "__r.page_id", "__r.page_status", "__r.modal_text", "__r.arrival_text"
    )


def grid_placeholders(pending: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every pending (Date, District, Commodity) with its page's quote texts, or 'no_page'."""
    keys = pending.select("Date", "District", "Commodity")
    joined = keys.join(latest_page_per_request(quotes), ["Date", "District", "Commodity"], "left")
    return joined.select(
        "Date",
        "District",
        "Commodity",
        "page_id",
        F.coalesce(F.col("page_status"), F.lit("no_page")).alias("page_status"),
        "modal_text",
        "arrival_text",
    )
