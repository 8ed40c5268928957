"""Weekly arrivals and prices per district and commodity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weekly_market_report(quotes: DataFrame) -> DataFrame:
    """Arrivals, arrival-weighted price and its ratio to the week before, per district and commodity.

    ``quotes`` has one row per market, day and commodity.  Weeks start on Monday.  The ratio
    looks at the week that starts seven days earlier and at no other: the window frame
    counts weeks, not rows, so a missing week gives null.
    """
    week = F.date_trunc("week", F.col("Date").cast("date")).cast("date").alias("week_start")
    arrival = F.col("Arrival_Quantity_Qtl")
    weeks = quotes.groupBy(week, "District", "Commodity").agg(
        F.count_distinct("APMC_Name").alias("n_markets"),
        F.sum(arrival).alias("total_arrival_qtl"),
        F.try_divide(F.sum(F.col("Modal_Price_Rs_Qtl") * arrival).cast("double"), F.sum(arrival)).alias("mean_price"),
        F.min("Min_Price_Rs_Qtl").alias("min_price"),
        F.max("Max_Price_Rs_Qtl").alias("max_price"),
    )
    week_number = F.floor((F.unix_date("week_start") + 3) / 7)
    before = Window.partitionBy("District", "Commodity").orderBy(week_number).rangeBetween(-1, -1)
    return weeks.withColumn("price_ratio", F.try_divide("mean_price", F.max("mean_price").over(before)))


def weekly_market_sql(quotes_sql: str) -> str:
    """Reference SQL (DuckDB dialect) of the report over the rows of ``quotes_sql``."""
    return f"""
WITH weeks AS (
  SELECT date_trunc('week', Date::DATE)::DATE AS week_start, District, Commodity,
         count(DISTINCT APMC_Name) AS n_markets, sum(Arrival_Quantity_Qtl)::BIGINT AS total_arrival_qtl,
         sum(Modal_Price_Rs_Qtl * Arrival_Quantity_Qtl)::DOUBLE / nullif(sum(Arrival_Quantity_Qtl), 0) AS mean_price,
         min(Min_Price_Rs_Qtl) AS min_price, max(Max_Price_Rs_Qtl) AS max_price
  FROM ({quotes_sql}) q GROUP BY ALL)
SELECT w.*, w.mean_price / nullif(b.mean_price, 0) AS price_ratio
FROM weeks w LEFT JOIN weeks b
  ON b.District = w.District AND b.Commodity = w.Commodity AND b.week_start = w.week_start - INTERVAL 7 DAY
"""
