"""Price series checks: day-over-day modal price change per market and commodity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.operators.dedup import first_per_key

# A modal price this many times the previous one (or below its inverse) is
# flagged as a likely unit error (prices typed 100 times too large).
JUMP_FACTOR = 20.0


def modal_price_change(df: DataFrame, jump_factor: float = JUMP_FACTOR) -> DataFrame:
    """Per (market, commodity) and day: modal price, the previous quoted day's, their ratio, a jump flag.

    Repeated quotes of one (Date, APMC_Name, Commodity) are first reduced to
    the first landed one.  The series window is partitioned by market and
    commodity, so a group holds at most one row per calendar day, whatever
    the data volume.  Days without a modal price are skipped by the series.
    """
    daily = first_per_key(
        df.where(F.col("Modal_Price_Rs_Qtl").isNotNull()).select(
            "Date", "District", "APMC_Name", "Commodity", "Modal_Price_Rs_Qtl", "landed_at", "batch_id"
        ),
        ["Date", "APMC_Name", "Commodity"],
        ["landed_at", "batch_id"],
    )
    w = Window.partitionBy("APMC_Name", "Commodity").orderBy("Date")
    prev_price = F.lag("Modal_Price_Rs_Qtl").over(w)
    out = daily.select(
        "Date",
        "District",
        "APMC_Name",
        "Commodity",
        "Modal_Price_Rs_Qtl",
        F.lag("Date").over(w).alias("prev_date"),
        prev_price.alias("prev_modal_price"),
        F.lead("Modal_Price_Rs_Qtl").over(w).alias("next_price"),
    )

    def ratio_to(other: str) -> Column:
        return F.try_divide(F.col("Modal_Price_Rs_Qtl").cast("double"), F.col(other).cast("double"))

    def far(ratio: Column) -> Column:
        return (ratio >= jump_factor) | (ratio <= 1.0 / jump_factor)

    # The correct price after a wrong one is far from the day before, but not from the day after.
    jump = F.coalesce(far(F.col("change_ratio")), F.lit(False)) & F.coalesce(far(ratio_to("next_price")), F.lit(True))
    return out.withColumn("change_ratio", ratio_to("prev_modal_price")).withColumn("jump", jump).drop("next_price")


# Days before a quote whose prices it is compared with, the fewest prices that
# make a comparison, and how many times the median a price may be (or its inverse).
RECENT_DAYS = 90
MIN_RECENT_PRICES = 3
OUTLIER_FACTOR = 5


def _median(values: Column) -> Column:
    """The middle of a sorted array, or the mean of the two in the middle; null if it is empty."""
    n = F.size(values)
    return (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2


def price_outliers(df: DataFrame, window_days: int = RECENT_DAYS) -> DataFrame:
    """Every quote with ``n_recent``, ``recent_median`` and whether it is an ``outlier``.

    Recent prices are the distinct (day, price) pairs of the same market and
    commodity in the ``window_days`` days before the quote, so landing rows again
    changes nothing.  A series holds few pairs per calendar day whatever the data
    volume, so the prices of a window are listed and sorted, which takes half the time of
    an aggregate that counts each of them.  Quotes whose ``Date`` is no real date have no recent prices.
    """
    parsed = F.col("Date").try_cast("date")
    day = F.when(parsed.cast("string") == F.col("Date"), F.unix_date(parsed))
    price = F.col("Modal_Price_Rs_Qtl")
    key = ["APMC_Name", "Commodity", "Date"]
    recent = Window.partitionBy("APMC_Name", "Commodity").orderBy("day").rangeBetween(-window_days, -1)
    per_day = (
        df.select(*key, "Modal_Price_Rs_Qtl")
        .distinct()
        .withColumn("day", day)
        .where(F.col("day").isNotNull())
        .select(*key, F.sort_array(F.collect_list(price).over(recent)).alias("recent"))
        .select(*key, F.size("recent").cast("long").alias("n_recent"), _median(F.col("recent")).alias("recent_median"))
        .distinct()
    )
    far = (price > OUTLIER_FACTOR * F.col("recent_median")) | (OUTLIER_FACTOR * price < F.col("recent_median"))
    return df.join(per_day, key, "left").select(
        *df.columns,
        F.coalesce("n_recent", F.lit(0)).alias("n_recent"),
        "recent_median",
        F.coalesce((F.col("n_recent") >= MIN_RECENT_PRICES) & far, F.lit(False)).alias("outlier"),
    )


# Reference SQL (DuckDB dialect), for the tests.
MODAL_PRICE_CHANGE_SQL = """
WITH daily AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT Date, District, APMC_Name, Commodity, Modal_Price_Rs_Qtl,
           row_number() OVER (PARTITION BY Date, APMC_Name, Commodity
                              ORDER BY landed_at, batch_id, District, Modal_Price_Rs_Qtl) AS rn
    FROM quotes_raw WHERE Modal_Price_Rs_Qtl IS NOT NULL) t WHERE rn = 1)
SELECT * EXCLUDE (next_price), Modal_Price_Rs_Qtl::DOUBLE / nullif(prev_modal_price, 0)::DOUBLE AS change_ratio,
       coalesce(Modal_Price_Rs_Qtl::DOUBLE / nullif(prev_modal_price, 0) >= 20.0
                OR Modal_Price_Rs_Qtl::DOUBLE / nullif(prev_modal_price, 0) <= 1.0 / 20.0, false)
       AND coalesce(Modal_Price_Rs_Qtl::DOUBLE / nullif(next_price, 0) >= 20.0
                    OR Modal_Price_Rs_Qtl::DOUBLE / nullif(next_price, 0) <= 1.0 / 20.0, true) AS jump
FROM (SELECT *, lag(Date) OVER w AS prev_date, lag(Modal_Price_Rs_Qtl) OVER w AS prev_modal_price,
             lead(Modal_Price_Rs_Qtl) OVER w AS next_price
      FROM daily WINDOW w AS (PARTITION BY APMC_Name, Commodity ORDER BY Date)) s
"""

PRICE_OUTLIERS_SQL = """
WITH quotes AS (
  SELECT *, CASE WHEN strftime(try_strptime(Date, '%Y-%m-%d'), '%Y-%m-%d') = Date
                 THEN try_strptime(Date, '%Y-%m-%d')::DATE END AS day
  FROM quotes_raw),
prices AS (SELECT DISTINCT APMC_Name, Commodity, day, Modal_Price_Rs_Qtl AS price
           FROM quotes WHERE day IS NOT NULL AND Modal_Price_Rs_Qtl IS NOT NULL),
recent AS (
  SELECT d.APMC_Name, d.Commodity, d.day, count(*) AS n_recent, median(p.price)::DOUBLE AS recent_median
  FROM (SELECT DISTINCT APMC_Name, Commodity, day FROM quotes) d
  JOIN prices p ON p.APMC_Name = d.APMC_Name AND p.Commodity = d.Commodity AND p.day BETWEEN d.day - 90 AND d.day - 1
  GROUP BY ALL)
SELECT q.* EXCLUDE (day), coalesce(n_recent, 0) AS n_recent, recent_median,
       coalesce(n_recent >= 3 AND (Modal_Price_Rs_Qtl > 5 * recent_median OR 5 * Modal_Price_Rs_Qtl < recent_median), false) AS outlier
FROM quotes q LEFT JOIN recent r ON r.APMC_Name = q.APMC_Name AND r.Commodity = q.Commodity AND r.day = q.day
"""
