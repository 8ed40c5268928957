"""Weekly figures as they were published, Sunday by Sunday, with what late quotes changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mandiflow import schemas
from mandiflow.operators import cleansing, quality
from mandiflow.plans.cleansed_features import canonical_sql
from mandiflow.session import shared_dir
from mandiflow.sources.store import read_or_empty

# A week ends on a Sunday; the next one is the first to publish it.
FIRST_SUNDAY = 13
_GROUP = ["week_start", "District", "Commodity"]


def weekly_revisions(raw: DataFrame, soil: DataFrame, crop: DataFrame) -> DataFrame:
    """Every published version of the weekly figures: one row per week, district, commodity and change.

    On a Sunday the quotes landed before it count, one of each market, day and commodity.  A
    quote so adds to the figures on one Sunday and is taken out again on the Sunday that a
    later one replaces it; the figures are running sums of these changes, so no Sunday reads
    the quotes again.
    """
    shared_dir(raw.sparkSession)
    valid = quality.validate_raw_quotes(raw).where("valid")
    variants = quality.label_variant_report(raw, soil, crop).checkpoint(eager=True)
    quotes = cleansing.repair_labels(valid, variants)
    week = F.date_trunc("week", F.to_date("Date")).cast("date")
    published = F.greatest(F.next_day(F.to_date("landed_at"), "Sun"), F.date_add(week, FIRST_SUNDAY))
    last = F.max(F.struct("landed_at", "batch_id", "Arrival_Quantity_Qtl", "Modal_Price_Rs_Qtl")).alias("last")
    versions = quotes.groupBy(*cleansing.QUOTE_KEY, week.alias("week_start"), published.alias("published_on")).agg(last)

    arrival = F.col("last.Arrival_Quantity_Qtl").cast("long")
    amounts = {"n_quotes": F.lit(1).cast("long"), "total_arrival_qtl": arrival, "turnover_rs": arrival * F.col("last.Modal_Price_Rs_Qtl")}
    replaced = Window.partitionBy(*cleansing.QUOTE_KEY, "week_start").orderBy("published_on")
    counted = versions.withColumns(amounts)
    changes = counted.select(*_GROUP, "published_on", *[(F.col(c) - F.lag(c, 1, 0).over(replaced)).alias(c) for c in amounts])
    sums = changes.groupBy(*_GROUP, "published_on").agg(*[F.sum(c).alias(c) for c in amounts])
    changed = sums.where("n_quotes != 0 OR total_arrival_qtl != 0 OR turnover_rs != 0")

    history = Window.partitionBy(*_GROUP).orderBy("published_on")
    figures = changed.select(
        *_GROUP, "published_on", (F.row_number().over(history) - 1).alias("revision"), *[F.sum(c).over(history).alias(c) for c in amounts]
    ).withColumn("mean_price", F.try_divide("turnover_rs", "total_arrival_qtl"))
    ratio = F.try_divide("mean_price", F.lag("mean_price").over(history))
    return figures.withColumn("change_ratio", ratio).select(*schemas.WEEKLY_REVISIONS.names)


def publish_revisions(spark: SparkSession, revisions: DataFrame, history: str) -> DataFrame:
    """Add the Sundays that the table at ``history`` does not hold yet; those it holds stay as they are.

    Each Sunday is a folder that appears whole, so a run after a stop adds what is missing.
    """
    held = read_or_empty(spark, history, schemas.WEEKLY_REVISIONS).select("published_on").distinct()
    # One row per Sunday.
    fresh = revisions.join(F.broadcast(held), "published_on", "left_anti")
    (
        fresh.hint("rebalance", "published_on")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("published_on")
        .parquet(history)
    )
    return read_or_empty(spark, history, schemas.WEEKLY_REVISIONS)


# Reference SQL (DuckDB dialect), for the tests: every Sunday looks at all quotes again.
WEEKLY_REVISIONS_SQL = f"""
WITH quotes AS MATERIALIZED (
  SELECT q.* REPLACE ({canonical_sql('District', 'soil_lookup')} AS District, {canonical_sql('Commodity', 'crop_metadata')} AS Commodity),
         date_trunc('week', Date::DATE)::DATE AS week_start
  FROM ({quality.VALIDATED_QUOTES_SQL}) q WHERE valid),
sundays AS (
  SELECT day::DATE AS published_on
  FROM (SELECT unnest(generate_series(min(week_start)::TIMESTAMP, greatest(max(landed_at)::DATE, max(week_start))::TIMESTAMP + INTERVAL 14 DAY, INTERVAL 1 DAY)) AS day
        FROM quotes) WHERE isodow(day) = 7),
figures AS (
  SELECT week_start, District, Commodity, published_on, count(*) AS n_quotes, sum(Arrival_Quantity_Qtl)::BIGINT AS total_arrival_qtl,
         sum(Arrival_Quantity_Qtl * Modal_Price_Rs_Qtl)::BIGINT AS turnover_rs
  FROM (SELECT * FROM quotes JOIN sundays ON landed_at < published_on AND published_on >= week_start + {FIRST_SUNDAY}
        QUALIFY row_number() OVER (PARTITION BY published_on, Date, District, APMC_Name, Commodity
                                   ORDER BY landed_at DESC, batch_id DESC, Arrival_Quantity_Qtl DESC, Modal_Price_Rs_Qtl DESC) = 1)
  GROUP BY ALL),
changed AS (
  SELECT *, turnover_rs / nullif(total_arrival_qtl, 0) AS mean_price FROM figures
  QUALIFY (n_quotes, total_arrival_qtl, turnover_rs) IS DISTINCT FROM
          lag((n_quotes, total_arrival_qtl, turnover_rs)) OVER (PARTITION BY week_start, District, Commodity ORDER BY published_on))
SELECT *, (row_number() OVER w - 1)::INTEGER AS revision, mean_price / nullif(lag(mean_price) OVER w, 0) AS change_ratio
FROM changed WINDOW w AS (PARTITION BY week_start, District, Commodity ORDER BY published_on)
"""
