"""Weather for every quoted day, read off the nearest days where no fetch succeeded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.functions.text import normal_form
from mandiflow.operators.joins import bounded_broadcast
from mandiflow.operators.weather import WEATHER_WITH_STATUS_SQL, weather_with_status
from mandiflow.session import shared_dir

MAX_GAP_DAYS = 7
_READING = ["temperature", "humidity", "rainfall"]


def _real_day(date: str) -> Column:
    """The day of a ``yyyy-MM-dd`` text, null for any other text."""
    day = F.try_to_date(F.col(date), "yyyy-MM-dd")
    return F.when(F.date_format(day, "yyyy-MM-dd") == F.col(date), day)


def _readings(responses: DataFrame) -> DataFrame:
    """The latest complete reading of each day and spelling of a district."""
    labelled = weather_with_status(responses, keep=["fetched_at"])
    usable = F.col("weather_status") == F.lit("ok")
    for column in _READING:
        usable = usable & F.col(column).isNotNull()
    # The condition stays inside the aggregate: a filter would have every body parsed again for each field.
    best = F.max(F.when(usable, F.struct("fetched_at", "response_id", *_READING))).alias("best")
    return labelled.groupBy("Date", "District").agg(best).where(F.col("best").isNotNull())


def fill_weather_gaps(quotes: DataFrame, responses: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """One row per quoted day and district with its weather and the days that it comes from.

    ``source`` is ``observed`` for a reading of the day itself, ``interpolated`` for a point on
    the line between the readings before and after it, ``nearest`` where only one of them
    exists, and ``none``.  Readings over ``max_gap_days`` away are not used.  Districts match
    whatever their case, spacing and Unicode form.
    """
    shared_dir(quotes.sparkSession)
    asked = quotes.select("Date", "District").distinct()
    found = _readings(responses)
    labels = asked.select("District").union(found.select("District")).where(F.col("District").isNotNull()).distinct()
    places = bounded_broadcast(labels.withColumn("place", normal_form("District")).checkpoint(eager=True))
    day = F.unix_date(_real_day("Date")).alias("day")
    known = (
        found.join(places, "District")
        .groupBy("place", day)
        .agg(F.max("best").alias("best"))
        .where(F.col("day").isNotNull())
        .select("place", "day", F.struct("day", *[F.col(f"best.{c}").alias(c) for c in _READING]).alias("reading"))
    )
    rows = asked.join(places, "District", "left").select("Date", "District", "place", day)
    # The frames count days, so a reading further away than the gap is never seen.
    days = Window.partitionBy("place").orderBy("day")
    near = (
        rows.unionByName(known, allowMissingColumns=True)
        .withColumn("before", F.max("reading").over(days.rangeBetween(-max_gap_days, 0)))
        .withColumn("after", F.min("reading").over(days.rangeBetween(0, max_gap_days)))
        .where(F.col("Date").isNotNull())
    )
    before, after = F.col("before.day"), F.col("after.day")
    source = (
        F.when(before == after, "observed")
        .when(before.isNotNull() & after.isNotNull(), "interpolated")
        .when(before.isNotNull() | after.isNotNull(), "nearest")
        .otherwise("none")
    )
    passed = F.coalesce(F.try_divide(F.col("day") - before, after - before), F.lit(0.0))

    def value(column: str) -> Column:
        first, last = F.col(f"before.{column}"), F.col(f"after.{column}")
        return F.coalesce(first + (last - first) * passed, first, last).alias(column)

    dates = [F.date_from_unix_date(before).alias("before_date"), F.date_from_unix_date(after).alias("after_date")]
    return near.select("Date", "District", source.alias("source"), *dates, *[value(c) for c in _READING])


# Reference SQL (DuckDB dialect), for the tests.
_PLACE = "lower(nfc_normalize(trim(regexp_replace({}, '\\s+', ' ', 'g'))))"
_DAY = "CASE WHEN strftime(try_strptime({0}, '%Y-%m-%d'), '%Y-%m-%d') = {0} THEN try_strptime({0}, '%Y-%m-%d')::DATE END"

FILLED_WEATHER_SQL = f"""
WITH readings AS MATERIALIZED (
  SELECT {_PLACE.format('w.District')} AS place, {_DAY.format('w.Date')} AS day, temperature, humidity, rainfall
  FROM ({WEATHER_WITH_STATUS_SQL}) w JOIN weather_responses r USING (response_id)
  WHERE weather_status = 'ok' AND temperature IS NOT NULL AND humidity IS NOT NULL AND rainfall IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY place, day ORDER BY r.fetched_at DESC, response_id DESC) = 1),
asked AS (SELECT DISTINCT Date, District, {_PLACE.format('District')} AS place, {_DAY.format('Date')} AS day FROM quotes_raw),
near AS (
  SELECT a.Date, a.District, a.day, max(r.day) FILTER (r.day <= a.day) AS before_date, min(r.day) FILTER (r.day >= a.day) AS after_date, a.place
  FROM asked a LEFT JOIN readings r ON r.place = a.place AND abs(r.day - a.day) <= {MAX_GAP_DAYS} GROUP BY ALL)
SELECT n.Date, n.District, before_date, after_date,
       CASE WHEN before_date = after_date THEN 'observed' WHEN before_date IS NOT NULL AND after_date IS NOT NULL THEN 'interpolated'
            WHEN before_date IS NOT NULL OR after_date IS NOT NULL THEN 'nearest' ELSE 'none' END AS source,
       {', '.join(f'''CASE WHEN before_date < after_date
            THEN (b.{c} * (after_date - n.day) + a.{c} * (n.day - before_date)) / (after_date - before_date)
            ELSE coalesce(b.{c}, a.{c}) END AS {c}''' for c in _READING)}
FROM near n LEFT JOIN readings b ON b.place = n.place AND b.day = before_date
LEFT JOIN readings a ON a.place = n.place AND a.day = after_date
"""
