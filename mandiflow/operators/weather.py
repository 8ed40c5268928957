"""Weather responses: decode, label outcomes, pick one reading per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow.functions import weather as wx
from mandiflow.functions.text import LOCATION_SUFFIX, location_query
from mandiflow.operators.joins import bounded_broadcast
from mandiflow.operators.parallel import spread_rows
from mandiflow.operators.scope import GRID_NEW_PAIRS_SQL

_READING = ["temperature", "humidity", "rainfall"]


def _decoded(responses: DataFrame) -> DataFrame:
    """Responses with their body parsed once and decoded by their provider's rules."""
    f = F.col("__f")
    status = F.col("status")
    reading = (
        F.when(F.col("provider") == F.lit("primary"), wx.decode_primary(status, f))
        .when(F.col("provider") == F.lit("legacy"), wx.decode_legacy(status, f))
    )
    return (
        spread_rows(responses)
        .withColumn("__v", wx.parsed_body("body"))
        .withColumn("__f", wx.reading_fields(F.col("provider"), F.col("__v")))
        .withColumn("__w", reading)
        .drop("__v", "__f")
    )


def _decode_provider(responses: DataFrame, provider: str) -> DataFrame:
    df = _decoded(responses.where(F.col("provider") == F.lit(provider)))
    return df.select(
        "response_id",
        "Date",
        "District",
        *[F.col(f"__w.{c}").alias(c) for c in _READING],
        F.coalesce(F.col("__w.decoded"), F.lit(False)).alias("decoded"),
    )


def decode_primary_weather(responses: DataFrame) -> DataFrame:
    """Primary-provider responses: main.temp, main.humidity, rain.1h."""
    return _decode_provider(responses, "primary")


def decode_legacy_weather(responses: DataFrame) -> DataFrame:
    """Legacy-provider responses: current.temp_c, .humidity, .precip_mm with defaults."""
    return _decode_provider(responses, "legacy")


def weather_with_status(
    responses: DataFrame, fallback: DataFrame | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Every response with its outcome and reading (null, or the fallback, when not ok).

    ``fallback``: one row per District with (temperature, humidity, rainfall);
    a failed response takes all three values of its district's row.
    """
    df = _decoded(responses)
    decoded = F.coalesce(F.col("__w.decoded"), F.lit(False))
    df = df.withColumn("weather_status", wx.weather_status(F.col("status"), decoded))
    ok = F.col("weather_status") == F.lit("ok")
    if fallback is None:
        values = [F.when(ok, F.col(f"__w.{c}")).alias(c) for c in _READING]
    else:
        fb = fallback.select("District", *[F.col(c).alias(f"__fb_{c}") for c in _READING])
        df = df.join(bounded_broadcast(fb), "District", "left")
        values = [F.when(ok, F.col(f"__w.{c}")).otherwise(F.col(f"__fb_{c}")).alias(c) for c in _READING]
    return df.select("response_id", "Date", "District", "provider", "weather_status", *values, *(keep or []))


def weather_reading_per_key(responses: DataFrame) -> DataFrame:
    """One ok reading per (Date, District): latest fetched_at, then greater response_id.

    The ok condition sits inside the aggregate (``max`` skips nulls) rather
    than in a filter: a filter on the outcome would be pushed below the
    decoding projection and re-parse each body once per JSON field it reads.
    """
    labelled = weather_with_status(responses, keep=["fetched_at"])
    ok = F.col("weather_status") == F.lit("ok")
    best = labelled.groupBy("Date", "District").agg(
        F.max(F.when(ok, F.struct("fetched_at", "response_id", "provider", *_READING))).alias("__r")
    )
    return best.where(F.col("__r").isNotNull()).select(
        "Date", "District", "__r.provider", "__r.response_id", *[f"__r.{c}" for c in _READING]
    )


def latest_status_per_key(responses: DataFrame) -> DataFrame:
    """The outcome of each (Date, District)'s latest response (fetched_at, then response_id)."""
    labelled = weather_with_status(responses, keep=["fetched_at"])
    best = labelled.groupBy("Date", "District").agg(
        F.max(F.struct("fetched_at", "response_id", "weather_status")).alias("__r")
    )
    return best.select("Date", "District", F.col("__r.weather_status").alias("weather_status"))


def weather_per_key(responses: DataFrame) -> DataFrame:
    """Per (Date, District), in one pass: the latest ok reading and the latest outcome.

    Returns Date, District, ``ok`` (whether an ok reading exists), its
    temperature, humidity and rainfall (null without one), and
    ``latest_status``, the outcome of the key's latest response (fetched_at,
    then response_id).  Bodies are decoded once for both answers.
    """
    labelled = weather_with_status(responses, keep=["fetched_at"])
    ok = F.col("weather_status") == F.lit("ok")
    best = labelled.groupBy("Date", "District").agg(
        F.max(F.when(ok, F.struct("fetched_at", "response_id", *_READING))).alias("__r"),
        F.max(F.struct("fetched_at", "response_id", "weather_status")).alias("__l"),
    )
    return best.select(
        "Date",
        "District",
        F.col("__r").isNotNull().alias("ok"),
        *[F.col(f"__r.{c}").alias(c) for c in _READING],
        F.col("__l.weather_status").alias("latest_status"),
    )


def weather_request_keys(pending: DataFrame) -> DataFrame:
    """Location queries per pending (Date, District) and provider; no credential involved."""
    providers = F.explode(F.array(*[F.lit(p) for p in LOCATION_SUFFIX])).alias("provider")
    keys = pending.select("Date", "District").distinct()
    return keys.select("Date", "District", providers).select(
        "Date", "District", "provider", location_query("District", "provider").alias("query")
    )


def weather_status_summary(labelled: DataFrame) -> DataFrame:
    """Responses per (provider, outcome) and the distinct (Date, District) among them."""
    return labelled.groupBy("provider", "weather_status").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_distinct("Date", "District").alias("n_keys"),
    )


# Reference SQL (DuckDB dialect) of the decoders, for the tests.  Bodies that
# are not valid JSON are nulled before any JSON function sees them.
_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')"

_PRIMARY_PARTS = f"""
SELECT response_id, Date, District, status, provider, fetched_at,
       json_type(j) = 'OBJECT' AS is_obj,
       json_type(j, '$.main.temp') AS tt, json_type(j, '$.main.humidity') AS ht,
       json_type(j, '$.rain."1h"') AS rt,
       TRY_CAST(json_extract_string(j, '$.main.temp') AS DOUBLE) AS tv,
       TRY_CAST(json_extract_string(j, '$.main.humidity') AS DOUBLE) AS hv,
       TRY_CAST(json_extract_string(j, '$.rain."1h"') AS DOUBLE) AS rv
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM weather_responses WHERE provider = 'primary') w
"""

_PRIMARY_OK = f"""
coalesce(status = 200 AND is_obj AND tt IS NOT NULL AND (tt IN {_NUM} OR tt = 'NULL')
         AND ht IS NOT NULL AND (ht IN {_NUM} OR ht = 'NULL')
         AND (rt IS NULL OR rt IN {_NUM} OR rt = 'NULL'), false)
"""

PRIMARY_READINGS_SQL = f"""
SELECT response_id, Date, District,
       CASE WHEN ok THEN tv END AS temperature, CASE WHEN ok THEN hv END AS humidity,
       CASE WHEN ok THEN (CASE WHEN rt IS NULL THEN 0.0 ELSE rv END) END AS rainfall, ok AS decoded,
       status, provider, fetched_at
FROM (SELECT *, {_PRIMARY_OK} AS ok FROM ({_PRIMARY_PARTS}) p) q
"""


def _legacy_field(name: str, default: float) -> tuple[str, str]:
    t = f"json_type(j, '$.current.{name}')"
    s = f"json_extract_string(j, '$.current.{name}')"
    num_text = f"({t} = 'VARCHAR' AND regexp_full_match({s}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*'))"
    ok = f"({t} IS NULL OR {t} IN {_NUM} OR {num_text})"
    value = (
        f"CASE WHEN {t} IS NULL THEN {default}::DOUBLE WHEN {t} IN {_NUM} THEN TRY_CAST({s} AS DOUBLE) "
        f"WHEN {num_text} THEN TRY_CAST(trim({s}) AS DOUBLE) END"
    )
    return ok, value


_LT, _LTV = _legacy_field("temp_c", 25.0)
_LH, _LHV = _legacy_field("humidity", 50.0)
_LR, _LRV = _legacy_field("precip_mm", 0.0)

LEGACY_READINGS_SQL = f"""
SELECT response_id, Date, District,
       CASE WHEN ok THEN tv END AS temperature, CASE WHEN ok THEN hv END AS humidity,
       CASE WHEN ok THEN rv END AS rainfall, ok AS decoded, status, provider, fetched_at
FROM (SELECT *, coalesce(status = 200 AND json_type(j) = 'OBJECT' AND {_LT} AND {_LH} AND {_LR}, false) AS ok,
             {_LTV} AS tv, {_LHV} AS hv, {_LRV} AS rv
      FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j
            FROM weather_responses WHERE provider = 'legacy') w) q
"""

_BOTH = f"SELECT * FROM ({PRIMARY_READINGS_SQL}) a UNION ALL SELECT * FROM ({LEGACY_READINGS_SQL}) b"

WEATHER_WITH_STATUS_SQL = f"""
SELECT response_id, Date, District, provider, weather_status,
       CASE WHEN weather_status = 'ok' THEN temperature END AS temperature,
       CASE WHEN weather_status = 'ok' THEN humidity END AS humidity,
       CASE WHEN weather_status = 'ok' THEN rainfall END AS rainfall
FROM (SELECT *, CASE WHEN status IS NULL THEN 'no_response' WHEN status = 429 THEN 'rate_limited'
                     WHEN status <> 200 THEN 'http_error' WHEN NOT decoded THEN 'unparseable'
                     ELSE 'ok' END AS weather_status
      FROM ({_BOTH}) u) s
"""

PRIMARY_WEATHER_SQL = (
    f"SELECT response_id, Date, District, temperature, humidity, rainfall, decoded FROM ({PRIMARY_READINGS_SQL}) p"
)
LEGACY_WEATHER_SQL = (
    f"SELECT response_id, Date, District, temperature, humidity, rainfall, decoded FROM ({LEGACY_READINGS_SQL}) p"
)

WEATHER_READING_PER_KEY_SQL = f"""
SELECT Date, District, provider, response_id, temperature, humidity, rainfall FROM (
  SELECT w.*, r.fetched_at,
         row_number() OVER (PARTITION BY w.Date, w.District ORDER BY r.fetched_at DESC, w.response_id DESC) AS rn
  FROM ({WEATHER_WITH_STATUS_SQL}) w JOIN weather_responses r USING (response_id)
  WHERE weather_status = 'ok') t
WHERE rn = 1
"""

WEATHER_STATUS_SUMMARY_SQL = f"""
SELECT provider, weather_status, count(*) AS n_responses, count(DISTINCT (Date, District)) AS n_keys
FROM ({WEATHER_WITH_STATUS_SQL}) w GROUP BY provider, weather_status
"""


def weather_coverage(quotes: DataFrame, readings: DataFrame) -> DataFrame:
    """Per district and month: quotes, quotes whose day has an ok reading, and the share.

    Readings are reduced to their (Date, District) keys; quotes are first
    counted per (Date, District), so the join works on keys, not on rows.
    """
    per_day = quotes.groupBy("Date", "District").agg(F.count(F.lit(1)).alias("__n"))
    have = readings.select("Date", "District").distinct().withColumn("__ok", F.lit(True))
    joined = per_day.join(have, ["Date", "District"], "left")
    return (
        joined.groupBy("District", F.substring("Date", 1, 7).alias("month"))
        .agg(
            F.sum("__n").cast("long").alias("n_quotes"),
            F.sum(F.when(F.col("__ok"), F.col("__n")).otherwise(0)).cast("long").alias("n_with_weather"),
        )
        .withColumn("share", F.col("n_with_weather") / F.col("n_quotes"))
    )


WEATHER_COVERAGE_SQL = f"""
SELECT q.District, substr(q.Date, 1, 7) AS month, count(*) AS n_quotes,
       count(k.Date) AS n_with_weather, count(k.Date) / count(*) AS share
FROM quotes_raw q
LEFT JOIN (SELECT DISTINCT Date, District FROM ({WEATHER_READING_PER_KEY_SQL}) r) k
  ON k.Date = q.Date AND k.District = q.District
GROUP BY q.District, substr(q.Date, 1, 7)
"""


# Reference SQL of the location queries for the pending grid rows.
WEATHER_REQUEST_KEYS_SQL = f"""
SELECT k.Date, k.District, p.provider,
       k.District || CASE p.provider WHEN 'primary' THEN ',IN' ELSE ', India' END AS query
FROM (SELECT DISTINCT Date, District FROM ({GRID_NEW_PAIRS_SQL}) g) k,
     (VALUES ('primary'), ('legacy')) p(provider)
"""
