"""Streams over stored payloads: weather responses and price pages as they are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mandiflow import schemas
from mandiflow.operators import pages, weather
from mandiflow.streaming.quotes import start


def _stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*schema.fieldNames())


def _append(df: DataFrame, out_path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return start(writer, trigger)


def stream_weather_decode(
    spark: SparkSession,
    landing: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Label and decode each stored weather response once, appending to ``out_path``."""
    stream = _stream(spark, landing, schemas.WEATHER_RESPONSES, max_files_per_trigger)
    return _append(weather.weather_with_status(stream), out_path, checkpoint, trigger)


def stream_page_quotes(
    spark: SparkSession,
    landing: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Classify each stored price page and extract its quote texts once, appending to ``out_path``."""
    stream = _stream(spark, landing, schemas.PRICE_PAGES, max_files_per_trigger)
    return _append(pages.extract_market_quote(stream).drop("fetched_at"), out_path, checkpoint, trigger)
