"""Read the source tables of a tables folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mandiflow import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Where a stream finds table ``name``, whether it is one file or a folder of files.

    A streaming source takes a single file only by a pattern, so the name is one.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema.

    Declaring the schema skips inference and lets Catalyst prune columns and
    push filters into the Parquet scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def quotes_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quotes_raw")


def quotes_legacy(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quotes_legacy")


def ingest_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ingest_log")


def weather_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_responses")


def price_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_pages")


def shared_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pages")


def soil_lookup(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "soil_lookup")


def crop_metadata(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crop_metadata")


def scope_targets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scope_targets")
