"""Transformer runs: pick a batch, build its feature table, publish Parquet and CSV."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mandiflow import schemas
from mandiflow.plans.feature_table import (
    CONTRACT_SELECT,
    build_feature_table,
    category_index_sql,
    encoded_sql,
    enriched_sql,
    features_sql,
)
from mandiflow.plans.ingest import NEW_IN_SCOPE_QUOTES_SQL, ingest_new_quotes
from mandiflow.sources import store


def stamp_of(run_ts: str | datetime.datetime) -> str:
    """A run time (or an existing stamp) as 'yyyyMMdd_HHmmss'; never read from a clock."""
    if isinstance(run_ts, datetime.datetime):
        return run_ts.strftime("%Y%m%d_%H%M%S")
    return str(run_ts)


def publish_feature_table(
    spark: SparkSession,
    features: DataFrame,
    out_root: str,
    run_ts: str | datetime.datetime,
    schema: T.StructType = schemas.FEATURE_TABLE,
) -> DataFrame:
    """Write the Parquet table under the run stamp, then its CSV copy from the written files.

    The CSV is exported from the Parquet just written, so the feature plan
    runs once, not once per sink.  Returns the published rows read back.
    """
    stamp = stamp_of(run_ts)
    path = store.write_feature_parquet(features, out_root, stamp, schema)
    published = spark.read.schema(schema).parquet(path)
    store.write_analyst_csv(published, store.analyst_csv_path(out_root, stamp), schema)
    return published


def transform_latest_batch(
    spark: SparkSession,
    raw: DataFrame,
    soil: DataFrame,
    crop: DataFrame,
    out_root: str,
    run_ts: str | datetime.datetime,
) -> DataFrame | None:
    """Feature table of the newest landed batch only, published; None when nothing landed."""
    batch = store.latest_batch(raw)
    if batch.isEmpty():
        return None
    return publish_feature_table(spark, build_feature_table(batch, soil, crop), out_root, run_ts)


def empty_features(spark: SparkSession, schema: T.StructType = schemas.FEATURE_TABLE) -> DataFrame:
    return spark.createDataFrame([], schema)


def weekly_run(
    spark: SparkSession,
    raw: DataFrame,
    scope: DataFrame,
    soil: DataFrame,
    crop: DataFrame,
    ledger_path: str,
    batch_store: str,
    out_root: str,
    run_batch: str | None = None,
) -> DataFrame:
    """One scheduled run end to end; repeating or restarting it changes nothing.

    New rows of ``run_batch`` (default: the greatest landed stamp) are landed
    as that batch and logged, then the landed partition is read back and its
    feature table published under the batch stamp.  Each step rewrites what
    an interrupted attempt may have left: the batch partition is replaced,
    the ledger append skips present keys, the outputs are overwritten.
    """
    if run_batch is None:
        run_batch = raw.agg(F.max("batch_id")).first()[0]
        if run_batch is None:
            return empty_features(spark)
    batch = raw.where(F.col("batch_id") == F.lit(run_batch))
    rows = ingest_new_quotes(spark, batch, scope, ledger_path, batch_store, run_batch)
    if rows.isEmpty():
        return empty_features(spark)
    landed = store.read_batch_store(spark, batch_store).where(F.col("batch_id") == F.lit(run_batch))
    return publish_feature_table(spark, build_feature_table(landed, soil, crop), out_root, run_batch)


_NEWEST = "(SELECT * FROM quotes_raw WHERE batch_id = (SELECT max(batch_id) FROM quotes_raw))"
_LANDED_SQL = (
    "SELECT *, NULL::TIMESTAMPTZ AS landed_at FROM ("
    + NEW_IN_SCOPE_QUOTES_SQL.replace("FROM quotes_raw q", f"FROM {_NEWEST} q")
    + ") n"
)
_WEEKLY_FEATURES = features_sql(enriched_sql(_LANDED_SQL))

# Reference SQL (DuckDB dialect) of a weekly run's published rows for the newest batch.
WEEKLY_RUN_SQL = encoded_sql(_WEEKLY_FEATURES, category_index_sql(_WEEKLY_FEATURES), CONTRACT_SELECT)
