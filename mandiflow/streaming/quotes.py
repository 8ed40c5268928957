"""Streams over landed raw quotes: ingest once, feature rows, ledger, batch counts."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mandiflow import schemas
from mandiflow.operators import encoding
from mandiflow.operators.enrich import enrich_with_lookups
from mandiflow.operators.ledger import landed_keys
from mandiflow.plans.feature_table import add_features
from mandiflow.session import shared_dir
from mandiflow.sources import store

KEY3 = ["Date", "District", "Commodity"]
FIRST = ["landed_at", "APMC_Name", "batch_id"]


# Default trigger: process everything landed so far, then stop (a scheduled
# catch-up run).  Pass e.g. {"processingTime": "5 minutes"} to keep running.
CATCH_UP = {"availableNow": True}


def start(writer, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream writer with ``trigger`` (default: catch up and stop)."""
    return writer.trigger(**(trigger or CATCH_UP)).start()


def read_quote_stream(spark: SparkSession, batch_store: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw batch store as a stream (``batch_id`` comes from the partition folders)."""
    reader = spark.readStream.schema(schemas.QUOTES_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(batch_store).select(*schemas.RAW_COLUMNS)


def ingest_once_stream_schema() -> T.StructType:
    """Schema of the ingest-once output: the run stamp and the 11 active-layout columns."""
    return T.StructType(schemas.QUOTES_RAW.fields[:12])


def read_ingested(spark: SparkSession, out_path: str) -> DataFrame:
    """The rows that the ingest-once stream has emitted so far."""
    return store.read_or_empty(spark, out_path, ingest_once_stream_schema())


def new_quotes(stream: DataFrame, allowance: str | None = None) -> DataFrame:
    """The first quote seen of each (Date, District, Commodity), across all micro-batches.

    Spark's state store holds the keys, one partition per task.  Without an allowance it
    holds them for good, so rows may arrive in any order.  With one (e.g. "60 days"), keys
    older than the latest Date by more than that are forgotten, which bounds the state, and
    rows that late are dropped.
    """
    columns = ingest_once_stream_schema().names
    if allowance is None:
        return stream.select(*columns).dropDuplicates(KEY3)
    day = F.try_to_timestamp("Date", F.lit("yyyy-MM-dd"))
    timed = stream.select(*columns, day.alias("market_day")).withWatermark("market_day", allowance)
    return timed.dropDuplicates([*KEY3, "market_day"]).select(*columns)


def stream_ingest_once(
    spark: SparkSession,
    batch_store: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    allowance: str | None = None,
) -> StreamingQuery:
    """Run the ingest-once stream over the files landed so far, appending to ``out_path``.

    Keys are kept on the executors' disks and saved with the checkpoint; the file sink
    records which files belong to a completed micro-batch, so a restart emits nothing twice.
    """
    writer = (
        new_quotes(read_quote_stream(spark, batch_store, max_files_per_trigger), allowance)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    # A query takes its settings over when it starts.
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return start(writer, trigger)
    finally:
        spark.conf.set(setting, before)


def feature_stream(stream: DataFrame, soil: DataFrame, crop: DataFrame, index: DataFrame) -> DataFrame:
    """Feature rows of streamed quotes: static lookup joins, formulas, fixed dictionary codes."""
    coded = encoding.apply_category_index(add_features(enrich_with_lookups(stream, soil, crop)), index)
    return coded.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.FEATURE_TABLE.fields])


def stream_feature_table(
    spark: SparkSession,
    batch_store: str,
    soil: DataFrame,
    crop: DataFrame,
    index: DataFrame,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append feature rows to ``out_path`` as batches land; codes come from a saved dictionary."""
    stream = read_quote_stream(spark, batch_store, max_files_per_trigger)
    # A copy of its own: a dictionary saved anew does not change the codes of a running stream.
    shared_dir(spark)
    fixed = index.checkpoint(eager=True)
    writer = (
        feature_stream(stream, soil, crop, fixed)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return start(writer, trigger)


def stream_ledger_upsert(
    spark: SparkSession,
    batch_store: str,
    ledger_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Insert each landed (date, district, market, commodity) into the ledger once.

    Each micro-batch appends only keys absent from the ledger, so a replayed
    micro-batch after a failure adds nothing, whatever the batch boundaries.
    """
    stream = read_quote_stream(spark, batch_store, max_files_per_trigger)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        store.append_ledger(batch.sparkSession, ledger_path, landed_keys(batch), logged_by=f"stream-{epoch_id}")

    return start(
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint),
        trigger,
    )


def stream_batch_summary(
    spark: SparkSession,
    batch_store: str,
    partials_path: str,
    summary_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep per-batch row and distinct-key counts current as rows stream in.

    Each micro-batch writes its (batch, key) row counts under its own epoch
    (rewritten if the epoch is replayed), then recomputes the summary rows of
    only the batches it touched and replaces those summary partitions.  The
    per-micro-batch work is stateless; nothing but key counts is kept.
    """
    stream = read_quote_stream(spark, batch_store, max_files_per_trigger)

    def update(batch: DataFrame, epoch_id: int) -> None:
        s = batch.sparkSession
        counts = batch.groupBy("batch_id", *KEY3).agg(F.count(F.lit(1)).alias("n")).withColumn(
            "epoch", F.lit(epoch_id)
        )
        (
            counts.hint("rebalance", "batch_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", "epoch")
            .parquet(partials_path)
        )
        touched = batch.select("batch_id").distinct()
        partials = store.in_range_of(s.read.parquet(partials_path), "batch_id", touched).join(touched, "batch_id", "left_semi")
        summary = (
            partials.groupBy("batch_id", *KEY3)
            .agg(F.sum("n").alias("n"))
            .groupBy("batch_id")
            .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_keys"))
        )
        (
            summary.hint("rebalance", "batch_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(summary_path)
        )

    return start(
        stream.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint),
        trigger,
    )


def stream_late_row_quarantine(
    spark: SparkSession,
    batch_store: str,
    out_path: str,
    quarantine_path: str,
    checkpoint: str,
    lateness_days: int = 60,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Deduplicate the quote stream with a lateness allowance, diverting late rows.

    The watermark is the greatest market day emitted so far minus
    ``lateness_days``.  Each micro-batch records its greatest day in a
    one-row-per-epoch progress table (``<out_path>_watermark``), so the
    watermark is read from a tiny table and survives restarts.  Rows dated
    before the watermark go to ``quarantine_path``; the rest are deduplicated
    against the output's keys of the same days and appended.
    Writes are partitioned by epoch and rewritten when an epoch is replayed.
    """
    stream = read_quote_stream(spark, batch_store, max_files_per_trigger)
    out_schema = T.StructType([*schemas.QUOTES_RAW.fields, T.StructField("epoch", T.LongType(), True)])
    progress_schema = T.StructType(
        [T.StructField("max_day", T.DateType(), True), T.StructField("epoch", T.LongType(), True)]
    )
    progress_path = f"{out_path.rstrip('/')}_watermark"
    rest = [c for c in schemas.RAW_COLUMNS if c not in (*KEY3, *FIRST)]
    day = F.try_to_date(F.col("Date"), "yyyy-MM-dd")

    def write_epoch(df: DataFrame, path: str) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path)

    def process(batch: DataFrame, epoch_id: int) -> None:
        s = batch.sparkSession
        before = F.col("epoch") != F.lit(epoch_id)
        progress = store.read_or_empty(s, progress_path, progress_schema).where(before)
        top = progress.agg(F.max("max_day")).first()[0]
        wm = top - datetime.timedelta(days=lateness_days) if top is not None else None
        late_flag = F.coalesce(day < F.lit(wm), F.lit(False)) if wm is not None else F.lit(False)
        marked = batch.withColumn("__late", late_flag).checkpoint(eager=True)
        late = marked.where("__late").drop("__late").withColumn("epoch", F.lit(epoch_id))
        fresh = marked.where(~F.col("__late")).drop("__late")
        # Only emitted keys of the same days can collide with fresh rows.
        emitted = store.read_or_empty(s, out_path, out_schema).where(before)
        recent = store.in_range_of(emitted, "Date", fresh.select("Date")).select(*KEY3)
        first = (
            fresh.join(recent, KEY3, "left_anti")
            .groupBy(*KEY3)
            .agg(F.min(F.struct(*FIRST, *rest)).alias("r"))
        )
        rows = first.select(*[F.col(c) if c in KEY3 else F.col(f"r.{c}").alias(c) for c in schemas.RAW_COLUMNS])
        write_epoch(rows.withColumn("epoch", F.lit(epoch_id)), out_path)
        write_epoch(late, quarantine_path)
        write_epoch(fresh.agg(F.max(day).alias("max_day")).withColumn("epoch", F.lit(epoch_id)), progress_path)

    return start(
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint),
        trigger,
    )


# Reference SQL (DuckDB dialect) of the per-batch counts, for the tests.
BATCH_COUNTS_SQL = """
SELECT batch_id, count(*) AS rows, count(DISTINCT (Date, District, Commodity)) AS distinct_keys
FROM quotes_raw GROUP BY batch_id
"""
