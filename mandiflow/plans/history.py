"""Per-batch feature tables, their merge into a history, and code drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mandiflow import schemas
from mandiflow.operators import encoding
from mandiflow.operators.enrich import enrich_with_lookups
from mandiflow.plans.feature_table import build_feature_table
from mandiflow.sources import store

HISTORY_KEY = ["Date", "District", "APMC_Name", "Commodity"]
HISTORY_COLUMNS = ["batch_id", *schemas.FEATURE_COLUMNS]


def backfill_all_batches(raw: DataFrame, soil: DataFrame, crop: DataFrame) -> DataFrame:
    """Every batch transformed on its own, codes ranked within the batch, tagged by batch.

    All batches go through one plan: the dictionary is fitted per
    ``batch_id`` in a single aggregation and looked up by (batch, label).
    """
    return build_feature_table(raw, soil, crop, by=["batch_id"], keep=["batch_id"])


def write_per_batch(features: DataFrame, path: str) -> None:
    """One output folder per batch (``batch_id=<stamp>``), replacing rewritten batches.

    A rebalance on ``batch_id`` keeps files per batch few and right-sized
    (adaptive execution splits an oversized batch across tasks).
    """
    (
        features.hint("rebalance", "batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _latest_per_key(rows: DataFrame) -> DataFrame:
    """Per history key, one row of the greatest batch holding it (ties: greatest row)."""
    rest = [c for c in HISTORY_COLUMNS if c not in HISTORY_KEY and c != "batch_id"]
    best = rows.groupBy(*HISTORY_KEY).agg(F.max(F.struct("batch_id", *rest)).alias("__r"))
    return best.select(*[F.col(c) if c in HISTORY_KEY else F.col(f"__r.{c}").alias(c) for c in HISTORY_COLUMNS])


def merge_into_history(spark: SparkSession, history_path: str, rows: DataFrame) -> None:
    """Merge feature rows (``batch_id`` + 32 columns) into a history keyed by day, market, commodity.

    Later batches replace earlier ones.  The history is partitioned by
    ``Date``; only the days the new rows touch are read, merged and
    rewritten (dynamic partition overwrite), so a merge costs the size of the
    batch's days, not of the whole history.  The list of days (one value per
    calendar day) is fetched and filtered for as literals, which prunes the
    other days' files.  Merging the same rows again rewrites identical
    partitions: a no-op.  Several batches merged at once give the same history
    as merging them one by one in ascending order.

    The rows are shuffled once: ranges of the key bring the rows of a key together and
    leave each day in few files, while a day with very many rows is spread over several
    tasks.  Replaced days are deleted only after all new files are written, so the merge
    may read the history that it writes.  ``rows`` is read several times and has to stay
    the same meanwhile.
    """
    rows = rows.select(*HISTORY_COLUMNS)
    days = [r[0] for r in rows.select("Date").distinct().collect()]
    old = store.read_or_empty(spark, history_path, rows.schema).where(F.col("Date").isin(days))
    together = old.unionByName(rows).repartitionByRange(*HISTORY_KEY)
    (
        _latest_per_key(together)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("Date")
        .parquet(history_path)
    )


def read_history(spark: SparkSession, history_path: str, schema) -> DataFrame:
    return store.read_or_empty(spark, history_path, schema).select(*HISTORY_COLUMNS)


def category_index_drift(raw: DataFrame, soil: DataFrame, crop: DataFrame) -> DataFrame:
    """Labels whose code differs between a batch's own fit and its predecessor's.

    Dictionaries of all batches come from one aggregation; each batch is
    paired with the previous stamp (a window over the distinct stamps, one
    row per run), and the two fits are compared with a full outer join.
    """
    enriched = enrich_with_lookups(raw, soil, crop)
    fits = encoding.fit_category_index(enriched, by=["batch_id"]).select("batch_id", "column", "label", "code")
    stamps = raw.select("batch_id").distinct()
    pairs = stamps.select(
        "batch_id", F.lag("batch_id").over(Window.orderBy("batch_id")).alias("prev_batch_id")
    ).where(F.col("prev_batch_id").isNotNull())
    cur = pairs.join(fits, "batch_id")
    prev = pairs.join(
        fits.withColumnRenamed("batch_id", "prev_batch_id").withColumnRenamed("code", "prev_code"),
        "prev_batch_id",
    )
    both = cur.join(prev, ["batch_id", "prev_batch_id", "column", "label"], "full_outer")
    return both.where(~F.col("code").eqNullSafe(F.col("prev_code"))).select(
        "batch_id", "prev_batch_id", "column", "label", "code", "prev_code"
    )


# Default last market day of the quotes a saved dictionary is fitted on.
DEFAULT_FIT_UNTIL = "2023-12-31"


def fit_saved_index(enriched: DataFrame, fit_until: str = DEFAULT_FIT_UNTIL) -> DataFrame:
    """Dictionary fitted on the enriched quotes with ``Date`` up to ``fit_until``."""
    return encoding.fit_category_index(enriched.where(F.col("Date") <= F.lit(fit_until)))


def save_index(index: DataFrame, path: str) -> None:
    index.write.mode("overwrite").parquet(path)


def load_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CATEGORY_INDEX).parquet(path)
