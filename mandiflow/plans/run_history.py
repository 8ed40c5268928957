"""Every landed batch as a weekly run that also merges its published rows into the history.

The four tables of a run (landed batches, ledger, published features, history) belong
together.  A run's record is written last and says that all four are complete.  What a
stopped attempt has left behind is not trusted: a restart selects the same rows again,
since keys logged without a record don't count as done, and every step replaces or
skips what is already there.  Batches are expected in the order of their stamps: one
that arrives after a later one has run gets only the keys that are still free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mandiflow import schemas
from mandiflow.operators import ledger as ledger_ops
from mandiflow.operators.joins import bounded_broadcast
from mandiflow.operators.scope import filter_scope
from mandiflow.plans import history
from mandiflow.plans.feature_table import CONTRACT_SELECT, enriched_sql, features_sql, grouped_encoded_sql, grouped_index_sql
from mandiflow.session import shared_dir
from mandiflow.sources import store

RUN_RECORD = T.StructType([T.StructField("batch_id", T.StringType())])
HISTORY = T.StructType([T.StructField("batch_id", T.StringType()), *schemas.FEATURE_TABLE.fields])


def pending_batches(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Stamps of the batches that no completed run has taken in; one row per run."""
    done = store.read_or_empty(spark, f"{root}/runs", RUN_RECORD)
    return raw.select("batch_id").distinct().join(done, "batch_id", "left_anti")


def select_new_rows(spark: SparkSession, raw: DataFrame, scope: DataFrame, root: str) -> DataFrame:
    """In-scope rows of pending batches whose key no completed run has logged, first batch per key.

    Each run sees the keys of the runs before it.  That comes to the first row per key in
    the order of batches, so no loop over runs is needed.
    """
    done = store.read_or_empty(spark, f"{root}/runs", RUN_RECORD).withColumnRenamed("batch_id", "logged_by")
    logged = store.read_ledger(spark, f"{root}/ledger").join(bounded_broadcast(done), "logged_by", "left_semi")
    batches = raw.join(bounded_broadcast(pending_batches(spark, raw, root)), "batch_id", "left_semi").select(raw.columns)
    return ledger_ops.replay_runs_in_order(filter_scope(batches, scope), logged)


def run_pending(spark: SparkSession, raw: DataFrame, scope: DataFrame, soil: DataFrame, crop: DataFrame, root: str) -> None:
    """Run all batches of ``raw`` that have not run yet, in ascending order.

    Steps: land the new rows, log their keys, publish each batch's feature table, merge it
    into the history, record the runs.  A batch without new rows only gets its record.
    """
    shared_dir(spark)
    stamps = pending_batches(spark, raw, root).checkpoint(eager=True)
    if stamps.isEmpty():
        return
    rows = select_new_rows(spark, raw, scope, root).checkpoint(eager=True)
    if not rows.isEmpty():
        store.land_raw_batches(rows, f"{root}/batches")
        store.repair_ledger(spark, f"{root}/ledger", ledger_ops.unlogged_landings(rows, store.read_ledger(spark, f"{root}/ledger")))
        history.write_per_batch(history.backfill_all_batches(rows, soil, crop), f"{root}/published")
        published = store.read_or_empty(spark, f"{root}/published", HISTORY)
        history.merge_into_history(spark, f"{root}/history", published.join(bounded_broadcast(stamps), "batch_id", "left_semi"))
    stamps.coalesce(1).write.mode("append").parquet(f"{root}/runs")


# Reference SQL (DuckDB dialect), for the tests.
_NEW_ROWS = """
SELECT q.* FROM quotes_raw q
WHERE EXISTS (SELECT 1 FROM scope_targets s WHERE s.active AND s.District = q.District AND s.Commodity = q.Commodity)
QUALIFY row_number() OVER (PARTITION BY Date, District, Commodity
  ORDER BY batch_id, landed_at, APMC_Name, Arrival_Quantity_Qtl NULLS FIRST, Min_Price_Rs_Qtl NULLS FIRST,
           Max_Price_Rs_Qtl NULLS FIRST, Modal_Price_Rs_Qtl NULLS FIRST, temperature NULLS FIRST,
           humidity NULLS FIRST, rainfall NULLS FIRST) = 1
"""
_PUBLISHED = features_sql(enriched_sql(_NEW_ROWS))


def history_sql(published_sql: str) -> str:
    """One row per key of the history: that of the greatest batch, ties by the greatest values."""
    rest = [c for c in history.HISTORY_COLUMNS if c not in history.HISTORY_KEY]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in rest)
    return (
        f"SELECT * FROM ({published_sql}) p "
        f"QUALIFY row_number() OVER (PARTITION BY {', '.join(history.HISTORY_KEY)} ORDER BY {order}) = 1"
    )


WEEKLY_RUN_HISTORY_SQL = history_sql(
    grouped_encoded_sql(_PUBLISHED, grouped_index_sql(_PUBLISHED, "batch_id"), "f.batch_id, " + CONTRACT_SELECT, "batch_id")
)
