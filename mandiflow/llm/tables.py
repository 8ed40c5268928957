"""Helpers the text operators share: written tables and skew-safe lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.session import run_dir

# At most this many keys can each hold more than 1 / HOT_KEYS of all rows, so
# the table of such keys is small enough to broadcast at any input size.
HOT_KEYS = 1000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Cuts the lineage: later steps, and tasks repeated after a lost executor,
    start from these files.
    """
    path = run_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def look_up(rows: DataFrame, groups: DataFrame, key: str, size: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``groups`` (one row per ``key``; ``size`` counts its rows).

    Keys that hold a large share of the rows are joined by broadcast, where
    their rows stay spread over the tasks that read them; all other keys by a
    shuffle.  ``rows`` and ``groups`` are read twice, so pass written tables.
    """
    floor = rows.count() / HOT_KEYS
    hot = groups.where((F.col(size) > floor) & (F.col(size) > 1))
    few = groups.where((F.col(size) <= floor) | (F.col(size) <= 1))
    cold = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(cold.join(few, key, how), allowMissingColumns=True)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with another ``text``, and ``n_chars`` to match where there is one."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed
