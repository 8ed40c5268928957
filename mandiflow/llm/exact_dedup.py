"""Exact deduplication against a persistent digest index.

The index is a table bucketed and sorted by digest, one row per distinct text
ever loaded.  A new load is reduced to one row per digest, anti-joined with the
index by a sort-merge join that needs no shuffle of the index, and what is left
is appended.  Loading the same rows again adds nothing.

Texts are equal when they are identical after each run of ASCII white space is
replaced by one space; a null text counts as empty.  The row with the smallest
``doc_id`` stays.  Repeated rows with the same ``doc_id`` are one document.
Only ``doc_id`` and ``text`` are read, so other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.llm.tables import look_up, written

# White space that is not a single plain space: only this has to be rewritten.
_IRREGULAR_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _IRREGULAR_SPACE, " ")


def open_index(spark: SparkSession, name: str, path: str, buckets: int = 64) -> str:
    """Register the index stored at ``path`` as table ``name``, creating it when absent."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return name


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of each normalised text."""
    return docs.select("doc_id", F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"))


def deduplicate(docs: DataFrame, index: str) -> DataFrame:
    """Add the new texts of ``docs`` to ``index`` and tell which documents stay.

    Returns one row per row of ``docs``: ``doc_id``, ``digest``, ``keep_id`` (the
    document that holds the text in the index), ``group_size`` (documents of this
    load with the text) and ``kept``.
    """
    spark = docs.sparkSession
    rows = written(digests(docs), "digests")
    groups = rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    new = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    new.select("digest", "keep_id").write.insertInto(index)
    owners = written(groups.drop("keep_id").join(spark.table(index).hint("merge"), "digest"), "digest_owners")
    return look_up(rows, owners, "digest", "group_size").withColumn("kept", F.col("doc_id") == F.col("keep_id"))


def keep_first(docs: DataFrame, index: str) -> DataFrame:
    """The rows of ``docs`` whose text is new to ``index``, each document once."""
    kept = deduplicate(docs, index).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
