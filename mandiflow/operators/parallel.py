"""Spread CPU-heavy per-row work over the cluster's cores when the input is too coarse."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_rows(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over ``min_partitions`` (default: the default parallelism)
    when its scan yields fewer partitions; otherwise return it unchanged.

    Payload decoding (JSON bodies, HTML pages) costs far more per row than the
    shuffle of the row, so a table stored as a few large row groups would
    otherwise keep most cores idle.  Large inputs already arrive in many
    partitions and are left alone: no extra shuffle at scale.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        return df
    if current >= target:
        return df
    return df.repartition(target)
