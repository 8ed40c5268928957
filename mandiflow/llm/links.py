"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow.llm.tables import written


def _with_nearest(pairs: DataFrame) -> DataFrame:
    """``pairs`` of ``u, v`` with ``m``, the smallest ``v`` of each ``u``.

    Both sides of the join are written tables, so that adaptive execution can
    split the rows of an id with very many links.
    """
    return pairs.join(written(pairs.groupBy("u").agg(F.min("v").alias("m")), "nearest"), "u")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (the smallest id reachable) of every linked id.

    ``links`` has two columns of ids.  Each round hangs the neighbours of every id
    on the smallest one, first the larger neighbours and then the smaller ones,
    until each component is a star around its smallest id.  The number of rounds
    grows with the logarithm of the longest chain.  No links give an empty table.
    """
    a, b = links.columns
    ordered = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = written(ordered.where("u > v").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _with_nearest(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        edges = written(larger.distinct(), "links")
        smaller = _with_nearest(edges)
        hung = smaller.select("u", F.col("m").alias("v")).unionByName(smaller.select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = written(hung.where("u > v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    return stars.unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())
