"""A Merkle tree over the rows of a dataset, and proofs that a row belongs to it.

Each language has its own tree: leaves in the order of ``doc_id``, eight children to a
node.  A tree over the roots of the languages gives the root of the dataset.

Only every third level is stored.  A proof needs the siblings on all levels: the nodes
in between are computed again from the stored ones below them, one aligned subtree of at
most 512 stored nodes at a time, and dropped when its siblings are given out.  No group is
larger than such a subtree, whatever the number of rows of a language.

Digests are SHA-256 in lower-case hex; a node is the digest of its children's digests.
A null value is its own kind of field, unlike any text.  Rows with the same ``doc_id``
follow each other in the order of their digests.  Rows without a language form a tree, the
first one.  An empty table has an empty manifest.
"""

from __future__ import annotations

import hashlib
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mandiflow.llm.tables import written

ARITY = 8
# Levels from one stored level to the next.
STEP = 3
SUBTREE = ARITY**STEP

_PATH = T.ArrayType(T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())]))


def row_digest(*fields: str | Column) -> Column:
    """Digest of a row: each field is its number of bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(digest: Column, path: str) -> Column:
    """The root that ``digest`` leads to, given the siblings on its ``path``."""
    return F.aggregate(path, digest, lambda own, run: F.sha2(F.concat(run["left"], own, run["right"]), 256))


def _in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place ``node`` in their ``tree`` and its ``total`` of nodes.

    Rows are sorted over all tasks; a row's place is its place in its task plus the rows of
    the tree in earlier tasks.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = written(ordered.withColumn("place", F.monotonically_increasing_id()), "ordered_leaves")
    placed = placed.withColumn("task", F.shiftright("place", 33))
    before = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    runs = runs.select(
        "tree",
        "task",
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("total"),
    )
    return placed.join(runs, ["tree", "task"]).withColumn("node", F.col("place") + F.col("shift")).drop("task", "place", "shift")


def _parent() -> Column:
    return F.floor(F.col("node") / SUBTREE).alias("parent")


def _levels(digests: list[str], total: int) -> list[list[str]]:
    """The nodes of an aligned subtree, level by level, from its stored nodes to the next stored level.

    ``total`` is the number of nodes of the whole tree on the stored level; the tree ends
    where one is left.
    """
    levels = [digests]
    while total > 1 and len(levels) <= STEP:
        runs = ("".join(levels[-1][i : i + ARITY]) for i in range(0, len(levels[-1]), ARITY))
        levels.append([hashlib.sha256(run.encode()).hexdigest() for run in runs])
        total = -(-total // ARITY)
    return levels


def _siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """What stands left and right of a stored node, and of each node above it, in its run."""
    path = []
    for nodes in levels[:-1]:
        first = place - place % ARITY
        path.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + ARITY])))
        place //= ARITY
    return path


def _top(subtree: pa.Table) -> pa.Table:
    """The node that a subtree becomes on the next stored level."""
    subtree = subtree.sort_by("node")
    tree, parent, total = (subtree[c][0].as_py() for c in ("tree", "parent", "total"))
    digest = _levels(subtree["digest"].to_pylist(), total)[-1][0]
    return pa.table({"tree": [tree], "node": [parent], "total": [-(-total // SUBTREE)], "digest": [digest]})


def _with_paths(subtree: pa.Table, above: pa.Table) -> pa.Table:
    """The stored nodes of a subtree with their paths, given that of the node above it."""
    subtree = subtree.sort_by("node").drop_columns("parent")
    levels = _levels(subtree["digest"].to_pylist(), subtree["total"][0].as_py())
    higher = [(run["left"], run["right"]) for run in above["path"][0].as_py()]
    paths = [_siblings(levels, place) + higher for place in range(len(subtree))]
    runs = [run for path in paths for run in path]
    left, right = (pa.array([run[side] for run in runs], pa.string()) for side in (0, 1))
    ends = pa.array([0, *accumulate(map(len, paths))], pa.int32())
    path = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([left, right], ["left", "right"]))
    top = pa.array(above["top"].to_pylist() * len(subtree), pa.string())
    return subtree.append_column("top", top).append_column("path", path)


def _several(stored: DataFrame) -> bool:
    return (stored.agg(F.max("total")).first()[0] or 0) > 1


def _store(spark: SparkSession, leaves: DataFrame, path: str) -> DataFrame:
    """Store the leaves of all trees and every third level above them; returns the roots."""
    level = 0
    leaves.write.parquet(f"{path}/level_0")
    stored = spark.read.parquet(f"{path}/level_0")
    while _several(stored):
        level += STEP
        nodes = stored.select("tree", "node", "total", "digest", _parent()).groupBy("tree", "parent")
        nodes.applyInArrow(_top, "tree string, node long, total long, digest string").write.parquet(f"{path}/level_{level}")
        stored = spark.read.parquet(f"{path}/level_{level}")
    return stored.select("tree", "digest")


def _prove(spark: SparkSession, path: str) -> DataFrame:
    """Every leaf below ``path`` with its columns, the ``top`` of its tree and the ``path`` to it."""
    levels = [spark.read.parquet(f"{path}/level_0")]
    while _several(levels[-1]):
        levels.append(spark.read.parquet(f"{path}/level_{STEP * len(levels)}"))
    proven = levels.pop().withColumns({"top": F.col("digest"), "path": F.array().cast(_PATH)})
    while levels:
        above = proven.select("tree", F.col("node").alias("parent"), "top", "path").groupBy("tree", "parent")
        stored = levels.pop()
        schema = T.StructType([*stored.schema, T.StructField("top", T.StringType()), T.StructField("path", _PATH)])
        proven = stored.select("*", _parent()).groupBy("tree", "parent").cogroup(above).applyInArrow(_with_paths, schema)
    return proven


def build(leaves: DataFrame, path: str) -> str:
    """Store the manifest of ``leaves`` below ``path``, a new folder, and return its root digest.

    ``leaves`` has ``doc_id``, ``lang`` and ``digest``; other columns are kept with the leaf.
    The root of an empty table is an empty text.
    """
    spark = leaves.sparkSession
    # Rows without a language come first, then languages in the order of their bytes.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-"))
    rows = written(leaves.withColumn("tree", tree), "leaves")
    languages = _store(spark, _in_order(rows, ["doc_id", "digest"]), f"{path}/rows")
    top = languages.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    root = _store(spark, _in_order(top, ["name"]), f"{path}/languages").first()
    return root.digest if root else ""


def proofs(spark: SparkSession, path: str) -> DataFrame:
    """Every leaf of the manifest at ``path`` with ``subroot``, ``root`` and its ``path``.

    The path lists the siblings ``left`` and ``right`` of the leaf and of each node above
    it, level by level, first to the root of its language and then to that of the dataset.
    """
    languages = _prove(spark, f"{path}/languages").select(
        F.col("name").alias("tree"), F.col("top").alias("root"), F.col("path").alias("path_above")
    )
    rows = _prove(spark, f"{path}/rows").withColumnRenamed("top", "subroot").join(languages, "tree")
    return rows.withColumn("path", F.concat("path", "path_above")).drop("tree", "total", "node", "path_above")
