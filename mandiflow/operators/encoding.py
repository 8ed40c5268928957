"""Categorical encoding: fit a label dictionary, apply it as double codes.

The dictionary matches Spark ML's ``StringIndexer`` with frequency-descending
order (ties by label, code-point order) and ``handleInvalid="keep"``: null and
unseen labels get the column's label count.  It is kept as a plain table
``(column, label, code, n_rows, n_labels)`` so it can be saved and reused,
which keeps codes stable across batches.

With ``by`` columns (for example ``batch_id``) one dictionary is fitted per
group in the same pass.  All six columns depend on the district or the commodity
alone, so their codes are put on the two lookups, and quotes are joined once with each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandiflow import schemas
from mandiflow.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast


def fit_category_index(
    df: DataFrame, cols: list[str] | None = None, by: list[str] | None = None, weight: Column | None = None
) -> DataFrame:
    """Rank each column's non-null labels by row count, most rows first.

    ``weight`` is the number of rows that a row of ``df`` stands for, one by default.

    One pass over ``df``: rows are first aggregated on the combination of the
    categorical columns (map-side partial aggregation shrinks the shuffle to
    the number of distinct combinations whatever the input size), then
    unpivoted to (column, label) and summed.  Only that small result is
    windowed.
    """
    cols = list(cols or schemas.CATEGORICAL_COLUMNS)
    by = list(by or [])
    combos = df.groupBy(*by, *cols).agg(F.sum(F.lit(1) if weight is None else weight).alias("__n"))
    labels = (
        combos.unpivot([*by, "__n"], cols, "column", "label")
        .where(F.col("label").isNotNull())
        .groupBy(*by, "column", "label")
        .agg(F.sum("__n").alias("n_rows"))
    )
    rank = Window.partitionBy(*by, "column").orderBy(F.col("n_rows").desc(), F.col("label").asc())
    per_column = Window.partitionBy(*by, "column")
    return labels.select(
        *by,
        "column",
        "label",
        (F.row_number().over(rank) - 1).cast("double").alias("code"),
        F.col("n_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).over(per_column).cast("long").alias("n_labels"),
    )


def label_counts(index: DataFrame) -> dict[str, int]:
    """Dictionary rows per column (a handful of result rows)."""
    rows = index.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()
    return {r["column"]: int(r["n"]) for r in rows}


def apply_category_index(
    df: DataFrame,
    index: DataFrame,
    cols: list[str] | None = None,
    suffix: str = "_Encoded",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Add ``<col>_Encoded`` (double) for each column from a fitted dictionary.

    Each column's slice of the dictionary is joined on the exact label.  A slice is
    broadcast when its row count, read from the dictionary, is under the ceiling;
    otherwise the join shuffles.  A null or unseen label gets the column's label count,
    so a column without labels codes every row 0.0.
    """
    sizes = label_counts(index)
    out = df
    for c in cols or schemas.CATEGORICAL_COLUMNS:
        label, code = f"__label_{c}", f"__code_{c}"
        part = index.where(F.col("column") == c).select(F.col("label").alias(label), F.col("code").alias(code))
        if sizes.get(c, 0) <= max_broadcast_rows:
            part = F.broadcast(part)
        coded = F.coalesce(F.col(code), F.lit(float(sizes.get(c, 0))))
        out = out.join(part, F.col(c) == F.col(label), "left").withColumn(c + suffix, coded).drop(label, code)
    return out


def code_lookup(lookup: DataFrame, key: str, index: DataFrame, by: list[str]) -> DataFrame:
    """The rows of ``lookup`` with the codes of their category columns, for each group of ``by``.

    ``index`` was fitted on the rows that will be joined, so every ``key`` among them has a
    code.  Keys that the lookup lacks, and a missing key, get a row without attributes:
    each row to be joined finds its codes here, and needs no second join for them.
    """
    cols = [c for c in schemas.CATEGORICAL_COLUMNS if c in lookup.columns]
    totals = index.groupBy(*by).pivot("column", cols).agg(F.first("n_labels"))
    totals = totals.select(*by, *[F.coalesce(c, F.lit(0)).alias(f"__n_{c}") for c in cols])
    keys = index.where(F.col("column") == key).select(*by, F.col("label").alias(key))
    keys = keys.unionByName(totals.select(*by, F.lit(None).cast("string").alias(key)))
    rows = keys.join(lookup, key, "left")
    rows = rows.join(totals, by) if by else rows.crossJoin(totals)
    for c in cols:
        codes = index.where(F.col("column") == c).select(*by, F.col("label").alias(c), F.col("code").alias("__code"))
        coded = F.coalesce("__code", F.col(f"__n_{c}").cast("double"))
        rows = rows.join(codes, [*by, c], "left").withColumn(f"{c}_Encoded", coded).drop("__code")
    return rows.drop(*[f"__n_{c}" for c in cols])


def join_coded_lookup(df: DataFrame, coded: DataFrame, key: str, by: list[str]) -> DataFrame:
    """Attach a coded lookup's attributes and codes to the rows of ``df``; a missing key has its own row there."""
    names = {c: f"__of_{c}" for c in [*by, key]}
    same = F.lit(True)
    for c, name in names.items():
        same = same & F.col(c).eqNullSafe(F.col(name))
    return df.join(bounded_broadcast(coded.withColumnsRenamed(names)), same, "left").drop(*names.values())
