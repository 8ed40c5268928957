"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "quotes_raw",
    "quotes_legacy",
    "ingest_log",
    "weather_responses",
    "price_pages",
    "soil_lookup",
    "crop_metadata",
    "scope_targets",
    "pages",
    "lineitem",
    "supplier",
    "nation",
    "part",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    import datetime

    import numpy as np

    if v is None or v is pd.NaT or v is pd.NA:
        return ("", "")
    if isinstance(v, (bool, np.bool_)):
        return ("b", str(bool(v)))
    if isinstance(v, (int, np.integer)):
        return ("f", f"{float(v):.9g}")
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return ("", "")
        return ("f", f"{float(v):.9g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("t", v.isoformat())
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple, np.ndarray)):
        return ("l", repr([_norm(x) for x in list(v)]))
    return ("s", str(v))


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (x is pd.NaT) else x) for x in rec))
    return sorted(out)


def assert_same_rows(spark_df, sql: str, root: str, cols: list[str] | None = None):
    """The Spark result and the SQL result hold the same multiset of rows.

    The Spark rows are written to Parquet and compared inside DuckDB with
    EXCEPT ALL both ways; doubles are compared to 9 significant digits.
    """
    import tempfile

    cols = cols or spark_df.columns
    out = tempfile.mkdtemp(prefix="cmp-")
    spark_df.select(*cols).write.mode("overwrite").parquet(out)
    con = duck(root)
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE VIEW expected AS {sql}")
    exp_cols = [r[0] for r in con.execute("DESCRIBE expected").fetchall()]
    missing = [c for c in cols if c not in exp_cols]
    assert not missing, missing
    types = {r[0]: r[1] for r in con.execute("DESCRIBE got").fetchall()}

    def norm(c: str) -> str:
        q = f'"{c}"'
        if types.get(c) in ("DOUBLE", "FLOAT"):
            return f"CASE WHEN {q} IS NULL OR isnan({q}) OR {q} = 0 THEN {q} ELSE round({q} / pow(10, floor(log10(abs({q}))) - 8)) END AS {q}"
        if types.get(c, "").startswith("TIMESTAMP"):
            return f"{q}::TIMESTAMPTZ AS {q}"
        return q

    sel = ", ".join(norm(c) for c in cols)
    n_got = con.execute("SELECT count(*) FROM got").fetchall()[0][0]
    n_exp = con.execute("SELECT count(*) FROM expected").fetchall()[0][0]
    assert n_got == n_exp, (n_got, n_exp)
    extra = con.execute(f"SELECT {sel} FROM got EXCEPT ALL SELECT {sel} FROM expected LIMIT 3").fetchall()
    lacking = con.execute(f"SELECT {sel} FROM expected EXCEPT ALL SELECT {sel} FROM got LIMIT 3").fetchall()
    assert not extra and not lacking, (extra, lacking)


def types_of(schema) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]
