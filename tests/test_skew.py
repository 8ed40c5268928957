"""A key holding a third of the rows: results stay whole and the plans combine map-side."""

import datetime

from pyspark.sql import functions as F

from mandiflow import schemas
from mandiflow.operators import dedup, ledger


def _hot_quotes(spark, n=3000):
    base = datetime.datetime(2024, 1, 1, 6, 0, 0)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        district = "Hot" if hot else f"D{i % 97}"
        date = "2024-01-01" if hot else f"2024-01-{1 + i % 28:02d}"
        rows.append(
            (f"2024010{1 + i % 5}_060000", date, district, f"{district}-Market-Yard", "Onion",
             i, 1, 2, 1, 25.0, 50.0, None if i % 7 == 0 else 0.5, base + datetime.timedelta(seconds=n - i))
        )
    return spark.createDataFrame(rows, schemas.QUOTES_RAW).repartition(8)


def test_first_per_key_with_a_hot_key(spark):
    raw = _hot_quotes(spark)
    out = dedup.dedup_first_per_key(raw)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "Window" not in plan
    hot = out.where(F.col("District") == "Hot").collect()
    assert len(hot) == 1
    earliest = raw.where(F.col("District") == "Hot").agg(F.min("landed_at")).first()[0]
    assert hot[0].landed_at == earliest
    assert out.count() == raw.select("Date", "District", "Commodity").distinct().count()


def test_batch_summary_with_a_hot_key(spark):
    raw = _hot_quotes(spark)
    empty = spark.createDataFrame([], schemas.LEDGER)
    got = {r.batch_id: r for r in ledger.batch_summary(raw, empty).collect()}
    exact = raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("Date", "District", "Commodity").alias("k")
    ).collect()
    for r in exact:
        assert (got[r.batch_id].rows, got[r.batch_id].distinct_keys, got[r.batch_id].skipped) == (r.rows, r.k, 0)
