"""A six-row golden case for the feature table, with hand-checked values."""

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from mandiflow import schemas
from mandiflow.plans.feature_table import build_feature_table

# Lookups made up for this test.
SOIL_ROWS = [
    ("Amberley", "Chalk", 120, 30, 170, 6.0, "Balanced"),
    ("Birchford", "Peat", 90, 20, 80, 5.0, "Deficient"),
    ("Claymoor", "Silt", 300, 50, 250, 8.0, "Surplus"),
]
CROP_ROWS = [
    ("Barley", "Spring", "Low", 20000, 4.0, "Medium"),
    ("Flax", "Autumn", "High", 50000, 2.5, "High"),
    ("Lentil", "Winter", "Medium", 16000, 1.0, "Low"),
]

# (District, Commodity, temperature, humidity, rainfall, modal) and the expected
# (NPK_Ratio, THI, rain x pH, price/cost, six codes).
CASES = [
    ("Amberley", "Barley", 20.0, 50.0, 3.0, 1500, 0.599970, 65.25, 18.0, 3.0, [0, 0, 0, 0, 0, 0]),
    ("Birchford", "Flax", 25.0, 40.0, None, 2000, 0.899910, 70.73, 0.0, 1.0, [1, 1, 1, 1, 1, 1]),
    ("Amberley", "Flax", 30.0, 100.0, 10.0, 4000, 0.599970, 86.0, 60.0, 2.0, [0, 1, 1, 1, 0, 1]),
    ("Dunmere", "Barley", 20.0, 50.0, 1.0, 1000, None, 65.25, None, 2.0, [3, 0, 0, 0, 3, 0]),
    ("Claymoor", "Quinoa", 20.0, 50.0, 0.0, 2200, 0.999967, 65.25, 0.0, 0.0, [2, 2, 2, 2, 2, 2]),
    ("Amberley", "Barley", None, 50.0, 3.0, None, 0.599970, None, 18.0, None, [0, 0, 0, 0, 0, 0]),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [
        ("b1", "2024-01-01", d, f"{d}-Market-Yard", c, 100, 1000, 2500, m, t, h, r, None)
        for (d, c, t, h, r, m, *_rest) in CASES
    ]
    raw = spark.createDataFrame(rows, schemas.QUOTES_RAW)
    soil = spark.createDataFrame(SOIL_ROWS, schemas.SOIL)
    crop = spark.createDataFrame(CROP_ROWS, schemas.CROP)
    return raw, soil, crop


def _approx(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-6)


def test_golden_feature_values(golden):
    raw, soil, crop = golden
    out = build_feature_table(raw, soil, crop).collect()
    assert len(out) == len(CASES)
    codes = [f"{c}_Encoded" for c in schemas.CATEGORICAL_COLUMNS]
    remaining = list(out)
    for d, c, t, h, r, m, npk, thi, rph, ptc, expected_codes in CASES:
        match = [
            o
            for o in remaining
            if o.District == d and o.Commodity == c and o.temperature == t and o.Modal_Price_Rs_Qtl == m
        ]
        assert match, (d, c)
        o = match[0]
        remaining.remove(o)
        assert _approx(o.NPK_Ratio, npk)
        assert _approx(None if o.Temp_Humidity_Index is None else round(o.Temp_Humidity_Index, 2), thi)
        assert _approx(o.Rainfall_pH_Interaction, rph)
        assert _approx(o.Price_to_Cost_Ratio, ptc)
        assert [o[k] for k in codes] == [float(x) for x in expected_codes]


def test_codes_equal_string_indexer(spark, small):
    from mandiflow import jobs

    enriched = jobs.enrich_with_lookups(spark, small)
    ours = jobs.build_feature_table(spark, small)
    for c in schemas.CATEGORICAL_COLUMNS:
        model = StringIndexer(
            inputCol=c, outputCol="__ml", handleInvalid="keep", stringOrderType="frequencyDesc"
        ).fit(enriched)
        theirs = model.transform(enriched).select(c, "__ml").distinct()
        mine = ours.select(c, F.col(f"{c}_Encoded").alias("__mine")).distinct()
        joined = theirs.join(mine, theirs[c].eqNullSafe(mine[c]))
        assert joined.where(F.col("__ml") != F.col("__mine")).count() == 0
        assert joined.count() == theirs.count()


def test_lookup_joins_are_broadcast_and_no_python_udf(spark, small):
    from mandiflow import jobs

    plan = jobs.build_feature_table(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") <= 4
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
