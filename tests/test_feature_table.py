
from mandiflow import jobs, schemas
from mandiflow.plans import feature_table as ft
from tests.helpers import assert_same_rows, types_of


def test_feature_table_matches_reference_sql(spark, small):
    df = jobs.build_feature_table(spark, small)
    assert types_of(df.schema) == types_of(schemas.FEATURE_TABLE)
    assert_same_rows(df, ft.FEATURE_TABLE_SQL, small)


def _scan_columns(df, table):
    plan = df._jdf.queryExecution().executedPlan().toString()
    heads = [line for line in plan.splitlines() if "FileScan parquet" in line and f"/{table}.parquet" in line]
    assert heads, plan
    return heads


def test_scans_read_only_needed_columns(spark, small):
    agro = jobs.agronomic_features(spark, small)
    for line in _scan_columns(agro, "quotes_raw"):
        assert "Arrival_Quantity_Qtl" not in line and "landed_at" not in line
    scope_rows = jobs.new_rows_vs_ledger(spark, small)
    for line in _scan_columns(scope_rows, "ingest_log"):
        assert "apmc" not in line.split("ReadSchema")[-1]


def test_repeated_lookup_keys_fail_or_warn(spark, small):
    import pytest

    from mandiflow.operators import quality
    from mandiflow.sources import tables as src

    soil, crop = src.soil_lookup(spark, small), src.crop_metadata(spark, small)
    report = quality.check_lookup_keys(soil, crop)
    n = quality.warn_on_repeated_keys(report)
    assert n == report.count()
    if n:
        with pytest.raises(ValueError):
            quality.check_lookup_keys(soil, crop, fail=True)
    clean = quality.check_lookup_keys(soil.dropDuplicates(["District"]), crop.dropDuplicates(["Commodity"]), fail=True)
    assert clean.count() == 0
