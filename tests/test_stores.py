"""Stores and files: mixed layouts, pruned reads, quoting. All rows are made up for the tests."""

import csv
import datetime
import glob

import pytest
from pyspark.sql import functions as F

from mandiflow import jobs, schemas
from mandiflow.operators import cleansing, dedup, prices
from mandiflow.plans import history, ingest
from mandiflow.plans.feature_table import build_feature_table
from mandiflow.sources import layouts, store
from mandiflow.sources import tables as src

LANDED = datetime.datetime(2024, 5, 2)


def _quote(batch="20240502_000000", date="2024-05-01", district="Amberley", price=1500):
    return (batch, date, district, f"{district}-Market-Yard", "Barley", 10, 1000, 2000, price, 20.0, 50.0, 1.0, LANDED)


def test_batches_of_every_layout_are_read_together(spark, tmp_path):
    batches, ledger = str(tmp_path / "batches"), str(tmp_path / "ledger")
    active = spark.createDataFrame([_quote(), _quote()], schemas.QUOTES_RAW)
    legacy = spark.createDataFrame(
        [("20240502_000000", "2024-05-01", "Birchford", "Birchford-Market-Yard", "Flax", "1,250.5", "NR", 21.0, 40.0, 0.0)],
        schemas.QUOTES_LEGACY,
    )
    pending = spark.createDataFrame([("2024-05-01", "Wessex", "Claymoor", "Flax")], "Date string, State string, District string, Commodity string")
    pages = spark.createDataFrame([], schemas.PRICE_PAGES)
    responses = spark.createDataFrame([], schemas.WEATHER_RESPONSES)
    for _ in range(2):
        layouts.land_batches(active, batches, "active")
        layouts.land_batches(legacy, batches, "legacy")
    ingest.ingest_from_payloads(spark, pending, pages, responses, ledger, batches, "20240502_000000")
    rows = layouts.read_batches(spark, batches)
    got = sorted((r["layout"], r["District"], r["Modal_Price_Rs_Qtl"]) for r in rows.collect())
    assert got == [("active", "Amberley", 1500.0), ("active", "Amberley", 1500.0), ("legacy", "Birchford", 1250.5), ("scraped", "Claymoor", None)]
    # The request without a page is logged as done.
    assert [r["district"] for r in store.read_ledger(spark, ledger).collect()] == ["Claymoor"]
    soil, crop = spark.createDataFrame([], schemas.SOIL), spark.createDataFrame([], schemas.CROP)
    assert build_feature_table(rows, soil, crop, schema=schemas.FEATURE_TABLE_WIDE).count() == 4


def test_an_empty_mixed_store_is_typed(spark, tmp_path):
    assert layouts.read_batches(spark, str(tmp_path / "none")).columns == ["layout", *schemas.RAW_COLUMNS]


def test_latest_batch_reads_one_partition(spark, tmp_path):
    path = str(tmp_path / "batches")
    store.land_raw_batches(spark.createDataFrame([_quote("20240501_000000"), _quote("20240502_000000")], schemas.QUOTES_RAW), path)
    newest = store.latest_batch(store.read_batch_store(spark, path))
    assert [r["batch_id"] for r in newest.collect()] == ["20240502_000000"]
    scan = newest._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_id" in scan
    assert len(newest.inputFiles()) == 2 and "20240502_000000)" in scan


def test_labels_with_quotes_follow_the_csv_convention(spark, tmp_path):
    labels = ['the "old" yard', "", None, 'a,"b"', " spaced ", "back\\"]
    rows = [("Amberley", label, 1, 2, 3, 6.5, str(i)) for i, label in enumerate(labels)]
    path = str(tmp_path / "soil")
    store.write_lookup_csv(spark.createDataFrame(rows, schemas.SOIL), path)
    back = store.read_csv_table(spark, path, schemas.SOIL).orderBy("Nutrient_Balance")
    assert [r["Soil_Type"] for r in back.collect()] == labels
    read = {}
    for name in glob.glob(f"{path}/*.csv"):
        with open(name, newline="") as lines:
            read |= {r["Nutrient_Balance"]: r["Soil_Type"] for r in csv.DictReader(lines)}
    assert [read[str(i)] for i in range(len(labels))] == [label or "" for label in labels]


def test_lookup_files_that_exist_can_be_left_alone(spark, small, tmp_path):
    out = str(tmp_path / "lookups")
    store.write_lookup_csv(spark.createDataFrame([("Amberley", "Chalk", 1, 2, 3, 6.5, "Balanced")], schemas.SOIL), f"{out}/soil.csv")
    kept = {r["lookup"]: r["n_rows"] for r in jobs.write_lookup_files(spark, small, if_absent=True, out=out).collect()}
    assert kept["soil"] == 1 and kept["crop"] > 1


def test_only_the_wrong_price_is_a_jump(spark):
    series = [("2024-05-01", 1500), ("2024-05-02", 150000), ("2024-05-03", 1510), ("2024-05-04", 1490)]
    df = spark.createDataFrame([_quote(date=d, price=p) for d, p in series], schemas.QUOTES_RAW)
    assert [r["Date"] for r in prices.modal_price_change(df).where("jump").collect()] == ["2024-05-02"]


def test_price_outliers_need_three_recent_prices(spark):
    series = [("2024-01-01", 100), ("2024-05-01", 100), ("2024-05-02", 900), ("2024-05-03", 110), ("2024-05-04", 600), ("2024-02-30", 9000)]
    rows = [_quote(date=d, price=p) for d, p in series]
    out = prices.price_outliers(spark.createDataFrame(rows + rows, schemas.QUOTES_RAW))
    got = {(r["Date"], r["n_recent"], r["recent_median"], r["outlier"]) for r in out.collect()}
    assert got == {
        ("2024-01-01", 0, None, False),
        ("2024-05-01", 0, None, False),
        ("2024-05-02", 1, 100.0, False),
        ("2024-05-03", 2, 500.0, False),
        ("2024-05-04", 3, 110.0, True),
        ("2024-02-30", 0, None, False),
    }
    assert out.count() == 2 * len(rows)


def test_a_run_that_must_land_rows_fails_without_any(spark, tmp_path):
    none = spark.createDataFrame([], schemas.QUOTES_RAW)
    scope = spark.createDataFrame([("Wessex", "Amberley", "Barley", True, 1)], schemas.SCOPE_TARGETS)
    with pytest.raises(ingest.EmptyRunError):
        ingest.ingest_new_quotes(spark, none, scope, str(tmp_path / "ledger"), str(tmp_path / "batches"), "20240502_000000", require_rows=True)


def test_distinct_keys_of_a_large_batch_are_close(spark):
    keys = spark.range(60_000).select(F.lit("b").alias("batch_id"), F.col("id").cast("string").alias("Date"), F.lit("d").alias("District"), F.lit("c").alias("Commodity"))
    from mandiflow.operators.approx import approx_distinct_keys_per_batch

    assert abs(approx_distinct_keys_per_batch(keys.unionAll(keys)).first()["approx_keys"] / 60_000 - 1) < 0.05


def test_range_of_values_reaches_the_scan(spark, small, tmp_root):
    path = f"{tmp_root}/ledger_in_day_order"
    store.create_ledger_if_absent(spark, path, src.ingest_log(spark, small))
    days = spark.createDataFrame([("2024-01-02",), ("2024-01-01",), (None,)], "day string")
    few = store.in_range_of(store.read_ledger(spark, path), "date_scraped", days)
    shown = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = few._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.maxMetadataStringLength", shown)
    assert "GreaterThanOrEqual(date_scraped,2024-01-01)" in plan and "LessThanOrEqual(date_scraped,2024-01-02)" in plan
    assert few.count() == src.ingest_log(spark, small).where("date_scraped IN ('2024-01-01', '2024-01-02')").count()
    assert store.in_range_of(few, "date_scraped", days.limit(0)).count() == 0


def test_merging_into_the_history_writes_the_history_alone(spark, tmp_path):
    """The merge reads the days that it replaces, without a copy of all rows beside them."""
    raw = spark.createDataFrame([_quote(), _quote("20240503_000000", price=1600), _quote(date="2024-04-30")], schemas.QUOTES_RAW)
    soil, crop = spark.createDataFrame([], schemas.SOIL), spark.createDataFrame([], schemas.CROP)
    rows = store.staged(history.backfill_all_batches(raw, soil, crop), str(tmp_path / "rows"))
    path, kept = str(tmp_path / "history"), f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/rdd-*"
    before = set(glob.glob(kept))
    for part in (rows.where("batch_id < '20240503'"), rows, rows):
        history.merge_into_history(spark, path, part)
    assert set(glob.glob(kept)) <= before
    got = history.read_history(spark, path, rows.schema).select("Date", "batch_id", "Modal_Price_Rs_Qtl").collect()
    assert sorted(map(tuple, got)) == [("2024-04-30", "20240502_000000", 1500), ("2024-05-01", "20240503_000000", 1600)]


def test_repeated_rows_are_found_by_their_hashes_first(spark):
    """Whole rows are grouped only after a join has left those whose hash occurs again."""
    rows = [_quote(), _quote(), _quote(price=None), _quote(price=None), _quote(price=None), _quote(district="Birchford")]
    found = dedup.exact_duplicate_rows(spark.createDataFrame(rows, schemas.QUOTES_RAW))
    assert sorted((r["n_copies"], r["Modal_Price_Rs_Qtl"]) for r in found.collect()) == [(2, 1500), (3, None)]
    assert "LeftSemi" in found._jdf.queryExecution().executedPlan().toString()


def test_only_quotes_without_weather_are_joined_with_readings(spark):
    """A complete quote passes by the join, so two readings of its day do not double it."""
    lacking = (*_quote(district="Birchford")[:9], None, 50.0, None, LANDED)
    quotes = spark.createDataFrame([_quote(), lacking], schemas.QUOTES_RAW)
    columns = "Date string, District string, temperature double, humidity double, rainfall double"
    readings = [("2024-05-01", "Amberley", 1.0, 1.0, 1.0)] * 2 + [("2024-05-01", "Birchford", 30.0, 60.0, 2.0)]
    filled = cleansing.fill_weather(quotes, spark.createDataFrame(readings, columns))
    got = sorted((r["District"], r["temperature"], r["humidity"], r["rainfall"]) for r in filled.collect())
    assert got == [("Amberley", 20.0, 50.0, 1.0), ("Birchford", 30.0, 50.0, 2.0)]


def test_rules_and_medians_run_compiled(spark):
    """No rule runs inside a lambda, and no window counts every price in a map."""
    checked = cleansing.check_quotes(spark.createDataFrame([_quote(date=f"2024-05-0{d}", price=p) for d, p in enumerate([1100, 1200, 1500, 1900, 9000], 1)], schemas.QUOTES_RAW))
    got = [(r["n_recent"], r["recent_median"], r["reasons"]) for r in checked.orderBy("Date").collect()]
    assert got == [(0, None, []), (1, 1100.0, []), (2, 1150.0, []), (3, 1200.0, []), (4, 1350.0, ["modal_outside_range"])]
    plan = checked._jdf.queryExecution().executedPlan().toString()
    assert "lambda" not in plan and "percentile" not in plan
