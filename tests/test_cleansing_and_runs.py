"""Cleansing rules, weekly report, price model, run restarts and harvested pages.

All quotes, lookup rows and pages here are made up for the tests.
"""

import datetime
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from mandiflow import jobs, schemas
from mandiflow.operators import cleansing, market_weeks
from mandiflow.plans import harvest, history, price_model, revisions, run_history
from mandiflow.sources import store
from mandiflow.sources import tables as src
from tests.helpers import duck


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_settled_lookup_keeps_what_all_rows_agree_on(spark):
    rows = [("A", "Clay", 1, 2, 3, 6.5, None), ("A", "Clay", 1, 2, 3, 6.5, None), ("B", "Loam", 1, None, 3, None, "Low")]
    rows += [("B", "Sand", 1, 5, 3, None, "Low"), ("C", None, None, None, None, None, None)]
    out = _rows(cleansing.settle_lookup(spark.createDataFrame(rows, schemas.SOIL), "District"))
    assert out == [("A", "Clay", 1, 2, 3, 6.5, None), ("B", None, 1, 5, 3, None, "Low"), ("C", *[None] * 6)]


def test_latest_quote_and_missing_weather(spark):
    at = datetime.datetime(2024, 1, 2)

    def quote(batch, hour, arrival, rain):
        return (batch, "2024-01-01", "A", "A-Yard", "Onion", arrival, 1, 3, 2, None, 50.0, rain, at + datetime.timedelta(hours=hour))

    rows = [quote("1", 9, 10, 1.0), quote("2", 1, 7, None), quote("2", 1, 8, None), quote("2", 1, None, 4.0), quote("2", 0, 99, 1.0)]
    kept = cleansing.latest_quote(spark.createDataFrame(rows, schemas.QUOTES_RAW))
    readings = spark.createDataFrame([("2024-01-01", "A", 20.0, 60.0, 0.5)], "Date string, District string, temperature double, humidity double, rainfall double")
    (row,) = cleansing.fill_weather(kept, readings).collect()
    assert (row.batch_id, row.Arrival_Quantity_Qtl, row.temperature, row.humidity, row.rainfall) == ("2", 8, 20.0, 50.0, 0.5)


def test_repeated_input_rows_change_no_cleansed_feature(spark, small, tmp_path):
    """Some quotes and all lookup rows twice: the table stays the same."""
    for name in ("quotes_raw", "weather_responses", "soil_lookup", "crop_metadata"):
        df = src.read_table(spark, small, name)
        if name != "weather_responses":
            df = df.unionByName(df.where(F.lit(True) if name != "quotes_raw" else F.col("Arrival_Quantity_Qtl") % 3 == 0))
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    once, twice = jobs.cleansed_feature_table(spark, small), jobs.cleansed_feature_table(spark, str(tmp_path))
    assert once.count() > 0 and once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_weekly_ratio_skips_no_week(spark):
    def quote(date, market, arrival, price):
        return (date, "A", market, "Onion", arrival, price - 1, price + 1, price)

    rows = [quote("2024-01-01", "m", 1, 100), quote("2024-01-07", "n", 3, 200), quote("2024-01-08", "m", 2, 350)]
    rows += [quote("2024-01-22", "m", 2, 700), quote("2024-01-29", "m", 2, 350), quote("2024-12-30", "m", 1, 10), quote("2025-01-06", "m", 1, 20)]
    df = spark.createDataFrame(rows, "Date string, District string, APMC_Name string, Commodity string, Arrival_Quantity_Qtl long, Min_Price_Rs_Qtl long, Max_Price_Rs_Qtl long, Modal_Price_Rs_Qtl long")
    out = {str(r.week_start): r for r in market_weeks.weekly_market_report(df).collect()}
    first = out["2024-01-01"]
    assert (first.n_markets, first.total_arrival_qtl, first.mean_price, first.min_price, first.max_price) == (2, 4, 175.0, 99, 201)
    ratios = {week: r.price_ratio for week, r in out.items()}
    # The week of 15 January has no row, so the one after it has nothing to compare with.
    assert ratios == {"2024-01-01": None, "2024-01-08": 2.0, "2024-01-22": None, "2024-01-29": 0.5, "2024-12-30": None, "2025-01-06": 2.0}


def test_price_model_beats_the_median_and_ignores_later_rows(spark, small, tmp_path):
    features = jobs.cleansed_feature_table(spark, small)
    split = price_model.DEFAULT_SPLIT_DATE
    predictions = price_model.train_price_model(spark, features, f"{tmp_path}/a")
    errors = spark.read.parquet(f"{tmp_path}/a/errors").first()
    assert errors.model_error <= 0.9 * errors.median_error
    assert predictions.count() == features.where(F.col("Date") >= split).count()
    # Later rows with other prices and labels leave every prediction as it was.
    later = F.col("Date") >= split
    changed = features.withColumn("Modal_Price_Rs_Qtl", F.when(later, F.lit(7)).otherwise(F.col("Modal_Price_Rs_Qtl")))
    changed = changed.unionByName(changed.where(later).limit(5).withColumns({"Commodity": F.lit("New"), "District": F.lit(None).cast("string")}))
    again = price_model.train_price_model(spark, changed, f"{tmp_path}/b")
    before = {tuple(r[:4]): r.predicted_price for r in predictions.collect()}
    after = {tuple(r[:4]): r.predicted_price for r in again.collect()}
    assert all(after[k] == pytest.approx(v) for k, v in before.items())
    assert all(v is not None and 0 < v < float("inf") for v in after.values()) and len(after) > len(before)
    assert PipelineModel.load(f"{tmp_path}/a/model").stages


def test_late_quotes_add_revisions_and_change_none(spark, tmp_path):
    def quote(landed, market, arrival, price):
        at = datetime.datetime.fromisoformat(landed).replace(tzinfo=datetime.timezone.utc)
        return (landed, "2024-01-03", "a ", market, "Onion", arrival, price, price, price, None, None, None, at)

    soil = spark.createDataFrame([("A", *[None] * 6)], schemas.SOIL)
    crop = spark.createDataFrame([("Onion",)], "Commodity string")
    early = [quote("2024-01-03", "m", 2, 100), quote("2024-01-04", "m", 1, 100)]
    # Landed on a Sunday, so it counts from the next one; then a repeat that changes nothing, and a correction.
    late = [quote("2024-01-14", "n", 3, 200), quote("2024-01-25", "n", 3, 200), quote("2024-02-01", "m", 1, 275)]

    def publish(rows):
        found = revisions.weekly_revisions(spark.createDataFrame(rows, schemas.QUOTES_RAW), soil, crop)
        table = revisions.publish_revisions(spark, found, f"{tmp_path}/history").orderBy("revision").collect()
        return [(r.District, r.revision, str(r.published_on), r.n_quotes, r.turnover_rs, r.mean_price, r.change_ratio) for r in table]

    first = ("A", 0, "2024-01-14", 1, 100, 100.0, None)
    assert publish(early) == [first]
    both = [first, ("A", 1, "2024-01-21", 2, 700, 175.0, 1.75), ("A", 2, "2024-02-04", 2, 875, 218.75, 1.25)]
    assert publish(early + late) == both
    assert publish(early + late) == both


class Stopped(Exception):
    pass


def _tables(spark, root):
    return [
        _rows(store.read_batch_store(spark, f"{root}/batches")),
        _rows(store.read_ledger(spark, f"{root}/ledger")),
        _rows(store.read_or_empty(spark, f"{root}/published", run_history.HISTORY)),
        _rows(history.read_history(spark, f"{root}/history", run_history.HISTORY)),
    ]


def test_stopped_runs_restart_to_the_same_tables(spark, small, tmp_path, monkeypatch):
    raw = src.quotes_raw(spark, small)
    stamps = sorted(r[0] for r in raw.select("batch_id").distinct().collect())[:8]
    raw = raw.where(F.col("batch_id").isin(stamps)).cache()
    early = raw.where(F.col("batch_id") < stamps[4])
    others = [src.scope_targets(spark, small), src.soil_lookup(spark, small), src.crop_metadata(spark, small)]
    run_history.run_pending(spark, raw, *others, f"{tmp_path}/whole")
    expected = _tables(spark, f"{tmp_path}/whole")
    assert all(expected)
    run_history.run_pending(spark, raw, *others, f"{tmp_path}/whole")
    assert _tables(spark, f"{tmp_path}/whole") == expected

    steps = [(store, "land_raw_batches"), (store, "repair_ledger"), (history, "write_per_batch"), (history, "merge_into_history")]
    for module, name in steps:
        root, step = f"{tmp_path}/{name}", getattr(module, name)

        def stop_after(*args, step=step):
            step(*args)
            raise Stopped

        run_history.run_pending(spark, early, *others, root)
        with monkeypatch.context() as patch:
            patch.setattr(module, name, stop_after)
            with pytest.raises(Stopped):
                run_history.run_pending(spark, raw, *others, root)
        run_history.run_pending(spark, raw, *others, root)
        assert _tables(spark, root) == expected, name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_harvested_rows_match_reference_sql(spark, data_dir, folder, tmp_path):
    root = os.path.join(data_dir, folder)
    jobs.extract_table_rows(spark, root).write.parquet(f"{tmp_path}/rows")
    jobs.classify_price_pages(spark, root).write.parquet(f"{tmp_path}/status")
    jobs.harvest_page_tables(spark, root).write.parquet(f"{tmp_path}/got")
    con = duck(root)
    for view, path in [("page_rows", "rows"), ("page_status", "status"), ("got", "got")]:
        con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{tmp_path}/{path}/*.parquet')")
    columns = ", ".join(schemas.QUOTES_HARVESTED.fieldNames())
    expected, got = f"SELECT {columns} FROM ({harvest.HARVESTED_SQL})", f"SELECT {columns} FROM got"
    assert con.execute("SELECT count(*) FROM got").fetchone()[0] > 0
    assert con.execute(f"({expected}) EXCEPT ALL ({got})").fetchmany(3) == []
    assert con.execute(f"({got}) EXCEPT ALL ({expected})").fetchmany(3) == []


def test_harvest_counts_short_rows_and_replaces_a_run(spark, tmp_path, caplog):
    def row(*cells):
        return "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"

    whole = row(1, "Yard", "x", "1,200", "1,000", "1,500.5", "NR", "05 Jan 2024", "A")
    odd = row(2, "Yard", "x", "", "", "", "", "5 Jan 2024", "A")
    html = f"<table><tbody>{whole}{whole}{odd}{row(1, 2)}</tbody></table>"
    day = datetime.datetime(2024, 1, 6, 10, 0, 0, 900000)
    pages = [(1, "2024-01-06", "A", "Onion", day, html), (2, "2024-01-06", "B", "Onion", day.replace(hour=23), "<p>nothing</p>")]
    pages = spark.createDataFrame(pages, schemas.PRICE_PAGES)
    weather = spark.createDataFrame([], schemas.WEATHER_RESPONSES)
    for _ in range(2):
        landed = harvest.harvest_page_tables(spark, pages, weather, f"{tmp_path}/batches")
    assert "2024" not in caplog.text and "1 of 4 table rows have too few cells" in caplog.text
    rows = sorted(landed.collect(), key=lambda r: r.row_pos)
    assert [r.Date for r in rows] == ["2024-01-05", "2024-01-05", None]
    assert {r.batch_id for r in rows} == {"20240106_230000"}
    assert rows[0][7:11] == (None, 1000.0, 1500.5, 1200.0)
