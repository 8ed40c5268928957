"""Run properties: repeats add nothing, restarts lose and repeat nothing."""

import datetime
import os
import uuid

from pyspark.sql import functions as F

from mandiflow import schemas
from mandiflow.operators import ledger as ledger_ops
from mandiflow.plans import history, ingest, publish
from mandiflow.sources import store
from mandiflow.sources import tables as src
from mandiflow.streaming import quotes as sq


def _fresh(tmp_root, name):
    path = os.path.join(tmp_root, f"{name}-{uuid.uuid4().hex}")
    os.makedirs(path)
    return path


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_second_ingest_adds_nothing_and_retry_is_stable(spark, small, tmp_root):
    base = _fresh(tmp_root, "ingest")
    led, batches = f"{base}/ledger", f"{base}/batches"
    raw, scope = src.quotes_raw(spark, small), src.scope_targets(spark, small)
    store.create_ledger_if_absent(spark, led, src.ingest_log(spark, small))
    first = _rows(ingest.ingest_new_quotes(spark, raw, scope, led, batches, "20990101_000000"))
    ledger_after = store.read_ledger(spark, led).count()
    landed_after = store.read_batch_store(spark, batches).count()
    # Retrying the same run returns the same rows and changes no store.
    again = _rows(ingest.ingest_new_quotes(spark, raw, scope, led, batches, "20990101_000000"))
    assert again == first and len(first) > 0
    assert store.read_ledger(spark, led).count() == ledger_after
    assert store.read_batch_store(spark, batches).count() == landed_after == len(first)
    # A later run finds nothing new.
    later = ingest.ingest_new_quotes(spark, raw, scope, led, batches, "20990102_000000")
    assert later.count() == 0
    assert store.read_ledger(spark, led).count() == ledger_after
    led_rows = store.read_ledger(spark, led).select(*schemas.LEDGER_COLUMNS)
    assert led_rows.count() == led_rows.distinct().count()


def test_stop_between_landing_and_logging_is_repaired(spark, small, tmp_root):
    base = _fresh(tmp_root, "repair")
    led, batches = f"{base}/ledger", f"{base}/batches"
    raw = src.quotes_raw(spark, small)
    store.create_ledger_if_absent(spark, led, src.ingest_log(spark, small))
    # The run landed its batch but stopped before logging it.
    store.land_raw_batches(store.latest_batch(raw), batches)
    landed = store.read_batch_store(spark, batches)
    repaired = ledger_ops.rebuild_ledger(landed, store.read_ledger(spark, led))
    store.replace_table(repaired, led)
    again = ledger_ops.rebuild_ledger(landed, store.read_ledger(spark, led))
    assert _rows(again) == _rows(store.read_ledger(spark, led))
    assert ledger_ops.new_ledger_rows(landed, store.read_ledger(spark, led)).count() == 0


def test_relanding_a_batch_replaces_it(spark, small, tmp_root):
    path = _fresh(tmp_root, "land")
    raw = src.quotes_raw(spark, small)
    store.land_raw_batches(raw, path)
    store.land_raw_batches(store.latest_batch(raw), path)
    store.land_raw_batches(raw.where(F.lit(False)), path)
    assert _rows(store.read_batch_store(spark, path)) == _rows(raw)


def test_weekly_run_is_safe_to_repeat(spark, small, tmp_root):
    base = _fresh(tmp_root, "weekly")
    raw, scope = src.quotes_raw(spark, small), src.scope_targets(spark, small)
    soil, crop = src.soil_lookup(spark, small), src.crop_metadata(spark, small)
    led = f"{base}/ledger"
    store.create_ledger_if_absent(spark, led, src.ingest_log(spark, small).limit(0))
    run = raw.agg(F.max("batch_id")).first()[0]
    args = (spark, raw, scope, soil, crop, led, f"{base}/batches", f"{base}/out", run)
    first = _rows(publish.weekly_run(*args))
    n_ledger = store.read_ledger(spark, led).count()
    second = _rows(publish.weekly_run(*args))
    assert first == second and len(first) > 0
    assert store.read_ledger(spark, led).count() == n_ledger
    csv = store.read_csv_table(spark, store.analyst_csv_path(f"{base}/out", run), schemas.FEATURE_TABLE)
    assert csv.count() == len(first)


def test_history_merge_is_idempotent_and_order_free(spark, small, tmp_root):
    raw = src.quotes_raw(spark, small)
    soil, crop = src.soil_lookup(spark, small), src.crop_metadata(spark, small)
    feats = history.backfill_all_batches(raw, soil, crop)
    a, b = f"{_fresh(tmp_root, 'hist')}/h", f"{_fresh(tmp_root, 'hist')}/h"
    history.merge_into_history(spark, a, feats)
    once = _rows(history.read_history(spark, a, feats.schema))
    history.merge_into_history(spark, a, feats)
    assert _rows(history.read_history(spark, a, feats.schema)) == once
    stamps = sorted(r[0] for r in raw.select("batch_id").distinct().collect())
    cut = stamps[len(stamps) // 2]
    history.merge_into_history(spark, b, feats.where(F.col("batch_id") < cut))
    history.merge_into_history(spark, b, feats.where(F.col("batch_id") >= cut))
    assert _rows(history.read_history(spark, b, feats.schema)) == once
    keys = history.read_history(spark, a, feats.schema).select(*history.HISTORY_KEY)
    assert keys.count() == keys.distinct().count()


def _land_in_two_parts(spark, small, path):
    raw = src.quotes_raw(spark, small)
    stamps = sorted(r[0] for r in raw.select("batch_id").distinct().collect())
    cut = stamps[len(stamps) // 2]
    store.land_raw_batches(raw.where(F.col("batch_id") < cut), path)
    return raw, lambda: store.land_raw_batches(raw.where(F.col("batch_id") >= cut), path)


def test_stream_ingest_once_survives_restart(spark, small, tmp_root):
    base = _fresh(tmp_root, "stream")
    raw, land_rest = _land_in_two_parts(spark, small, f"{base}/batches")
    args = (spark, f"{base}/batches", f"{base}/out", f"{base}/ck")
    sq.stream_ingest_once(*args, max_files_per_trigger=50).awaitTermination()
    land_rest()
    sq.stream_ingest_once(*args, max_files_per_trigger=50).awaitTermination()
    out = sq.read_ingested(spark, f"{base}/out")
    keys = out.select("Date", "District", "Commodity")
    assert keys.count() == keys.distinct().count() == raw.select("Date", "District", "Commodity").distinct().count()


def test_stream_ledger_and_counts_survive_restart(spark, small, tmp_root):
    base = _fresh(tmp_root, "stream2")
    raw, land_rest = _land_in_two_parts(spark, small, f"{base}/batches")
    led = f"{base}/ledger"
    initial = src.ingest_log(spark, small)
    store.create_ledger_if_absent(spark, led, initial)
    for _ in range(2):
        sq.stream_ledger_upsert(spark, f"{base}/batches", led, f"{base}/ck1", 250).awaitTermination()
        sq.stream_batch_summary(
            spark, f"{base}/batches", f"{base}/partials", f"{base}/summary", f"{base}/ck2", 250
        ).awaitTermination()
        land_rest()
    expected = ledger_ops.rebuild_ledger(raw, initial)
    got = spark.read.schema(schemas.LEDGER).parquet(led)
    assert _rows(got) == _rows(expected)
    summary = spark.read.parquet(f"{base}/summary").select("batch_id", "rows", "distinct_keys")
    exact = raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("Date", "District", "Commodity").alias("distinct_keys")
    )
    assert _rows(summary) == _rows(exact)


def test_late_rows_are_quarantined(spark, tmp_root):
    base = _fresh(tmp_root, "late")
    ts = datetime.datetime(2024, 6, 1)

    def row(batch, date, district):
        return (batch, date, district, f"{district}-Market-Yard", "Onion", 1, 1, 2, 1, 1.0, 1.0, 0.0, ts)

    early = [row("20240601_000000", "2024-06-01", "A"), row("20240601_000000", "2024-06-01", "A")]
    late = [row("20240602_000000", "2024-03-01", "B"), row("20240602_000000", "2024-05-20", "C")]
    store.land_raw_batches(spark.createDataFrame(early, schemas.QUOTES_RAW), f"{base}/batches")
    args = (spark, f"{base}/batches", f"{base}/out", f"{base}/q", f"{base}/ck")
    sq.stream_late_row_quarantine(*args).awaitTermination()
    store.land_raw_batches(spark.createDataFrame(late, schemas.QUOTES_RAW), f"{base}/batches")
    sq.stream_late_row_quarantine(*args).awaitTermination()
    out = spark.read.parquet(f"{base}/out").select("District").collect()
    quarantined = spark.read.parquet(f"{base}/q").select("District").collect()
    assert sorted(r[0] for r in out) == ["A", "C"]
    assert [r[0] for r in quarantined] == ["B"]


def test_lookup_csv_round_trip_is_exact(spark, small, tmp_root):
    base = _fresh(tmp_root, "lookups")
    for df, schema in [(src.soil_lookup(spark, small), schemas.SOIL), (src.crop_metadata(spark, small), schemas.CROP)]:
        path = f"{base}/{uuid.uuid4().hex}.csv"
        store.write_lookup_csv(df, path)
        back = store.read_csv_table(spark, path, schema)
        assert _rows(back) == _rows(df)
        # If-absent mode leaves an existing file alone.
        store.write_lookup_csv(df.limit(1), path, if_absent=True)
        assert store.read_csv_table(spark, path, schema).count() == df.count()


def test_feature_parquet_rewrite_replaces(spark, small, tmp_root):
    from mandiflow.plans.feature_table import build_feature_table

    base = _fresh(tmp_root, "features")
    feats = build_feature_table(src.quotes_raw(spark, small), src.soil_lookup(spark, small), src.crop_metadata(spark, small))
    store.write_feature_parquet(feats, base, "20240101_000000")
    path = store.write_feature_parquet(feats, base, "20240101_000000")
    back = spark.read.parquet(path)
    assert back.count() == feats.count()
    assert [f.dataType.simpleString() for f in back.schema.fields] == [
        f.dataType.simpleString() for f in schemas.FEATURE_TABLE.fields
    ]


def test_validation_split_into_clean_and_quarantine(spark, small, tmp_root):
    from mandiflow.operators import quality

    base = _fresh(tmp_root, "validated")
    validated = quality.validate_raw_quotes(src.quotes_raw(spark, small))
    quality.write_validated(validated, f"{base}/clean", f"{base}/q")
    clean, held = spark.read.parquet(f"{base}/clean"), spark.read.parquet(f"{base}/q")
    assert clean.count() == validated.where("valid").count()
    assert held.where(F.size("reasons") == 0).count() == 0
    assert clean.count() + held.count() == src.quotes_raw(spark, small).count()


def test_stream_emits_every_key_with_small_micro_batches(spark, small, tmp_root):
    """Files landed out of run order by several tasks, read ten at a time."""
    base = _fresh(tmp_root, "bounded")
    raw = spark.read.parquet(f"{small}/quotes_raw.parquet")
    stamps = sorted(r[0] for r in raw.select("batch_id").distinct().collect())[::25]
    some = raw.where(F.col("batch_id").isin(stamps))
    for part in (some.where("hash(batch_id) % 2 = 0"), some.where("hash(batch_id) % 2 != 0")):
        store.land_raw_batches(part, f"{base}/batches")
        sq.stream_ingest_once(spark, f"{base}/batches", f"{base}/out", f"{base}/ck", max_files_per_trigger=10).awaitTermination()
    keys = sq.read_ingested(spark, f"{base}/out").select("Date", "District", "Commodity")
    assert keys.count() == keys.distinct().count() == some.select("Date", "District", "Commodity").distinct().count()


def test_repair_keeps_the_run_that_landed_a_key(spark, small):
    raw = spark.read.parquet(f"{small}/quotes_raw.parquet").limit(50)
    empty = spark.createDataFrame([], store.LEDGER_STORE)
    repaired = ledger_ops.rebuild_ledger(raw, empty)
    assert repaired.count() == ledger_ops.landed_keys(raw).count()
    assert repaired.where("logged_by IS NULL").count() == 0


def test_ingest_once_with_an_allowance_forgets_old_keys(spark, tmp_root):
    """Made-up quotes: a repeated key within the allowance is held back, one far behind it is dropped."""
    base = _fresh(tmp_root, "allowance")
    landed = datetime.datetime(2024, 6, 1)

    def land(batch, *days):
        rows = [(batch, day, "A", "A-Market-Yard", "Onion", 1, 1, 2, 1, 1.0, 1.0, 0.0, landed) for day in days]
        store.land_raw_batches(spark.createDataFrame(rows, schemas.QUOTES_RAW), f"{base}/batches")
        args = (spark, f"{base}/batches", f"{base}/out", f"{base}/ck")
        sq.stream_ingest_once(*args, allowance="60 days").awaitTermination()
        return sorted(r.Date for r in sq.read_ingested(spark, f"{base}/out").collect())

    assert land("20240601_000000", "2024-05-01", "2024-06-01") == ["2024-05-01", "2024-06-01"]
    assert land("20240602_000000", "2024-05-01", "2024-05-02", "2024-01-01") == ["2024-05-01", "2024-05-02", "2024-06-01"]
