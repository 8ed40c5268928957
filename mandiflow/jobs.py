"""Published queries: one function per query, taking (spark, tables_dir).

``tables_dir`` is a folder holding the source tables as ``<name>.parquet``
(quotes_raw, quotes_legacy, ingest_log, weather_responses, price_pages,
soil_lookup, crop_metadata, scope_targets, and the shared ``pages``).  Each
function returns a DataFrame; jobs that publish files write below the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow import schemas
from mandiflow.operators import (
    approx,
    dedup,
    encoding,
    enrich,
    ledger,
    legacy,
    market_weeks,
    pages,
    prices,
    quality,
    scope,
    weather,
    weather_gaps,
)
from mandiflow.plans import cleansed_features as cleansed
from mandiflow.plans import feature_table as ft
from mandiflow.plans import harvest, history, ingest, price_model, publish, revisions, run_history
from mandiflow.session import run_dir
from mandiflow.sources import layouts, store
from mandiflow.sources import tables as src
from mandiflow.streaming import payloads as stream_payloads
from mandiflow.streaming import quotes as stream_quotes

_ID = ["batch_id", "Date", "District", "APMC_Name", "Commodity"]


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return enrich.enrich_with_lookups(
        src.quotes_raw(spark, root), src.soil_lookup(spark, root), src.crop_metadata(spark, root)
    )


# ---------------------------------------------------------------- features


def enrich_with_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Every raw quote with its soil and crop attributes; three columns filled."""
    return _enriched(spark, root)


def agronomic_features(spark: SparkSession, root: str) -> DataFrame:
    """Nutrient ratio, temperature-humidity index and rainfall-pH per enriched quote."""
    df = ft.add_agronomic_features(_enriched(spark, root))
    return df.select(*_ID, "NPK_Ratio", "Temp_Humidity_Index", "Rainfall_pH_Interaction")


def profitability_features(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per hectare and price-to-cost ratio per enriched quote."""
    df = ft.add_profitability_features(_enriched(spark, root))
    return df.select(*_ID, "Revenue_Per_Ha", "Price_to_Cost_Ratio")


def fit_category_index(spark: SparkSession, root: str) -> DataFrame:
    """Label-to-code dictionary of the six categorical columns over enriched quotes."""
    return encoding.fit_category_index(_enriched(spark, root))


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The fixed 32-column ML-ready table over every raw quote."""
    return ft.build_feature_table(
        src.quotes_raw(spark, root), src.soil_lookup(spark, root), src.crop_metadata(spark, root)
    )


# ----------------------------------------------------------- scope and ledger


def filter_scope(spark: SparkSession, root: str) -> DataFrame:
    """Raw quotes of active scope pairs (exact strings)."""
    return scope.filter_scope(src.quotes_raw(spark, root), src.scope_targets(spark, root))


def label_search_scope(spark: SparkSession, root: str) -> DataFrame:
    """Scope rows chosen by substring search terms, as the legacy scraper did."""
    return scope.label_search_scope(src.scope_targets(spark, root))


def work_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every active pair on every run date of the landed batches."""
    return scope.work_grid(scope.run_dates(src.quotes_raw(spark, root)), src.scope_targets(spark, root))


def grid_new_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Work grid rows not yet in the ledger."""
    return scope.grid_new_pairs(work_grid(spark, root), src.ingest_log(spark, root))


def new_rows_vs_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Raw quotes whose (Date, District, Commodity) is not logged, whatever the market."""
    return scope.anti_join_ledger(src.quotes_raw(spark, root), src.ingest_log(spark, root))


def dedup_first_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The first landed quote per (Date, District, Commodity)."""
    return dedup.dedup_first_per_key(src.quotes_raw(spark, root))


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: rows, new rows, rows skipped as logged, distinct keys."""
    return ledger.batch_summary(src.quotes_raw(spark, root), src.ingest_log(spark, root))


def replay_runs_in_order(spark: SparkSession, root: str) -> DataFrame:
    """All batches replayed as successive extractor runs against a growing ledger."""
    return ledger.replay_runs_in_order(src.quotes_raw(spark, root), src.ingest_log(spark, root))


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Ledger keys never landed and landed keys never logged."""
    return ledger.ledger_reconciliation(src.quotes_raw(spark, root), src.ingest_log(spark, root))


def repeated_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys quoted more than once, across markets, batches or exact repeats."""
    return dedup.repeated_key_report(src.quotes_raw(spark, root))


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows landed more than once with every column equal."""
    return dedup.exact_duplicate_rows(src.quotes_raw(spark, root))


# ----------------------------------------------------------------- quality


def validate_raw_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Every raw quote with ``valid`` and the sorted names of the rules it breaks.

    Valid rows are written to a clean table and the rest, with reasons, to a
    quarantine table; the result is both tables read back.
    """
    base = run_dir(spark, "validated")
    clean, quarantine = f"{base}/clean", f"{base}/quarantine"
    quality.write_validated(quality.validate_raw_quotes(src.quotes_raw(spark, root)), clean, quarantine)
    kept = spark.read.schema(schemas.QUOTES_RAW).parquet(clean).select(
        *schemas.RAW_COLUMNS, F.lit(True).alias("valid"), F.array().cast("array<string>").alias("reasons")
    )
    held = spark.read.parquet(quarantine).select(*schemas.RAW_COLUMNS, "valid", "reasons")
    return kept.unionByName(held)


def check_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    """Lookup keys held by more than one row; each is also logged as a warning."""
    report = quality.check_lookup_keys(src.soil_lookup(spark, root), src.crop_metadata(spark, root))
    quality.warn_on_repeated_keys(report)
    return report


def unmatched_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    """Quote districts and commodities with no lookup row."""
    return quality.unmatched_lookup_keys(
        src.quotes_raw(spark, root), src.soil_lookup(spark, root), src.crop_metadata(spark, root)
    )


def label_variant_report(spark: SparkSession, root: str) -> DataFrame:
    """Quote spellings equal to a lookup label only up to case, spacing or Unicode form."""
    return quality.label_variant_report(
        src.quotes_raw(spark, root), src.soil_lookup(spark, root), src.crop_metadata(spark, root)
    )


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: how many quotes arrived after their market day, and how late."""
    return quality.late_rows_report(src.quotes_raw(spark, root))


# ----------------------------------------------------------------- legacy


def harmonize_legacy_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Legacy 9-column rows in the active layout, text numbers parsed."""
    return legacy.harmonize_legacy_layout(src.quotes_legacy(spark, root))


# ----------------------------------------------------------------- weather


def decode_primary_weather(spark: SparkSession, root: str) -> DataFrame:
    """Readings of the stored primary-provider responses."""
    return weather.decode_primary_weather(src.weather_responses(spark, root))


def decode_legacy_weather(spark: SparkSession, root: str) -> DataFrame:
    """Readings of the stored legacy-provider responses, with field defaults."""
    return weather.decode_legacy_weather(src.weather_responses(spark, root))


def weather_with_status(spark: SparkSession, root: str) -> DataFrame:
    """Every stored response with its outcome and reading (no fallback)."""
    return weather.weather_with_status(src.weather_responses(spark, root))


def weather_reading_per_key(spark: SparkSession, root: str) -> DataFrame:
    """One usable reading per (Date, District)."""
    return weather.weather_reading_per_key(src.weather_responses(spark, root))


def weather_request_keys(spark: SparkSession, root: str) -> DataFrame:
    """Location queries still to send, per pending (Date, District) and provider."""
    return weather.weather_request_keys(grid_new_pairs(spark, root))


def weather_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Responses per provider and outcome."""
    return weather.weather_status_summary(weather_with_status(spark, root))


# ----------------------------------------------------------------- pages


def extract_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """Body rows and cleaned cells of each stored price page's first table."""
    return pages.extract_table_rows(src.price_pages(spark, root))


def classify_price_pages(spark: SparkSession, root: str) -> DataFrame:
    """Status of each stored price page."""
    return pages.classify_price_pages(src.price_pages(spark, root))


def extract_market_quote(spark: SparkSession, root: str) -> DataFrame:
    """Modal price and arrival texts of each page's first body row."""
    return pages.extract_market_quote(src.price_pages(spark, root)).drop("fetched_at")


def grid_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """Every pending request with its latest page's quote texts, or 'no_page'."""
    quotes = pages.extract_market_quote(src.price_pages(spark, root))
    return pages.grid_placeholders(grid_new_pairs(spark, root), quotes)


def classify_shared_pages(spark: SparkSession, root: str) -> DataFrame:
    """Price-page status rules over the shared raw web pages."""
    return pages.classify_shared_pages(src.shared_pages(spark, root))


def page_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pages per district and status."""
    return pages.page_status_summary(classify_price_pages(spark, root))


# --------------------------------------------------- publishing and stores


# Stamp that names the outputs of the published-table queries below; a
# scheduler passes the real run time instead.
DEFAULT_RUN_TS = "20260101_000000"


def scan_latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest landed batch; empty and typed when nothing landed."""
    return store.latest_batch(src.quotes_raw(spark, root))


def land_raw_batches(spark: SparkSession, root: str) -> DataFrame:
    """Land every batch into a batch-partitioned store (twice: re-landing replaces), read back."""
    path = run_dir(spark, "raw_batches")
    raw = src.quotes_raw(spark, root)
    store.land_raw_batches(raw, path)
    store.land_raw_batches(store.latest_batch(raw), path)
    return store.read_batch_store(spark, path)


def write_feature_parquet(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The feature table written under a run-stamped Parquet path (replacing it), read back."""
    out = run_dir(spark, "features")
    path = store.write_feature_parquet(build_feature_table(spark, root), out, run_ts)
    return spark.read.schema(schemas.FEATURE_TABLE).parquet(path)


def analyst_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The feature table as header CSV in contract order, one worksheet per file at most, read back."""
    path = store.write_analyst_csv(build_feature_table(spark, root), run_dir(spark, "analyst_csv"))
    return store.read_csv_table(spark, path, schemas.FEATURE_TABLE)


def write_lookup_files(spark: SparkSession, root: str, if_absent: bool = False, out: str | None = None) -> DataFrame:
    """Soil and crop lookups published as header CSV below ``out``; rows read back per lookup.

    With ``if_absent`` a lookup that is already there is left as it is.
    """
    out = out or run_dir(spark, "lookups")
    frames = []
    for name, df, schema in [
        ("soil", src.soil_lookup(spark, root), schemas.SOIL),
        ("crop", src.crop_metadata(spark, root), schemas.CROP),
    ]:
        path = f"{out}/{name}.csv"
        store.write_lookup_csv(df, path, if_absent=if_absent)
        back = store.read_csv_table(spark, path, schema)
        frames.append(back.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("lookup"), "n_rows"))
    return frames[0].unionByName(frames[1])


def transform_latest_batch(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Feature table of the newest batch only, published as Parquet and CSV; read back."""
    out = publish.transform_latest_batch(
        spark,
        src.quotes_raw(spark, root),
        src.soil_lookup(spark, root),
        src.crop_metadata(spark, root),
        run_dir(spark, "transform_latest"),
        run_ts,
    )
    return out if out is not None else publish.empty_features(spark)


def ledger_append(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows for landed quotes not yet logged, appended to a ledger created when absent."""
    path = f"{run_dir(spark, 'ledger')}/ledger"
    store.create_ledger_if_absent(spark, path, src.ingest_log(spark, root))
    return store.append_ledger(spark, path, ledger.landed_keys(src.quotes_raw(spark, root)), logged_by="append")


def rebuild_ledger_from_batches(spark: SparkSession, root: str) -> DataFrame:
    """The ledger repaired so every landed key is logged exactly once."""
    path = f"{run_dir(spark, 'ledger')}/ledger"
    store.create_ledger_if_absent(spark, path, src.ingest_log(spark, root))
    missing = ledger.unlogged_landings(src.quotes_raw(spark, root), store.read_ledger(spark, path))
    store.repair_ledger(spark, path, missing)
    return spark.read.schema(schemas.LEDGER).parquet(path)


def ingest_new_quotes(spark: SparkSession, root: str, new_batch_id: str = DEFAULT_RUN_TS) -> DataFrame:
    """Active extractor run: new in-scope quotes, one per key, landed and logged."""
    base = run_dir(spark, "ingest")
    ledger_path = f"{base}/ledger"
    store.create_ledger_if_absent(spark, ledger_path, src.ingest_log(spark, root))
    return ingest.ingest_new_quotes(
        spark,
        src.quotes_raw(spark, root),
        src.scope_targets(spark, root),
        ledger_path,
        f"{base}/batches",
        new_batch_id,
    )


def ingest_from_payloads(spark: SparkSession, root: str, new_batch_id: str = DEFAULT_RUN_TS) -> DataFrame:
    """Legacy extractor run: pending pairs read from stored pages and weather responses."""
    base = run_dir(spark, "ingest_payloads")
    ledger_path = f"{base}/ledger"
    initial = src.ingest_log(spark, root)
    store.create_ledger_if_absent(spark, ledger_path, initial)
    pending = scope.grid_new_pairs(
        scope.work_grid(scope.run_dates(src.quotes_raw(spark, root)), src.scope_targets(spark, root)), initial
    )
    return ingest.ingest_from_payloads(
        spark,
        pending,
        src.price_pages(spark, root),
        src.weather_responses(spark, root),
        ledger_path,
        f"{base}/batches",
        new_batch_id,
    )


def weekly_run(spark: SparkSession, root: str, run_batch: str | None = None) -> DataFrame:
    """One scheduled run: ingest a batch's new quotes, land and log them, publish their features."""
    base = run_dir(spark, "weekly")
    ledger_path = f"{base}/ledger"
    store.create_ledger_if_absent(spark, ledger_path, src.ingest_log(spark, root))
    return publish.weekly_run(
        spark,
        src.quotes_raw(spark, root),
        src.scope_targets(spark, root),
        src.soil_lookup(spark, root),
        src.crop_metadata(spark, root),
        ledger_path,
        f"{base}/batches",
        f"{base}/published",
        run_batch,
    )


def backfill_all_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every batch transformed on its own, written one folder per batch, read back."""
    path = f"{run_dir(spark, 'backfill')}/features"
    feats = history.backfill_all_batches(
        src.quotes_raw(spark, root), src.soil_lookup(spark, root), src.crop_metadata(spark, root)
    )
    history.write_per_batch(feats, path)
    schema = feats.schema
    return spark.read.schema(schema).parquet(path).select(*history.HISTORY_COLUMNS)


def upsert_feature_history(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch feature rows merged into a history; the newest batch is merged again (a no-op)."""
    path = f"{run_dir(spark, 'history')}/history"
    raw = src.quotes_raw(spark, root)
    soil, crop = src.soil_lookup(spark, root), src.crop_metadata(spark, root)
    feats = history.backfill_all_batches(raw, soil, crop)
    history.merge_into_history(spark, path, feats)
    history.merge_into_history(spark, path, history.backfill_all_batches(store.latest_batch(raw), soil, crop))
    return history.read_history(spark, path, feats.schema)


def category_index_drift(spark: SparkSession, root: str) -> DataFrame:
    """Labels whose code changes between consecutive batches' own fits."""
    return history.category_index_drift(
        src.quotes_raw(spark, root), src.soil_lookup(spark, root), src.crop_metadata(spark, root)
    )


def apply_saved_category_index(spark: SparkSession, root: str, fit_until: str = history.DEFAULT_FIT_UNTIL) -> DataFrame:
    """All quotes coded with a dictionary fitted on quotes up to ``fit_until`` and saved."""
    enriched = _enriched(spark, root)
    path = f"{run_dir(spark, 'category_index')}/index"
    history.save_index(history.fit_saved_index(enriched, fit_until), path)
    coded = encoding.apply_category_index(enriched, history.load_index(spark, path))
    return coded.select(*_ID, *[f"{c}_Encoded" for c in schemas.CATEGORICAL_COLUMNS])


def feature_table_all_layouts(spark: SparkSession, root: str) -> DataFrame:
    """One feature table over active and legacy quotes, tagged by source."""
    raw = src.quotes_raw(spark, root)
    active = raw.select(
        *[F.col(c).cast("double").alias(c) if c in schemas.QUANTITY_COLUMNS else F.col(c) for c in raw.columns]
    ).withColumn("source", F.lit("active"))
    old = legacy.harmonize_legacy_layout(src.quotes_legacy(spark, root)).withColumn("source", F.lit("legacy"))
    both = active.drop("landed_at").unionByName(old)
    return ft.build_feature_table(
        both,
        src.soil_lookup(spark, root),
        src.crop_metadata(spark, root),
        schema=schemas.FEATURE_TABLE_WIDE,
        keep=["source"],
    )


# ----------------------------------------------------------------- summaries


def profitability_by_district_commodity(spark: SparkSession, root: str) -> DataFrame:
    """Price-to-cost ratio summarized per district and commodity."""
    return approx.profitability_summary(ft.add_features(_enriched(spark, root)))


def approx_distinct_keys_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct (Date, District, Commodity) per batch."""
    return approx.approx_distinct_keys_per_batch(src.quotes_raw(spark, root))


def approx_modal_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th-percentile modal price per commodity."""
    return approx.approx_modal_price_quantiles(src.quotes_raw(spark, root))


def approx_busy_districts(spark: SparkSession, root: str) -> DataFrame:
    """Districts holding at least 5% of the raw quotes."""
    return approx.busy_districts(src.quotes_raw(spark, root))


# ----------------------------------------------------------------- streams


def _finish(query) -> None:
    query.awaitTermination()


def stream_ingest_once(spark: SparkSession, root: str) -> DataFrame:
    """Landed quotes read as a stream, each (Date, District, Commodity) emitted once."""
    base = run_dir(spark, "stream_ingest")
    batches = src.stream_path(root, "quotes_raw")
    _finish(stream_quotes.stream_ingest_once(spark, batches, f"{base}/out", f"{base}/checkpoint"))
    return stream_quotes.read_ingested(spark, f"{base}/out")


def stream_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows built from the landed-quote stream with a fixed saved dictionary."""
    base = run_dir(spark, "stream_features")
    batches = src.stream_path(root, "quotes_raw")
    soil, crop = src.soil_lookup(spark, root), src.crop_metadata(spark, root)
    history.save_index(history.fit_saved_index(_enriched(spark, root)), f"{base}/index")
    index = history.load_index(spark, f"{base}/index")
    _finish(
        stream_quotes.stream_feature_table(
            spark, batches, soil, crop, index, f"{base}/out", f"{base}/checkpoint"
        )
    )
    return spark.read.schema(schemas.FEATURE_TABLE).parquet(f"{base}/out")


def stream_ledger_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The ledger kept current from the landed-quote stream, each key once."""
    base = run_dir(spark, "stream_ledger")
    batches = src.stream_path(root, "quotes_raw")
    ledger_path = f"{base}/ledger"
    store.create_ledger_if_absent(spark, ledger_path, src.ingest_log(spark, root))
    _finish(stream_quotes.stream_ledger_upsert(spark, batches, ledger_path, f"{base}/checkpoint"))
    return spark.read.schema(schemas.LEDGER).parquet(ledger_path)


def stream_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch row and distinct-key counts maintained from the landed-quote stream."""
    base = run_dir(spark, "stream_summary")
    batches = src.stream_path(root, "quotes_raw")
    _finish(
        stream_quotes.stream_batch_summary(
            spark, batches, f"{base}/partials", f"{base}/summary", f"{base}/checkpoint"
        )
    )
    return spark.read.parquet(f"{base}/summary").select("batch_id", "rows", "distinct_keys")


def stream_late_row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated quote stream with late rows diverted; emitted and quarantined rows, labelled."""
    base = run_dir(spark, "stream_quarantine")
    batches = src.stream_path(root, "quotes_raw")
    _finish(
        stream_quotes.stream_late_row_quarantine(
            spark, batches, f"{base}/out", f"{base}/quarantine", f"{base}/checkpoint"
        )
    )
    out_schema = schemas.QUOTES_RAW
    emitted = store.read_or_empty(spark, f"{base}/out", out_schema).withColumn("outcome", F.lit("emitted"))
    late = store.read_or_empty(spark, f"{base}/quarantine", out_schema).withColumn("outcome", F.lit("late"))
    return emitted.unionByName(late)


def stream_weather_decode(spark: SparkSession, root: str) -> DataFrame:
    """Stored weather responses decoded and labelled as a stream."""
    base = run_dir(spark, "stream_weather")
    landing = src.stream_path(root, "weather_responses")
    _finish(stream_payloads.stream_weather_decode(spark, landing, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out").select(
        "response_id", "Date", "District", "provider", "weather_status", "temperature", "humidity", "rainfall"
    )


def stream_page_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Stored price pages classified and their quote texts extracted as a stream."""
    base = run_dir(spark, "stream_pages")
    landing = src.stream_path(root, "price_pages")
    _finish(stream_payloads.stream_page_quotes(spark, landing, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out").select(
        "page_id", "Date", "District", "Commodity", "page_status", "modal_text", "arrival_text"
    )


# ------------------------------------------------------ added domain reports


def modal_price_change(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day modal price change per market and commodity, with a jump flag."""
    return prices.modal_price_change(src.quotes_raw(spark, root))


def price_outlier_quarantine(
    spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS, window_days: int = prices.RECENT_DAYS
) -> DataFrame:
    """Every quote with its market's recent median price, outliers set apart from clean quotes.

    One write splits the quotes into a clean and a quarantine table (the folders
    ``outlier=false`` and ``outlier=true``); features are built from clean rows only.
    """
    base = run_dir(spark, "price_outliers")
    checked = prices.price_outliers(src.quotes_raw(spark, root), window_days)
    checked.write.partitionBy("outlier").parquet(f"{base}/quotes")
    quotes = spark.read.schema(checked.schema).parquet(f"{base}/quotes")
    clean = quotes.where(~F.col("outlier")).select(*schemas.RAW_COLUMNS)
    features = ft.build_feature_table(clean, src.soil_lookup(spark, root), src.crop_metadata(spark, root))
    store.write_feature_parquet(features, f"{base}/features", run_ts)
    return quotes


def mixed_layout_store(spark: SparkSession, root: str) -> DataFrame:
    """Active and legacy batches landed as they are in one store, read back as one table."""
    batches = run_dir(spark, "mixed_layouts")
    layouts.land_batches(src.quotes_raw(spark, root), batches, "active")
    layouts.land_batches(src.quotes_legacy(spark, root), batches, "legacy")
    return layouts.read_batches(spark, batches)


def weather_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of quotes per district and month whose day has an ok weather reading."""
    return weather.weather_coverage(
        src.quotes_raw(spark, root), weather.weather_reading_per_key(src.weather_responses(spark, root))
    )


# ------------------------------------------------------ cleansed feature table


def cleansed_feature_table(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The feature table of valid quotes, one per market, day and commodity, with labels and lookups settled."""
    return cleansed.publish_cleansed_features(
        spark,
        src.quotes_raw(spark, root),
        src.weather_responses(spark, root),
        src.soil_lookup(spark, root),
        src.crop_metadata(spark, root),
        run_dir(spark, "cleansed"),
        run_ts,
    )


def weekly_market_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekly arrivals and arrival-weighted prices of cleansed quotes, with the ratio to the week before."""
    return market_weeks.weekly_market_report(cleansed_feature_table(spark, root))


def train_price_model(spark: SparkSession, root: str, split_date: str = price_model.DEFAULT_SPLIT_DATE) -> DataFrame:
    """Prices predicted for quotes from ``split_date`` on, by a model of the quotes before."""
    features = cleansed_feature_table(spark, root)
    return price_model.train_price_model(spark, features, run_dir(spark, "price_model"), split_date)


# ------------------------------------------------------------ runs and pages


def weekly_run_history(spark: SparkSession, root: str) -> DataFrame:
    """Every batch run as a weekly run from an empty ledger; the history of all published rows."""
    base = run_dir(spark, "weekly_history")
    run_history.run_pending(
        spark,
        src.quotes_raw(spark, root),
        src.scope_targets(spark, root),
        src.soil_lookup(spark, root),
        src.crop_metadata(spark, root),
        base,
    )
    return history.read_history(spark, f"{base}/history", run_history.HISTORY)


def harvest_page_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the stored price pages as a raw record with weather, landed by run."""
    batches = run_dir(spark, "harvest")
    return harvest.harvest_page_tables(spark, src.price_pages(spark, root), src.weather_responses(spark, root), batches)


def fill_weather_gaps(spark: SparkSession, root: str, max_gap_days: int = weather_gaps.MAX_GAP_DAYS) -> DataFrame:
    """A weather reading for every quoted day and district, from the nearest days where none was fetched."""
    return weather_gaps.fill_weather_gaps(src.quotes_raw(spark, root), src.weather_responses(spark, root), max_gap_days)


def weekly_figure_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of the weekly arrivals and prices that was published, kept in a history table."""
    history_path = run_dir(spark, "figure_revisions")
    found = revisions.weekly_revisions(src.quotes_raw(spark, root), src.soil_lookup(spark, root), src.crop_metadata(spark, root))
    return revisions.publish_revisions(spark, found, history_path)
