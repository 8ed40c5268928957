"""Each query against its reference SQL, on the small tables and on the odd copy."""

import os

import pytest

from mandiflow import jobs
from mandiflow.operators import dedup, ledger, legacy, market_weeks, prices, quality, scope, weather, weather_gaps
from mandiflow.plans import cleansed_features, feature_table, ingest, publish, revisions, run_history
from mandiflow.sources import layouts, store
from mandiflow.streaming import quotes as stream_quotes
from tests.helpers import assert_same_rows

CASES = [
    ("build_feature_table", feature_table.FEATURE_TABLE_SQL),
    ("enrich_with_lookups", feature_table.ENRICHED_QUOTES_SQL),
    ("agronomic_features", feature_table.AGRONOMIC_FEATURES_SQL),
    ("profitability_features", feature_table.PROFITABILITY_FEATURES_SQL),
    ("fit_category_index", feature_table.CATEGORY_INDEX_SQL),
    ("apply_saved_category_index", feature_table.SAVED_INDEX_CODES_SQL),
    ("analyst_csv_export", feature_table.FEATURE_TABLE_SQL),
    ("write_feature_parquet", feature_table.FEATURE_TABLE_SQL),
    ("transform_latest_batch", feature_table.LATEST_BATCH_FEATURES_SQL),
    ("stream_feature_table", feature_table.FEATURES_WITH_SAVED_INDEX_SQL),
    ("profitability_by_district_commodity", feature_table.PROFITABILITY_SUMMARY_SQL),
    ("scan_latest_batch", store.LATEST_BATCH_SQL),
    ("land_raw_batches", store.LANDED_QUOTES_SQL),
    ("write_lookup_files", store.LOOKUP_ROW_COUNTS_SQL),
    ("filter_scope", scope.ACTIVE_SCOPE_QUOTES_SQL),
    ("label_search_scope", scope.LABEL_SEARCH_SCOPE_SQL),
    ("work_grid", scope.WORK_GRID_SQL),
    ("grid_new_pairs", scope.GRID_NEW_PAIRS_SQL),
    ("new_rows_vs_ledger", scope.UNLOGGED_QUOTES_SQL),
    ("dedup_first_per_key", dedup.FIRST_QUOTE_PER_KEY_SQL),
    ("exact_duplicate_rows", dedup.EXACT_DUPLICATE_ROWS_SQL),
    ("repeated_key_report", dedup.REPEATED_KEY_REPORT_SQL),
    ("ledger_append", ledger.NEW_LEDGER_ROWS_SQL),
    ("ledger_reconciliation", ledger.LEDGER_RECONCILIATION_SQL),
    ("rebuild_ledger_from_batches", ledger.REBUILT_LEDGER_SQL),
    ("stream_ledger_upsert", ledger.REBUILT_LEDGER_SQL),
    ("batch_summary", ledger.BATCH_SUMMARY_SQL),
    ("replay_runs_in_order", ledger.REPLAYED_RUNS_SQL),
    ("ingest_new_quotes", ingest.NEW_IN_SCOPE_QUOTES_SQL),
    ("validate_raw_quotes", quality.VALIDATED_QUOTES_SQL),
    ("check_lookup_keys", quality.REPEATED_LOOKUP_KEYS_SQL),
    ("unmatched_lookup_keys", quality.UNMATCHED_LOOKUP_KEYS_SQL),
    ("late_rows_report", quality.LATE_ROWS_SQL),
    ("harmonize_legacy_quotes", legacy.HARMONIZED_LEGACY_SQL),
    ("decode_primary_weather", weather.PRIMARY_WEATHER_SQL),
    ("decode_legacy_weather", weather.LEGACY_WEATHER_SQL),
    ("weather_with_status", weather.WEATHER_WITH_STATUS_SQL),
    ("stream_weather_decode", weather.WEATHER_WITH_STATUS_SQL),
    ("weather_reading_per_key", weather.WEATHER_READING_PER_KEY_SQL),
    ("weather_status_summary", weather.WEATHER_STATUS_SUMMARY_SQL),
    ("stream_batch_summary", stream_quotes.BATCH_COUNTS_SQL),
    ("weather_request_keys", weather.WEATHER_REQUEST_KEYS_SQL),
    ("weekly_run", publish.WEEKLY_RUN_SQL),
    ("backfill_all_batches", feature_table.PER_BATCH_FEATURES_SQL),
    ("category_index_drift", feature_table.CATEGORY_DRIFT_SQL),
    ("feature_table_all_layouts", feature_table.ALL_LAYOUTS_FEATURES_SQL),
    ("modal_price_change", prices.MODAL_PRICE_CHANGE_SQL),
    ("price_outlier_quarantine", prices.PRICE_OUTLIERS_SQL),
    ("mixed_layout_store", layouts.ALL_LAYOUTS_SQL),
    ("weather_coverage", weather.WEATHER_COVERAGE_SQL),
    ("cleansed_feature_table", cleansed_features.CLEANSED_FEATURES_SQL),
    ("weekly_run_history", run_history.WEEKLY_RUN_HISTORY_SQL),
    ("upsert_feature_history", run_history.history_sql(feature_table.PER_BATCH_FEATURES_SQL)),
    ("weekly_market_report", market_weeks.weekly_market_sql(cleansed_features.CLEANSED_QUOTES_SQL)),
    ("fill_weather_gaps", weather_gaps.FILLED_WEATHER_SQL),
    ("weekly_figure_revisions", revisions.WEEKLY_REVISIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, folder, name, sql):
    root = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df, sql, root)
