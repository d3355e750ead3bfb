"""Each query with a plain-SQL statement of its result matches it on DuckDB."""

from __future__ import annotations

import pytest

from hourcast.plans import queries as q

from .compare import assert_same
from .conftest import data_dir, duckdb_over

# (query function, SQL statement of its result, whether row order matters)
CASES = [
    (q.table_counts, q.TABLE_COUNTS_SQL, False),
    (q.raw_count_by_city, q.RAW_COUNT_BY_CITY_SQL, False),
    (q.fact_count_by_city, q.FACT_COUNT_BY_CITY_SQL, False),
    (q.staging_backlog, q.STAGING_BACKLOG_SQL, False),
    (q.processing_ratio, q.PROCESSING_RATIO_SQL, False),
    (q.processing_ratio_by_city, q.PROCESSING_RATIO_BY_CITY_SQL, False),
    (q.duplicate_documents, q.DUPLICATE_DOCUMENTS_SQL, False),
    (q.retried_fetches, q.RETRIED_FETCHES_SQL, False),
    (q.late_documents, q.LATE_DOCUMENTS_SQL, False),
    (q.fact_with_city, q.FACT_WITH_CITY_SQL, False),
    (q.latest_forecast_per_hour, q.LATEST_FORECAST_PER_HOUR_SQL, False),
    (q.daily_city_summary, q.DAILY_CITY_SUMMARY_SQL, False),
    (q.forecast_revisions, q.FORECAST_REVISIONS_SQL, False),
    (q.read_raw, q.READ_RAW_SQL, False),
    (q.city_totals, q.CITY_TOTALS_SQL, False),
    (q.rank_cities, q.RANK_CITIES_SQL, False),
    (q.flatten_hourly, q.FLATTEN_HOURLY_SQL, False),
    (q.transform_documents, q.TRANSFORM_DOCUMENTS_SQL, False),
    (q.parse_time_strings, q.PARSE_TIME_STRINGS_SQL, False),
    (q.flatten_lenient, q.FLATTEN_LENIENT_SQL, False),
    (q.distinct_cities, q.DISTINCT_CITIES_SQL, False),
    (q.preview, q.PREVIEW_SQL, True),
    (q.city_series, q.CITY_SERIES_SQL, False),
    (q.measure_values, q.MEASURE_VALUES_SQL, False),
    (q.summary_stats, q.SUMMARY_STATS_SQL, False),
    (q.median_value, q.MEDIAN_VALUE_SQL, False),
    (q.histogram, q.HISTOGRAM_SQL, False),
    (q.box_stats, q.BOX_STATS_SQL, False),
    (q.box_outliers, q.BOX_OUTLIERS_SQL, False),
    (q.pending_rows, q.PENDING_ROWS_SQL, False),
    (q.resolve_city, q.RESOLVE_CITY_SQL, False),
    (q.unmatched_rows, q.UNMATCHED_ROWS_SQL, False),
    (q.insert_if_absent, q.INSERT_IF_ABSENT_SQL, False),
    (q.promotion_breakdown, q.PROMOTION_BREAKDOWN_SQL, False),
    (q.mark_processed, q.MARK_PROCESSED_SQL, False),
    (q.latest_value, q.LATEST_VALUE_SQL, False),
    (q.volume_over_time, q.VOLUME_OVER_TIME_SQL, False),
    (q.collection_errors, q.COLLECTION_ERRORS_SQL, False),
    (q.collector_outage_streaks, q.COLLECTOR_OUTAGE_STREAKS_SQL, False),
    (q.last_collection, q.LAST_COLLECTION_SQL, False),
    (q.hold_last_value, q.HOLD_LAST_VALUE_SQL, False),
    (q.threshold_band, q.THRESHOLD_BAND_SQL, False),
    (q.read_locations, q.READ_LOCATIONS_SQL, False),
    (q.build_requests, q.BUILD_REQUESTS_SQL, False),
    (q.fetch_outcomes, q.FETCH_OUTCOMES_SQL, False),
    (q.fetch_errors_by_city, q.FETCH_ERRORS_BY_CITY_SQL, False),
    (q.profile_payloads, q.PROFILE_PAYLOADS_SQL, False),
    (q.first_hours, q.FIRST_HOURS_SQL, False),
    (q.wrap_documents, q.WRAP_DOCUMENTS_SQL, False),
    (q.document_horizons, q.DOCUMENT_HORIZONS_SQL, False),
    (q.rejected_rows_by_reason, q.REJECTED_ROWS_BY_REASON_SQL, False),
    (q.loaded_fact, q.LOADED_FACT_SQL, False),
    (q.loaded_rows_by_city, q.LOADED_ROWS_BY_CITY_SQL, False),
    (q.metric_rollup_by_minute, q.METRIC_ROLLUP_BY_MINUTE_SQL, False),
    (q.load_latency_by_day, q.LOAD_LATENCY_BY_DAY_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, folder, query, sql, ordered):
    tables = data_dir(folder)
    assert_same(query(spark, tables), duckdb_over(tables), sql, ordered=ordered)
