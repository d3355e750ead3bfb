"""Table-folder entry points of the read-only queries.

Each function takes a session and a folder holding the stored tables (one
``<table>.parquet`` each), reads what it needs with declared schemas and
returns the result as a lazy DataFrame. Where a query's result can be stated
in plain SQL, the statement stands beside it as ``<NAME>_SQL``; it runs on
DuckDB over the same tables (registered as views under their names) and is
used by the tests as an independent statement of the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import analytics, flatten, ingest, monitoring, volumes, warehouse
from hourcast.plans.load import staged_rows
from hourcast.sources import tables as sources
from hourcast.sources.tables import describe_raw, read_table, table_path


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_forecasts")


def _frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.flatten_lenient(_raw(spark, tables_dir))


# ---------------------------------------------------------------- volumes

TABLE_COUNTS_SQL = """
SELECT 'raw' AS table_name, count(*) AS n FROM raw_forecasts
UNION ALL SELECT 'staging', count(*) FROM staging_hourly
UNION ALL SELECT 'fact', count(*) FROM fact_hourly
UNION ALL SELECT 'dimension', count(*) FROM city_dim
"""


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the raw, staging, fact and dimension tables."""
    return volumes.table_counts(
        _raw(spark, tables_dir),
        read_table(spark, tables_dir, "staging_hourly"),
        read_table(spark, tables_dir, "fact_hourly"),
        read_table(spark, tables_dir, "city_dim"),
    )


RAW_COUNT_BY_CITY_SQL = "SELECT city, count(*) AS n FROM raw_forecasts GROUP BY city"


def raw_count_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw documents per stored city text."""
    return volumes.raw_count_by_city(_raw(spark, tables_dir))


FACT_COUNT_BY_CITY_SQL = """
SELECT d.city_name, count(*) AS n
FROM fact_hourly f JOIN city_dim d ON f.city_id = d.city_id
GROUP BY d.city_name
"""


def fact_count_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows per dimension city."""
    return volumes.fact_count_by_city(read_table(spark, tables_dir, "fact_hourly"), read_table(spark, tables_dir, "city_dim"))


STAGING_BACKLOG_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE processed = FALSE) AS unprocessed FROM staging_hourly
"""


def staging_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging size and rows waiting for promotion."""
    return volumes.staging_backlog(read_table(spark, tables_dir, "staging_hourly"))


PROCESSING_RATIO_SQL = """
SELECT f.n AS fact_rows, r.n AS raw_documents,
       CASE WHEN r.n = 0 THEN NULL ELSE f.n * 100.0 / (r.n * 168.0) END AS ratio_percent
FROM (SELECT count(*) AS n FROM fact_hourly) f, (SELECT count(*) AS n FROM raw_forecasts) r
"""


def processing_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the expected hourly rows that reached the fact table."""
    return volumes.processing_ratio(read_table(spark, tables_dir, "fact_hourly"), _raw(spark, tables_dir))


PROCESSING_RATIO_BY_CITY_SQL = """
SELECT d.city_name,
       coalesce(r.n, 0) AS documents,
       coalesce(f.n, 0) AS fact_rows,
       CASE WHEN coalesce(r.n, 0) = 0 THEN NULL ELSE coalesce(f.n, 0) * 100.0 / (r.n * 168.0) END AS ratio
FROM city_dim d
LEFT JOIN (SELECT city, count(*) AS n FROM raw_forecasts GROUP BY city) r ON r.city = d.city_name
LEFT JOIN (SELECT city_id, count(*) AS n FROM fact_hourly GROUP BY city_id) f ON f.city_id = d.city_id
"""


def processing_ratio_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded fact rows against fetched documents per dimension city."""
    return volumes.processing_ratio_by_city(
        _raw(spark, tables_dir), read_table(spark, tables_dir, "fact_hourly"), read_table(spark, tables_dir, "city_dim")
    )


DUPLICATE_DOCUMENTS_SQL = """
SELECT _id, count(*) AS copies FROM raw_forecasts GROUP BY _id HAVING count(*) > 1
"""


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw documents stored more than once under one id."""
    return volumes.duplicate_documents(_raw(spark, tables_dir))


RETRIED_FETCHES_SQL = """
SELECT dag_run_id, city, count(DISTINCT _id) AS documents,
       min(ingestion_timestamp) AS first_ingestion, max(ingestion_timestamp) AS last_ingestion
FROM raw_forecasts WHERE city IS NOT NULL
GROUP BY dag_run_id, city HAVING count(DISTINCT _id) > 1
"""


def retried_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that stored several documents for one place."""
    return volumes.retried_fetches(_raw(spark, tables_dir))


LATE_DOCUMENTS_SQL = """
SELECT DISTINCT _id, d AS execution_date, CAST(ingestion_timestamp AS DATE) AS ingested_on,
       CAST(date_diff('day', d, CAST(ingestion_timestamp AS DATE)) AS INTEGER) AS days_late
FROM (SELECT *, CAST(try_strptime(execution_date, '%Y-%m-%d') AS DATE) AS d FROM raw_forecasts)
WHERE d IS NOT NULL AND date_diff('day', d, CAST(ingestion_timestamp AS DATE)) >= 1
"""


def late_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose run date lies a day or more before their fetch."""
    return volumes.late_documents(_raw(spark, tables_dir))


FACT_WITH_CITY_SQL = """
SELECT f.id, d.city_name, f.observation_time, f.ingestion_time, f.temperature_2m, f.precipitation,
       f.wind_speed_10m, f.wind_direction_10m, f.relative_humidity_2m, f.pressure_msl, f.cloud_cover,
       f.source_doc_id
FROM fact_hourly f JOIN city_dim d ON f.city_id = d.city_id
"""


def fact_with_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with their city names."""
    return volumes.fact_with_city(read_table(spark, tables_dir, "fact_hourly"), read_table(spark, tables_dir, "city_dim"))


def approx_distinct_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and estimated distinct forecast hours per city of the fact table."""
    return volumes.approx_distinct_hours(read_table(spark, tables_dir, "fact_hourly"))


LATEST_FORECAST_PER_HOUR_SQL = """
SELECT city_id, observation_time, n_forecasts, latest_ingestion,
       temperature_2m, precipitation, wind_speed_10m, relative_humidity_2m
FROM (
  SELECT *, count(*) OVER w AS n_forecasts, max(ingestion_time) OVER w AS latest_ingestion
  FROM fact_hourly WHERE city_id IS NOT NULL
  WINDOW w AS (PARTITION BY city_id, observation_time)
) WHERE ingestion_time = latest_ingestion
"""


def latest_forecast_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest forecast of every city and hour."""
    return volumes.latest_forecast_per_hour(read_table(spark, tables_dir, "fact_hourly"))


DAILY_CITY_SUMMARY_SQL = """
SELECT city_id, CAST(observation_time AS DATE) AS day, count(*) AS hours,
       min(temperature_2m) AS min_temperature, max(temperature_2m) AS max_temperature,
       avg(CAST(temperature_2m AS DOUBLE)) AS mean_temperature,
       CAST(sum(precipitation) AS DECIMAL(16,2)) AS total_precipitation
FROM (
  SELECT *, max(ingestion_time) OVER (PARTITION BY city_id, observation_time) AS latest
  FROM fact_hourly WHERE city_id IS NOT NULL
) WHERE ingestion_time = latest
GROUP BY city_id, CAST(observation_time AS DATE)
"""


def daily_city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather per city from the latest forecast of each hour."""
    return volumes.daily_city_summary(read_table(spark, tables_dir, "fact_hourly"))


FORECAST_REVISIONS_SQL = """
SELECT city_id, observation_time, count(*) AS n_forecasts,
       min(ingestion_time) AS first_ingestion, max(ingestion_time) AS last_ingestion,
       min(temperature_2m) AS min_temperature, max(temperature_2m) AS max_temperature,
       CAST(max(temperature_2m) - min(temperature_2m) AS DECIMAL(6,2)) AS temperature_spread,
       CAST(arg_max_null(temperature_2m, ingestion_time) - arg_min_null(temperature_2m, ingestion_time) AS DECIMAL(6,2))
         AS last_minus_first
FROM fact_hourly WHERE city_id IS NOT NULL
GROUP BY city_id, observation_time HAVING count(*) >= 2
"""


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How forecasts for one city and hour changed between fetches."""
    return volumes.forecast_revisions(read_table(spark, tables_dir, "fact_hourly"))


# ------------------------------------------------------- raw documents

def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each stored raw document holds, read with the declared schema."""
    return describe_raw(_raw(spark, tables_dir))


READ_RAW_SQL = """
SELECT _id, city, ingestion_timestamp, execution_date,
       CAST(len(data.hourly.time) AS INTEGER) AS n_times,
       CASE WHEN data.hourly IS NULL THEN NULL ELSE CAST(
         (data.hourly.temperature_2m IS NOT NULL)::INT + (data.hourly.relative_humidity_2m IS NOT NULL)::INT
         + (data.hourly.precipitation IS NOT NULL)::INT + (data.hourly.pressure_msl IS NOT NULL)::INT
         + (data.hourly.cloud_cover IS NOT NULL)::INT + (data.hourly.wind_speed_10m IS NOT NULL)::INT
         + (data.hourly.wind_direction_10m IS NOT NULL)::INT
         + (data.hourly.soil_temperature_0_to_7cm IS NOT NULL)::INT
         + (data.hourly.soil_moisture_0_to_7cm IS NOT NULL)::INT AS INTEGER) END AS n_arrays
FROM raw_forecasts
"""

CITY_TOTALS_SQL = """
SELECT count(*) AS total_cities, coalesce(sum(n), 0) AS total_documents
FROM (SELECT city, count(*) AS n FROM raw_forecasts GROUP BY city)
"""


def city_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of places and of documents."""
    return analytics.city_totals(_raw(spark, tables_dir))


RANK_CITIES_SQL = """
SELECT city, n, CAST(row_number() OVER (ORDER BY n DESC, city ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT city, count(*) AS n FROM raw_forecasts GROUP BY city)
"""


def rank_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places ranked by number of raw documents."""
    return analytics.rank_cities(_raw(spark, tables_dir))


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw city texts that are spelling variants of one place."""
    return warehouse.city_name_variants(_raw(spark, tables_dir))


def repair_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw city texts with their mis-encoding repaired and resolved."""
    return warehouse.repair_city_names(_raw(spark, tables_dir), read_table(spark, tables_dir, "city_dim"))


# ----------------------------------------------------------- flattening

# The strict flatten: eight arrays zipped by position, padded to the longest.
FLATTEN_HOURLY_SQL = """
SELECT _id AS source_doc_id, CAST(i AS INTEGER) AS position,
       h.time[i + 1] AS time,
       h.temperature_2m[i + 1] AS temperature_2m, h.precipitation[i + 1] AS precipitation,
       h.wind_speed_10m[i + 1] AS wind_speed_10m, h.wind_direction_10m[i + 1] AS wind_direction_10m,
       h.relative_humidity_2m[i + 1] AS relative_humidity_2m, h.pressure_msl[i + 1] AS pressure_msl,
       h.cloud_cover[i + 1] AS cloud_cover
FROM (
  SELECT _id, h, unnest(range(greatest(len(h.time), len(h.temperature_2m), len(h.precipitation),
         len(h.wind_speed_10m), len(h.wind_direction_10m), len(h.relative_humidity_2m),
         len(h.pressure_msl), len(h.cloud_cover)))) AS i
  FROM (SELECT _id, data.hourly AS h FROM raw_forecasts)
  WHERE h.time IS NOT NULL AND h.temperature_2m IS NOT NULL AND h.precipitation IS NOT NULL
    AND h.wind_speed_10m IS NOT NULL AND h.wind_direction_10m IS NOT NULL
    AND h.relative_humidity_2m IS NOT NULL AND h.pressure_msl IS NOT NULL AND h.cloud_cover IS NOT NULL
)
"""


def flatten_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict flatten of every raw document, before time parsing."""
    return flatten.flatten_hourly(_raw(spark, tables_dir)).drop("city", "ingestion_timestamp")


# A forecast hour is valid only as exactly yyyy-MM-ddTHH:mm naming a real time.
PARSE_HOUR_SQL = (
    "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime({x}, '%Y-%m-%dT%H:%M') END"
)

TRANSFORM_DOCUMENTS_SQL = f"""
SELECT city_name, observation_time, ingestion_time, temperature_2m, precipitation, wind_speed_10m,
       CAST(trunc(wind_direction_10m) AS INTEGER) AS wind_direction_10m,
       CAST(trunc(relative_humidity_2m) AS INTEGER) AS relative_humidity_2m,
       pressure_msl, CAST(trunc(cloud_cover) AS INTEGER) AS cloud_cover, source_doc_id
FROM (
  SELECT r.city AS city_name, {PARSE_HOUR_SQL.format(x='f.time')} AS observation_time,
         r.ingestion_timestamp AS ingestion_time, f.*
  FROM ({FLATTEN_HOURLY_SQL}) f
  JOIN (SELECT DISTINCT _id, city, ingestion_timestamp FROM raw_forecasts) r ON r._id = f.source_doc_id
) WHERE observation_time IS NOT NULL
"""


def transform_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed hourly staging rows of every raw document."""
    return flatten.transform_documents(_raw(spark, tables_dir))


PARSE_TIME_STRINGS_SQL = f"""
SELECT time_text, {PARSE_HOUR_SQL.format(x='time_text')} AS parsed
FROM (SELECT DISTINCT unnest(data.hourly.time) AS time_text FROM raw_forecasts)
WHERE time_text IS NOT NULL
"""


def parse_time_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct forecast-hour text and its parsed value."""
    return flatten.parse_time_strings(_raw(spark, tables_dir))


def dropped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents the strict flatten loses entirely, with the reason."""
    return flatten.dropped_documents(_raw(spark, tables_dir))


# The analysis frame: one row per time entry, variables read at that position.
ANALYSIS_FRAME_SQL = f"""
SELECT city, "timestamp" AS doc_timestamp, {PARSE_HOUR_SQL.format(x='h.time[i + 1]')} AS "timestamp",
       h.temperature_2m[i + 1] AS temperature, h.precipitation[i + 1] AS precipitation,
       h.relative_humidity_2m[i + 1] AS humidity, h.wind_speed_10m[i + 1] AS wind_speed
FROM (SELECT city, "timestamp", data.hourly AS h, unnest(range(len(data.hourly.time))) AS i FROM raw_forecasts)
"""

FLATTEN_LENIENT_SQL = ANALYSIS_FRAME_SQL


def flatten_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis frame of every raw document."""
    return _frame(spark, tables_dir)


DISTINCT_CITIES_SQL = f"SELECT DISTINCT city FROM ({ANALYSIS_FRAME_SQL})"


def distinct_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places present in the analysis frame."""
    return analytics.distinct_cities(_raw(spark, tables_dir))


PREVIEW_SQL = f"""
SELECT city, doc_timestamp, "timestamp", temperature, precipitation, humidity, wind_speed
FROM ({ANALYSIS_FRAME_SQL})
ORDER BY doc_timestamp NULLS LAST, city NULLS LAST, "timestamp" NULLS LAST, temperature NULLS LAST,
         precipitation NULLS LAST, humidity NULLS LAST, wind_speed NULLS LAST
LIMIT 5
"""


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five rows of the analysis frame."""
    return analytics.preview(_frame(spark, tables_dir))


CITY_SERIES_SQL = f"""
SELECT city, "timestamp", doc_timestamp, temperature FROM ({ANALYSIS_FRAME_SQL})
WHERE city IS NOT NULL ORDER BY city, "timestamp" NULLS LAST, doc_timestamp
"""


def city_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's temperature series in forecast-time order."""
    return analytics.city_series(_frame(spark, tables_dir))


MEASURE_VALUES_SQL = f"""
SELECT city, precipitation AS value FROM ({ANALYSIS_FRAME_SQL})
WHERE precipitation IS NOT NULL AND NOT isnan(precipitation)
"""


def measure_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-missing precipitation values of the analysis frame."""
    return analytics.measure_values(_frame(spark, tables_dir), "precipitation")


SUMMARY_STATS_SQL = f"""
SELECT count(v) AS n, min(v) AS min, max(v) AS max, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std
FROM (SELECT precipitation AS v FROM ({ANALYSIS_FRAME_SQL})
      WHERE precipitation IS NOT NULL AND NOT isnan(precipitation))
"""


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, extremes, mean and sample deviation of precipitation."""
    return analytics.summary_stats(_frame(spark, tables_dir), "precipitation")


MEDIAN_VALUE_SQL = f"""
SELECT quantile_cont(v, 0.5) AS median
FROM (SELECT precipitation AS v FROM ({ANALYSIS_FRAME_SQL})
      WHERE precipitation IS NOT NULL AND NOT isnan(precipitation))
"""


def median_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of precipitation."""
    return analytics.median_value(_frame(spark, tables_dir), "precipitation")


HISTOGRAM_SQL = f"""
WITH v AS (SELECT precipitation AS x FROM ({ANALYSIS_FRAME_SQL})
           WHERE precipitation IS NOT NULL AND NOT isnan(precipitation)),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
e AS (SELECT k AS bin, lo + k * ((hi - lo) / 30.0) AS lo_edge,
             CASE WHEN k = 29 THEN hi ELSE lo + (k + 1) * ((hi - lo) / 30.0) END AS hi_edge
      FROM b, range(30) t(k))
SELECT CAST(e.bin AS INTEGER) AS bin, e.lo_edge, e.hi_edge,
       (SELECT count(*) FROM v WHERE v.x >= e.lo_edge AND (v.x < e.hi_edge OR (e.bin = 29 AND v.x <= e.hi_edge))) AS n
FROM e
"""


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-bin histogram of precipitation, empty bins included."""
    return analytics.histogram(_frame(spark, tables_dir), "precipitation")


_BOX_VALUES_SQL = f"""
SELECT city, m.measure, m.value FROM ({ANALYSIS_FRAME_SQL}) f,
  (VALUES ('temperature'), ('humidity'), ('wind_speed')) AS names(measure),
  LATERAL (SELECT names.measure AS measure,
           CASE names.measure WHEN 'temperature' THEN f.temperature WHEN 'humidity' THEN f.humidity
                ELSE f.wind_speed END AS value) m
WHERE city IS NOT NULL AND m.value IS NOT NULL AND NOT isnan(m.value)
"""

BOX_STATS_SQL = f"""
WITH v AS ({_BOX_VALUES_SQL}),
q AS (SELECT city, measure, count(*) AS n, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM v GROUP BY city, measure)
SELECT q.city, q.measure, q.n, q.q1, q.median, q.q3,
       least(min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1)), q.q1) AS whisker_lo,
       greatest(max(v.value) FILTER (WHERE v.value <= q.q3 + 1.5 * (q.q3 - q.q1)), q.q3) AS whisker_hi
FROM q JOIN v ON v.city = q.city AND v.measure = q.measure
GROUP BY q.city, q.measure, q.n, q.q1, q.median, q.q3
"""


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics per place for temperature, humidity and wind speed."""
    return analytics.box_stats(_frame(spark, tables_dir))


BOX_OUTLIERS_SQL = f"""
WITH v AS ({_BOX_VALUES_SQL}), s AS ({BOX_STATS_SQL})
SELECT v.city, v.measure, v.value FROM v JOIN s ON v.city = s.city AND v.measure = s.measure
WHERE v.value < s.whisker_lo OR v.value > s.whisker_hi
"""


def box_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points beyond the box-plot whiskers."""
    return analytics.box_outliers(_frame(spark, tables_dir))


def approx_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles per place and measure, in bounded memory."""
    return analytics.approx_box_stats(_frame(spark, tables_dir))


# ------------------------------------------------------ staging and fact

def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows at their warehouse decimal types, overflow flagged."""
    return warehouse.conform_types(flatten.transform_documents(_raw(spark, tables_dir)))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint violations among the typed rows of every raw document."""
    rows = flatten.transform_documents(_raw(spark, tables_dir))
    return warehouse.check_constraints(rows, read_table(spark, tables_dir, "city_dim"))


PENDING_ROWS_SQL = "SELECT * FROM staging_hourly WHERE processed = FALSE"


def pending_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows not yet promoted."""
    return warehouse.pending_rows(read_table(spark, tables_dir, "staging_hourly"))


RESOLVE_CITY_SQL = """
SELECT s.id AS staging_id, d.city_id FROM staging_hourly s JOIN city_dim d ON s.city_name = d.city_name
"""


def resolve_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City id of every staging row whose name matches exactly."""
    staging = read_table(spark, tables_dir, "staging_hourly")
    resolved = warehouse.resolve_city(staging, read_table(spark, tables_dir, "city_dim"))
    return resolved.select(resolved["id"].alias("staging_id"), "city_id")


UNMATCHED_ROWS_SQL = """
SELECT id, city_name, source_doc_id, processed FROM staging_hourly s
WHERE NOT EXISTS (SELECT 1 FROM city_dim d WHERE d.city_name = s.city_name)
"""


def unmatched_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows whose name matches no dimension city."""
    staging = read_table(spark, tables_dir, "staging_hourly")
    rows = warehouse.unmatched_rows(staging, read_table(spark, tables_dir, "city_dim"))
    return rows.select("id", "city_name", "source_doc_id", "processed")


# Pending staging rows resolved by exact name, one per new key: lowest doc id, then measures.
INSERT_IF_ABSENT_SQL = """
SELECT city_id, observation_time, ingestion_time, temperature_2m, precipitation, wind_speed_10m,
       wind_direction_10m, relative_humidity_2m, pressure_msl, cloud_cover, source_doc_id
FROM (
  SELECT d.city_id, s.*, row_number() OVER (
    PARTITION BY d.city_id, s.observation_time, s.ingestion_time
    ORDER BY s.source_doc_id NULLS LAST, s.temperature_2m NULLS LAST, s.precipitation NULLS LAST,
             s.wind_speed_10m NULLS LAST, s.wind_direction_10m NULLS LAST, s.relative_humidity_2m NULLS LAST,
             s.pressure_msl NULLS LAST, s.cloud_cover NULLS LAST) AS rn
  FROM staging_hourly s JOIN city_dim d ON s.city_name = d.city_name
  WHERE s.processed = FALSE
    AND NOT EXISTS (SELECT 1 FROM fact_hourly f WHERE f.city_id = d.city_id
                    AND f.observation_time = s.observation_time AND f.ingestion_time = s.ingestion_time)
) WHERE rn = 1
"""


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending staging rows the fact table would accept."""
    staging = read_table(spark, tables_dir, "staging_hourly")
    resolved = warehouse.resolve_city(warehouse.pending_rows(staging), read_table(spark, tables_dir, "city_dim"))
    return warehouse.insert_if_absent(resolved, read_table(spark, tables_dir, "fact_hourly"))


PROMOTION_BREAKDOWN_SQL = """
WITH p AS (SELECT s.*, d.city_id FROM staging_hourly s LEFT JOIN city_dim d ON s.city_name = d.city_name
           WHERE s.processed = FALSE),
k AS (SELECT city_id, observation_time, ingestion_time, count(*) AS rows,
             EXISTS (SELECT 1 FROM fact_hourly f WHERE f.city_id = p.city_id
                     AND f.observation_time = p.observation_time AND f.ingestion_time = p.ingestion_time) AS stored
      FROM p WHERE city_id IS NOT NULL GROUP BY city_id, observation_time, ingestion_time)
SELECT (SELECT count(*) FROM p) AS pending,
       (SELECT count(*) FROM p WHERE city_id IS NULL) AS unmatched,
       CAST(coalesce((SELECT sum(rows) FROM k WHERE stored), 0) AS BIGINT) AS existing,
       CAST(coalesce((SELECT sum(rows - 1) FROM k WHERE NOT stored), 0) AS BIGINT) AS repeated,
       (SELECT count(*) FROM k WHERE NOT stored) AS inserted
"""


def promotion_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every pending staging row goes in a promotion."""
    return warehouse.promotion_breakdown(
        read_table(spark, tables_dir, "staging_hourly"),
        read_table(spark, tables_dir, "city_dim"),
        read_table(spark, tables_dir, "fact_hourly"),
    )


MARK_PROCESSED_SQL = """
SELECT id, CASE WHEN processed = FALSE THEN TRUE ELSE processed END AS processed FROM staging_hourly
"""


def mark_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed flag of every staging row after a promotion."""
    return warehouse.mark_processed(read_table(spark, tables_dir, "staging_hourly"))


# ------------------------------------------------------------ monitoring

LATEST_VALUE_SQL = """
WITH r AS (
  SELECT m.* FROM metric_samples m, (SELECT max(sample_time) AS end_t FROM metric_samples) e
  WHERE m.value IS NOT NULL AND m.sample_time BETWEEN e.end_t - INTERVAL 1 HOUR AND e.end_t)
SELECT metric, label, sample_time, max(value) AS value
FROM (SELECT *, max(sample_time) OVER (PARTITION BY metric, label) AS lt FROM r)
WHERE sample_time = lt GROUP BY metric, label, sample_time
"""


def latest_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last non-missing value of every series in the trailing hour."""
    return monitoring.latest_value(read_table(spark, tables_dir, "metric_samples"))


VOLUME_OVER_TIME_SQL = """
WITH r AS (
  SELECT m.*, make_timestamp(epoch_us(m.sample_time) - epoch_us(m.sample_time) % 15000000) AS window_start
  FROM metric_samples m, (SELECT max(sample_time) AS end_t FROM metric_samples) e
  WHERE m.value IS NOT NULL AND m.sample_time > e.end_t - INTERVAL 1 HOUR AND m.sample_time <= e.end_t
    AND m.metric IN ('forecast_raw_documents_total', 'forecast_processed_rows_total',
                     'forecast_raw_documents_by_city', 'forecast_processed_rows_by_city'))
SELECT window_start, metric, label, max(value) AS value
FROM (SELECT *, max(sample_time) OVER (PARTITION BY window_start, metric, label) AS lt FROM r)
WHERE sample_time = lt GROUP BY window_start, metric, label
"""


def volume_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and processed volumes over the trailing hour in 15-second steps."""
    return monitoring.volume_over_time(read_table(spark, tables_dir, "metric_samples"))


COLLECTION_ERRORS_SQL = """
WITH c AS (SELECT source, cycle_time, bool_or(NOT ok) AS failed FROM collector_runs GROUP BY source, cycle_time),
t AS (SELECT cycle_time, source,
             sum(CASE WHEN failed THEN 1 ELSE 0 END) OVER (
               PARTITION BY source ORDER BY cycle_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
      FROM c)
SELECT cycle_time, source, CAST(total AS BIGINT) AS total FROM t WHERE total >= 1
"""


def collection_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of failed collections per source."""
    return monitoring.collection_errors(read_table(spark, tables_dir, "collector_runs"))


COLLECTOR_OUTAGE_STREAKS_SQL = """
WITH c AS (SELECT source, cycle_time, bool_and(NOT ok) AS failed FROM collector_runs GROUP BY source, cycle_time),
i AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY cycle_time) AS idx FROM c),
f AS (SELECT *, idx - row_number() OVER (PARTITION BY source ORDER BY cycle_time) AS island FROM i WHERE failed)
SELECT source, min(cycle_time) AS started, max(cycle_time) AS ended, count(*) AS cycles
FROM f GROUP BY source, island
"""


def collector_outage_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive failed collection cycles per source."""
    return monitoring.collector_outage_streaks(read_table(spark, tables_dir, "collector_runs"))


LAST_COLLECTION_SQL = """
SELECT max(cycle_time) FILTER (WHERE ok) AS last_success,
       epoch_us(max(cycle_time) FILTER (WHERE ok)) // 1000 AS epoch_ms
FROM collector_runs
"""


def last_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest cycle in which a source succeeded."""
    return monitoring.last_collection(read_table(spark, tables_dir, "collector_runs"))


HOLD_LAST_VALUE_SQL = """
WITH p AS (SELECT sample_time, metric, label, max(value) AS value FROM metric_samples GROUP BY ALL),
s AS (SELECT metric, label, min(sample_time) AS first_time FROM p WHERE value IS NOT NULL GROUP BY ALL),
g AS (SELECT t.sample_time, s.metric, s.label
      FROM s JOIN (SELECT DISTINCT sample_time FROM metric_samples) t ON t.sample_time >= s.first_time)
SELECT g.sample_time, g.metric, g.label,
       last_value(p.value IGNORE NULLS) OVER (
         PARTITION BY g.metric, g.label ORDER BY g.sample_time
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM g LEFT JOIN p ON p.metric = g.metric AND p.label IS NOT DISTINCT FROM g.label AND p.sample_time = g.sample_time
"""


def hold_last_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series at every sample time, holding its last known value."""
    return monitoring.hold_last_value(read_table(spark, tables_dir, "metric_samples"))


THRESHOLD_BAND_SQL = """
WITH p AS (SELECT sample_time, metric, label, max(value) AS value FROM metric_samples
           WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT sample_time,
             max(value) FILTER (WHERE metric = 'forecast_processed_rows_total') AS processed,
             max(value) FILTER (WHERE metric = 'forecast_raw_documents_total') AS raw
      FROM p WHERE label IS NULL GROUP BY sample_time),
v AS (SELECT sample_time, CASE WHEN raw = 0 THEN NULL ELSE processed * 100.0 / (raw * 168.0) END AS value
      FROM r WHERE processed IS NOT NULL AND raw IS NOT NULL)
SELECT sample_time, 'processing_ratio' AS panel, CAST(NULL AS VARCHAR) AS label, value,
       CASE WHEN value IS NULL THEN NULL WHEN value >= 80 THEN 'green' WHEN value >= 50 THEN 'yellow'
            ELSE 'red' END AS band
FROM v
UNION ALL
SELECT sample_time, 'collection_errors', label, value,
       CASE WHEN value >= 5 THEN 'red' WHEN value >= 1 THEN 'yellow' ELSE 'green' END
FROM p WHERE metric = 'forecast_collection_errors_total'
"""


def threshold_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratio and collection-error samples with their dashboard colours."""
    return monitoring.banded_panels(read_table(spark, tables_dir, "metric_samples"))


# ------------------------------------------------------ fetch attempts

READ_LOCATIONS_SQL = """
SELECT city, latitude, longitude FROM locations
WHERE city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
"""


def read_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured places to fetch, incomplete entries rejected."""
    locations, _rejected = sources.read_locations(spark, table_path(tables_dir, "locations"), fmt="parquet")
    return locations


BUILD_REQUESTS_SQL = """
SELECT city, 'https://api.open-meteo.com/v1/forecast?latitude=' || CAST(latitude AS VARCHAR)
       || '&longitude=' || CAST(longitude AS VARCHAR)
       || '&hourly=temperature_2m%2Cprecipitation%2Cwind_speed_10m%2Cwind_direction_10m%2C'
       || 'relative_humidity_2m%2Cpressure_msl%2Csoil_temperature_0_to_7cm%2Csoil_moisture_0_to_7cm%2C'
       || 'cloud_cover&timezone=Europe%2FParis' AS url
FROM locations
"""


def build_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast request of every listed place."""
    return ingest.build_requests(read_table(spark, tables_dir, "locations"))


# An attempt succeeds when its status is below 400 and its body is JSON.
_ATTEMPTS_SQL = """
SELECT *, CASE WHEN http_status IS NULL THEN 'network' WHEN http_status >= 400 THEN 'http'
               WHEN NOT coalesce(json_valid(body), FALSE) THEN 'decode' END AS failure
FROM fetch_log
"""

FETCH_OUTCOMES_SQL = f"""
SELECT attempt_id, city, failure IS NULL AS ok, failure,
       CASE WHEN failure IS NULL AND json_type(body, '$.hourly.time') = 'ARRAY'
            THEN CAST(json_array_length(body, '$.hourly.time') AS INTEGER) END AS n_hours
FROM ({_ATTEMPTS_SQL})
"""


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success or failure kind of every recorded request."""
    return ingest.fetch_outcomes(read_table(spark, tables_dir, "fetch_log"))


FETCH_ERRORS_BY_CITY_SQL = f"""
SELECT city, count(*) AS attempts, count(failure) AS failures,
       count(*) FILTER (WHERE failure = 'network') AS network,
       count(*) FILTER (WHERE failure = 'http') AS http,
       count(*) FILTER (WHERE failure = 'decode') AS decode,
       count(failure) / count(*) AS failure_rate
FROM ({_ATTEMPTS_SQL}) GROUP BY city
"""


def fetch_errors_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request failures per place and kind."""
    return ingest.fetch_errors_by_city(read_table(spark, tables_dir, "fetch_log"))


PROFILE_PAYLOADS_SQL = """
SELECT attempt_id,
       CASE WHEN json_type(body, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(body, '$.latitude') AS DOUBLE) END AS latitude,
       CASE WHEN json_type(body, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(body, '$.longitude') AS DOUBLE) END AS longitude,
       CASE WHEN json_type(body, '$.timezone') = 'VARCHAR' THEN json_extract_string(body, '$.timezone') END AS timezone,
       CASE WHEN json_type(body, '$.elevation') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(body, '$.elevation') AS DOUBLE) END AS elevation,
       CASE WHEN json_type(body, '$.hourly') = 'OBJECT' THEN list_sort(json_keys(body, '$.hourly')) END AS variables,
       CASE WHEN json_type(body, '$.hourly') = 'OBJECT' THEN CAST(len(json_keys(body, '$.hourly')) AS INTEGER) END
         AS n_variables,
       CASE WHEN json_type(body, '$.hourly') = 'OBJECT' AND json_type(body, '$.hourly.time') = 'ARRAY'
            THEN CAST(json_array_length(body, '$.hourly.time') AS INTEGER) END AS n_timestamps
FROM fetch_log
WHERE http_status = 200 AND coalesce(json_valid(body), FALSE) AND json_type(body) = 'OBJECT'
"""


def profile_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every successful response payload holds."""
    return ingest.profile_payloads(read_table(spark, tables_dir, "fetch_log"))


FIRST_HOURS_SQL = """
SELECT attempt_id, CAST(p AS INTEGER) AS position,
       json_extract_string(body, '$.hourly.time[' || p || ']') AS time,
       TRY_CAST(json_extract_string(body, '$.hourly.temperature_2m[' || p || ']') AS DOUBLE) AS temperature_2m,
       TRY_CAST(json_extract_string(body, '$.hourly.precipitation[' || p || ']') AS DOUBLE) AS precipitation,
       TRY_CAST(json_extract_string(body, '$.hourly.wind_speed_10m[' || p || ']') AS DOUBLE) AS wind_speed_10m
FROM (SELECT attempt_id, body, json_array_length(body, '$.hourly.time') AS l
      FROM fetch_log WHERE coalesce(json_valid(body), FALSE) AND json_type(body, '$.hourly.time') = 'ARRAY'),
     range(3) t(p)
WHERE p < l
"""


def first_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three forecast hours of every response payload."""
    return ingest.first_hours(read_table(spark, tables_dir, "fetch_log"))


WRAP_DOCUMENTS_SQL = f"""
SELECT attempt_id,
       lpad(lower(hex(epoch_us(requested_at) // 1000000)), 8, '0') || lpad(lower(hex(attempt_id)), 16, '0') AS _id,
       city, latitude, longitude,
       max(requested_at) OVER (PARTITION BY dag_run_id) AS ingestion_timestamp,
       execution_date, dag_run_id,
       CASE WHEN json_type(body, '$.hourly.time') = 'ARRAY'
            THEN CAST(json_array_length(body, '$.hourly.time') AS INTEGER) END AS n_hours
FROM ({_ATTEMPTS_SQL}) WHERE failure IS NULL
"""


def wrap_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-document envelopes of the successful responses."""
    docs = ingest.wrap_documents(read_table(spark, tables_dir, "fetch_log"))
    return docs.select(
        "attempt_id", "_id", "city", "latitude", "longitude", "ingestion_timestamp", "execution_date", "dag_run_id",
        F.array_size("data.hourly.time").cast("int").alias("n_hours"),
    )


RUN_OUTCOMES_SQL = f"""
SELECT dag_run_id, count(*) FILTER (WHERE failure IS NULL) AS success_count,
       count(failure) AS error_count, count(*) AS total_cities,
       count(*) FILTER (WHERE failure IS NULL) = 0 AS failed
FROM ({_ATTEMPTS_SQL}) GROUP BY dag_run_id
"""

# Documents stored per run date.
APPEND_RAW_SQL = "SELECT execution_date, count(*) AS n FROM raw_forecasts GROUP BY execution_date"

# Latest non-NULL value of every series over the whole history.
STREAM_LATEST_METRICS_SQL = """
SELECT metric, label, sample_time, max(value) AS value
FROM (SELECT *, max(sample_time) OVER (PARTITION BY metric, label) AS lt FROM metric_samples WHERE value IS NOT NULL)
WHERE sample_time = lt GROUP BY metric, label, sample_time
"""


def apply_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed rows without overflow, with their generated staging columns."""
    conformed = warehouse.conform_types(flatten.transform_documents(_raw(spark, tables_dir)))
    rows = conformed.filter(~F.col("overflow")).drop("overflow")
    return warehouse.apply_defaults(rows, first_id=1, now=_run_clock())


def _run_clock() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


# ------------------------------------------------------- added reports

DOCUMENT_HORIZONS_SQL = """
SELECT CAST(len(data.hourly.time) AS INTEGER) AS hours, count(*) AS documents,
       count(*) / sum(count(*)) OVER () AS share
FROM raw_forecasts GROUP BY 1
"""


def document_horizons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw documents by number of forecast hours."""
    return volumes.document_horizons(_raw(spark, tables_dir))


_OVERFLOWS = (
    "(temperature_2m IS NOT NULL AND TRY_CAST(CAST(temperature_2m AS VARCHAR) AS DECIMAL(5,2)) IS NULL) OR "
    "(precipitation IS NOT NULL AND TRY_CAST(CAST(precipitation AS VARCHAR) AS DECIMAL(6,2)) IS NULL) OR "
    "(wind_speed_10m IS NOT NULL AND TRY_CAST(CAST(wind_speed_10m AS VARCHAR) AS DECIMAL(5,2)) IS NULL) OR "
    "(pressure_msl IS NOT NULL AND TRY_CAST(CAST(pressure_msl AS VARCHAR) AS DECIMAL(7,2)) IS NULL)"
)

REJECTED_ROWS_BY_REASON_SQL = f"""
SELECT reason, count(*) AS rows, count(DISTINCT source_doc_id) AS documents
FROM (
  SELECT source_doc_id,
         CASE WHEN city_name IS NULL THEN 'city_null'
              WHEN length(city_name) > 100 THEN 'city_length'
              WHEN {_OVERFLOWS} THEN 'overflow' END AS reason
  FROM ({TRANSFORM_DOCUMENTS_SQL})
) WHERE reason IS NOT NULL GROUP BY reason
"""


def rejected_rows_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transformed rows a load would reject, by reason."""
    return warehouse.rejected_by_reason(warehouse.conform_types(flatten.transform_documents(_raw(spark, tables_dir))))


def fetch_latency_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request latency per place and outcome."""
    return ingest.fetch_latency(read_table(spark, tables_dir, "fetch_log"))


# The fact table after loading every raw document: stored rows plus, per new key, the
# accepted transform row with the lowest doc id, then lowest measures, NULLs last.
LOADED_FACT_SQL = f"""
WITH t AS (
  SELECT d.city_id, x.observation_time, x.ingestion_time,
         TRY_CAST(CAST(x.temperature_2m AS VARCHAR) AS DECIMAL(5,2)) AS temperature_2m,
         TRY_CAST(CAST(x.precipitation AS VARCHAR) AS DECIMAL(6,2)) AS precipitation,
         TRY_CAST(CAST(x.wind_speed_10m AS VARCHAR) AS DECIMAL(5,2)) AS wind_speed_10m,
         x.wind_direction_10m, x.relative_humidity_2m,
         TRY_CAST(CAST(x.pressure_msl AS VARCHAR) AS DECIMAL(7,2)) AS pressure_msl,
         x.cloud_cover, x.source_doc_id
  FROM ({TRANSFORM_DOCUMENTS_SQL}) x JOIN city_dim d ON x.city_name = d.city_name
  WHERE length(x.city_name) <= 100 AND NOT ({_OVERFLOWS})),
w AS (
  SELECT *, row_number() OVER (
    PARTITION BY city_id, observation_time, ingestion_time
    ORDER BY source_doc_id NULLS LAST, temperature_2m NULLS LAST, precipitation NULLS LAST,
             wind_speed_10m NULLS LAST, wind_direction_10m NULLS LAST, relative_humidity_2m NULLS LAST,
             pressure_msl NULLS LAST, cloud_cover NULLS LAST) AS rn
  FROM t
  WHERE NOT EXISTS (SELECT 1 FROM fact_hourly f WHERE f.city_id = t.city_id
                    AND f.observation_time = t.observation_time AND f.ingestion_time = t.ingestion_time))
SELECT city_id, observation_time, ingestion_time, temperature_2m, precipitation, wind_speed_10m,
       wind_direction_10m, relative_humidity_2m, pressure_msl, cloud_cover, source_doc_id FROM fact_hourly
UNION ALL
SELECT city_id, observation_time, ingestion_time, temperature_2m, precipitation, wind_speed_10m,
       wind_direction_10m, relative_humidity_2m, pressure_msl, cloud_cover, source_doc_id FROM w WHERE rn = 1
"""


LOADED_ROWS_BY_CITY_SQL = f"""
SELECT d.city_name, count(*) AS n FROM ({LOADED_FACT_SQL}) f JOIN city_dim d ON f.city_id = d.city_id
GROUP BY d.city_name
"""


def loaded_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table as it would stand once every raw document is loaded (nothing is written)."""
    raw = _raw(spark, tables_dir)
    accepted = staged_rows(raw).filter(F.col("reason").isNull())
    resolved = warehouse.resolve_city(accepted, read_table(spark, tables_dir, "city_dim"))
    fact = read_table(spark, tables_dir, "fact_hourly")
    # Rows carry their document's ingestion time, so the documents' span bounds the fact scan.
    span = warehouse.batch_span(raw, "ingestion_timestamp")
    new_rows = warehouse.insert_if_absent(resolved, fact, span)
    columns = [*warehouse.FACT_KEY, *warehouse.LOADED_MEASURES, "source_doc_id"]
    return fact.select(*columns).unionByName(new_rows.select(*columns))


def loaded_rows_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many forecast rows reach the warehouse per city once every raw document is loaded."""
    return volumes.fact_count_by_city(loaded_fact(spark, tables_dir), read_table(spark, tables_dir, "city_dim"))


METRIC_ROLLUP_BY_MINUTE_SQL = """
WITH r AS (
  SELECT *, make_timestamp(epoch_us(sample_time) - epoch_us(sample_time) % 60000000) AS window_start
  FROM metric_samples),
l AS (
  SELECT window_start, metric, label, max(sample_time) AS lt FROM r WHERE value IS NOT NULL GROUP BY ALL)
SELECT r.window_start, r.metric, r.label, count(*) AS samples, count(r.value) AS "values",
       min(r.value) AS min_value, max(r.value) AS max_value,
       max(r.value) FILTER (WHERE r.sample_time = l.lt) AS last_value
FROM r LEFT JOIN l ON l.window_start = r.window_start AND l.metric = r.metric
                   AND l.label IS NOT DISTINCT FROM r.label
GROUP BY r.window_start, r.metric, r.label
"""


def metric_rollup_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute summary of every monitored series over the whole history."""
    return monitoring.rollup(read_table(spark, tables_dir, "metric_samples"))


LOAD_LATENCY_BY_DAY_SQL = """
SELECT CAST(ingestion_time AS DATE) AS day, count(*) AS rows, count(lag) AS loaded_rows,
       min(lag) AS min_lag_s, avg(lag) AS mean_lag_s, max(lag) AS max_lag_s,
       count(*) FILTER (WHERE lag > 3600) AS late_rows
FROM (SELECT *, (epoch_us(created_at) - epoch_us(ingestion_time)) / 1e6 AS lag FROM fact_hourly)
GROUP BY 1
"""


def load_latency_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay between fetching and loading forecasts, per ingestion day."""
    return volumes.load_latency_by_day(read_table(spark, tables_dir, "fact_hourly"))
