"""Table-folder entry points of the warehouse audits and forecast analyses, each with its result in plain SQL (DuckDB)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators import audit, forecasts, ingest
from hourcast.plans.queries import FLATTEN_HOURLY_SQL, LOADED_FACT_SQL, PARSE_HOUR_SQL
from hourcast.sources.tables import read_table

# The rows that documents yield, as the load would make them of an empty fact table, repeats included.
_YIELDED_SQL = LOADED_FACT_SQL[:LOADED_FACT_SQL.index("w AS (")].rstrip().rstrip(",")

VERIFY_FACT_TABLE_SQL = f"""
{_YIELDED_SQL},
c AS (
  SELECT f.city_id, CASE
    WHEN NOT EXISTS (SELECT 1 FROM raw_forecasts r WHERE r._id = f.source_doc_id) THEN 'orphaned'
    WHEN NOT EXISTS (SELECT 1 FROM t WHERE t.source_doc_id = f.source_doc_id AND t.city_id = f.city_id
                     AND t.observation_time = f.observation_time AND t.ingestion_time = f.ingestion_time) THEN 'unfounded'
    WHEN EXISTS (SELECT 1 FROM t WHERE t.source_doc_id = f.source_doc_id AND t.city_id = f.city_id
                 AND t.observation_time = f.observation_time AND t.ingestion_time = f.ingestion_time
                 AND (t.temperature_2m, t.precipitation, t.wind_speed_10m, t.wind_direction_10m, t.relative_humidity_2m,
                      t.pressure_msl, t.cloud_cover) IS NOT DISTINCT FROM
                     (f.temperature_2m, f.precipitation, f.wind_speed_10m, f.wind_direction_10m, f.relative_humidity_2m,
                      f.pressure_msl, f.cloud_cover)) THEN 'confirmed'
    ELSE 'differing' END AS class
  FROM fact_hourly f)
SELECT city_id, count(*) AS n_rows, count(*) FILTER (class = 'orphaned') AS orphaned, count(*) FILTER (class = 'unfounded') AS unfounded,
       count(*) FILTER (class = 'confirmed') AS confirmed, count(*) FILTER (class = 'differing') AS differing
FROM c GROUP BY city_id
"""


def verify_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fact rows of each city that their source documents confirm, contradict or don't know."""
    return audit.verify_fact(*[read_table(spark, tables_dir, t) for t in ("fact_hourly", "raw_forecasts", "city_dim")])


STREAM_LOAD_LAG_SQL = """
WITH listed AS (
  SELECT DISTINCT batch_id, committed_at, unnest(source_doc_ids) AS id FROM load_ledger WHERE committed_at IS NOT NULL),
known AS (
  SELECT l.*, row_number() OVER (PARTITION BY id ORDER BY committed_at, batch_id) = 1 AS own,
         epoch_us(committed_at) / 1e6 - epoch_us(r.fetched) / 1e6 AS lag
  FROM listed l JOIN (SELECT _id, min(ingestion_timestamp) AS fetched FROM raw_forecasts GROUP BY _id) r ON r._id = l.id)
SELECT b.batch_id, b.committed_at, count(*) FILTER (k.own) AS documents, count(*) FILTER (NOT k.own) AS replayed,
       min(lag) FILTER (k.own) AS min_lag_s, avg(lag) FILTER (k.own) AS mean_lag_s, max(lag) FILTER (k.own) AS max_lag_s
FROM load_ledger b LEFT JOIN known k ON k.batch_id = b.batch_id
WHERE b.committed_at IS NOT NULL GROUP BY b.batch_id, b.committed_at
"""


def stream_load_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay between fetch and commit of the documents of every committed micro-batch."""
    return audit.load_lag(read_table(spark, tables_dir, "load_ledger"), read_table(spark, tables_dir, "raw_forecasts"))


RAIN_SPELLS_SQL = """
WITH latest AS (
  SELECT city_id, observation_time AS t, precipitation AS p FROM fact_hourly WHERE city_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city_id, observation_time ORDER BY ingestion_time DESC) = 1),
marked AS (
  SELECT *, coalesce(p > 0, FALSE) AS wet, coalesce(lag(p > 0) OVER w AND t - lag(t) OVER w <= INTERVAL 1 HOUR, FALSE) AS goes_on
  FROM latest WINDOW w AS (PARTITION BY city_id ORDER BY t)),
numbered AS (
  SELECT *, count(*) FILTER (wet AND NOT goes_on) OVER (PARTITION BY city_id ORDER BY t) AS spell FROM marked)
SELECT city_id, min(t) AS spell_start, max(t) AS spell_end, count(*) AS hours, sum(p) AS total_precipitation, max(p) AS peak_precipitation
FROM numbered WHERE wet GROUP BY city_id, spell
"""


def rain_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of uninterrupted rain in each city's latest forecasts."""
    return forecasts.rain_spells(read_table(spark, tables_dir, "fact_hourly"))


FORECAST_ERROR_BY_LEAD_SQL = """
WITH f AS (
  SELECT *, CAST(observation_time AS DATE) - CAST(timezone('Europe/Paris', timezone('UTC', ingestion_time)) AS DATE) AS lead_days,
         row_number() OVER (PARTITION BY city_id, observation_time ORDER BY ingestion_time DESC) AS place
  FROM fact_hourly WHERE city_id IS NOT NULL),
long AS (
  SELECT city_id, observation_time, lead_days, place, unnest(['temperature_2m', 'precipitation', 'wind_speed_10m', 'pressure_msl']) AS measure,
         unnest([CAST(temperature_2m AS DOUBLE), precipitation, wind_speed_10m, pressure_msl]) AS v
  FROM f),
e AS (
  SELECT a.measure, a.lead_days, a.v - b.v AS e FROM long a JOIN long b USING (city_id, observation_time, measure)
  WHERE b.place = 1 AND b.lead_days <= 0 AND a.place > 1)
SELECT measure, CAST(lead_days AS INT) AS lead_days, count(e) AS pairs, avg(e) AS bias, avg(abs(e)) AS mean_abs_error, sqrt(avg(e * e)) AS rmse
FROM e WHERE e IS NOT NULL GROUP BY measure, lead_days
"""


def forecast_error_by_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast errors of four measures by days of lead."""
    return forecasts.forecast_error_by_lead(read_table(spark, tables_dir, "fact_hourly"))


def correct_temperature_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature forecasts of the last 7 days, corrected by what earlier ones teach."""
    return forecasts.correct_temperatures(read_table(spark, tables_dir, "fact_hourly"))


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field and type ever seen in a response, with its first and last sighting."""
    return ingest.payload_fields(read_table(spark, tables_dir, "fetch_log"))


# What becomes of every document's rows in a load into the given fact table.
ACCOUNT_FOR_LOAD_SQL = f"""
WITH docs AS (SELECT DISTINCT ON (_id) _id, city FROM raw_forecasts),
flat AS (SELECT DISTINCT * FROM ({FLATTEN_HOURLY_SQL})),
timed AS (
  SELECT *, {PARSE_HOUR_SQL.format(x='time')} AS t FROM flat),
tagged AS (
  SELECT x.source_doc_id AS id, d.city_id, x.t, r.ingested, CASE WHEN x.t IS NULL THEN 'untimed'
    WHEN r.city IS NULL OR length(r.city) > 100
      OR (x.temperature_2m IS NOT NULL AND TRY_CAST(CAST(x.temperature_2m AS VARCHAR) AS DECIMAL(5,2)) IS NULL)
      OR (x.precipitation IS NOT NULL AND TRY_CAST(CAST(x.precipitation AS VARCHAR) AS DECIMAL(6,2)) IS NULL)
      OR (x.wind_speed_10m IS NOT NULL AND TRY_CAST(CAST(x.wind_speed_10m AS VARCHAR) AS DECIMAL(5,2)) IS NULL)
      OR (x.pressure_msl IS NOT NULL AND TRY_CAST(CAST(x.pressure_msl AS VARCHAR) AS DECIMAL(7,2)) IS NULL) THEN 'rejected'
    WHEN d.city_id IS NULL THEN 'unmatched'
    WHEN EXISTS (SELECT 1 FROM fact_hourly f WHERE f.city_id = d.city_id AND f.observation_time = x.t AND f.ingestion_time = r.ingested)
      THEN 'existing' ELSE 'new' END AS class
  FROM timed x JOIN (SELECT DISTINCT _id, city, ingestion_timestamp AS ingested FROM raw_forecasts) r ON r._id = x.source_doc_id
  LEFT JOIN city_dim d ON d.city_name = r.city),
placed AS (
  SELECT *, class = 'new' AND row_number() OVER (PARTITION BY class, city_id, t, ingested ORDER BY id) = 1 AS first FROM tagged)
SELECT docs._id, docs.city, count(p.id) AS n_rows, count(*) FILTER (class = 'untimed') AS untimed, count(*) FILTER (class = 'rejected') AS rejected,
       count(*) FILTER (class = 'unmatched') AS unmatched, count(*) FILTER (class = 'existing') AS existing,
       count(*) FILTER (class = 'new' AND NOT first) AS repeated, count(*) FILTER (first) AS inserted
FROM docs LEFT JOIN placed p ON p.id = docs._id GROUP BY docs._id, docs.city
"""


# Two monitoring cycles after the last sample, the second without the warehouse.
MONITORING_CYCLE_SQL = """
WITH last AS (SELECT max(sample_time) AS t FROM metric_samples),
state AS (
  SELECT metric, label, value FROM metric_samples WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY metric, label ORDER BY sample_time DESC, value DESC) = 1),
raw AS (
  SELECT 'forecast_raw_documents_total' AS metric, CAST(NULL AS VARCHAR) AS label, CAST(count(*) AS DOUBLE) AS value FROM raw_forecasts
  UNION ALL SELECT 'forecast_raw_documents_by_city', city, count(*) FROM raw_forecasts GROUP BY city),
warehouse AS (
  SELECT 'forecast_processed_rows_total' AS metric, CAST(NULL AS VARCHAR) AS label, CAST(count(*) AS DOUBLE) AS value FROM fact_hourly
  UNION ALL SELECT 'forecast_processed_rows_by_city', d.city_name, count(*) FROM fact_hourly f JOIN city_dim d USING (city_id) GROUP BY d.city_name
  UNION ALL SELECT 'forecast_staging_rows_total', NULL, count(*) FROM staging_hourly
  UNION ALL SELECT 'forecast_staging_unprocessed_total', NULL, count(*) FILTER (processed = FALSE) FROM staging_hourly),
one_set AS (
  SELECT * FROM raw UNION ALL SELECT * FROM warehouse
  UNION ALL SELECT 'forecast_last_collection_timestamp', NULL, epoch(t + INTERVAL 15 SECOND) FROM last),
one AS (
  SELECT * FROM one_set UNION ALL
  SELECT * FROM state s WHERE NOT EXISTS (SELECT 1 FROM one_set o WHERE o.metric = s.metric AND o.label IS NOT DISTINCT FROM s.label)),
two_set AS (
  SELECT * FROM raw
  UNION ALL SELECT 'forecast_last_collection_timestamp', NULL, epoch(t + INTERVAL 30 SECOND) FROM last
  UNION ALL SELECT 'forecast_collection_errors_total', 'postgresql', 1 + coalesce(max(value), 0) FROM one
            WHERE metric = 'forecast_collection_errors_total' AND label = 'postgresql'),
two AS (
  SELECT * FROM two_set UNION ALL
  SELECT * FROM one s WHERE NOT EXISTS (SELECT 1 FROM two_set o WHERE o.metric = s.metric AND o.label IS NOT DISTINCT FROM s.label))
SELECT last.t + INTERVAL 15 SECOND AS sample_time, one.* FROM one, last
UNION ALL SELECT last.t + INTERVAL 30 SECOND, two.* FROM two, last
"""

# The outcome of a request for every listed place, answered by its latest recorded attempt.
LIVE_INGEST_SQL = """
WITH a AS (
  SELECT *, http_status < 400 AND body IS NOT NULL AND json_valid(body) AS good FROM fetch_log
  QUALIFY row_number() OVER (PARTITION BY city, latitude, longitude ORDER BY attempt_id DESC) = 1)
SELECT l.city, l.latitude, l.longitude, coalesce(a.good, FALSE) AS ok,
       CASE WHEN a.http_status IS NULL THEN 'network' WHEN a.http_status >= 400 THEN 'http' WHEN NOT a.good THEN 'decode' END AS failure,
       CASE WHEN a.good AND json_type(body, '$.hourly.time') = 'ARRAY' THEN CAST(json_array_length(body, '$.hourly.time') AS INT) END AS n_hours
FROM locations l LEFT JOIN a ON a.city = l.city AND a.latitude = l.latitude AND a.longitude = l.longitude
"""

# The same for the documents that no committed batch of the ledger lists.
RESUME_LOAD_SQL = f"""
WITH listed AS (SELECT committed_at IS NOT NULL AS done, unnest(source_doc_ids) AS id FROM load_ledger),
raw_forecasts AS (SELECT * FROM main.raw_forecasts r WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.done AND l.id = r._id))
SELECT a._id, EXISTS (SELECT 1 FROM listed l WHERE l.id = a._id) AS retried, n_rows, inserted, existing + repeated AS skipped,
       untimed + rejected + unmatched AS lost
FROM ({ACCOUNT_FOR_LOAD_SQL}) a
"""

PURGE_STAGING_SQL = """
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY city_name, observation_time, ingestion_time, temperature_2m, precipitation, wind_speed_10m, wind_direction_10m,
                               relative_humidity_2m, pressure_msl, cloud_cover, source_doc_id, processed ORDER BY id) AS place,
         EXISTS (SELECT 1 FROM city_dim d JOIN fact_hourly f USING (city_id)
                 WHERE d.city_name = s.city_name AND f.observation_time = s.observation_time AND f.ingestion_time = s.ingestion_time) AS stored
  FROM staging_hourly s),
c AS (SELECT city_name, CASE WHEN NOT coalesce(processed, FALSE) THEN 'waiting' WHEN stored THEN 'promoted' WHEN place > 1 THEN 'repeated' ELSE 'lost' END AS class FROM s)
SELECT city_name, count(*) AS n_rows, count(*) FILTER (class = 'waiting') AS waiting, count(*) FILTER (class = 'promoted') AS promoted,
       count(*) FILTER (class = 'repeated') AS repeated, count(*) FILTER (class = 'lost') AS lost
FROM c GROUP BY city_name
"""

COMPACT_FORECAST_HISTORY_SQL = """
WITH v AS (
  SELECT *, (temperature_2m, precipitation, wind_speed_10m, wind_direction_10m, relative_humidity_2m, pressure_msl, cloud_cover) AS m
  FROM fact_hourly WHERE city_id IS NOT NULL),
n AS (
  SELECT *, row_number() OVER w > 1 AND m IS NOT DISTINCT FROM lag(m) OVER w AS unchanged
  FROM v WINDOW w AS (PARTITION BY city_id, observation_time ORDER BY ingestion_time, id)),
g AS (
  SELECT *, count(*) FILTER (NOT unchanged) OVER (PARTITION BY city_id, observation_time ORDER BY ingestion_time, id) AS version FROM n)
SELECT city_id, observation_time, min(ingestion_time) AS valid_from,
       lead(min(ingestion_time)) OVER (PARTITION BY city_id, observation_time ORDER BY version) AS valid_to, count(*) AS n_fetches,
       any_value(temperature_2m) AS temperature_2m, any_value(precipitation) AS precipitation, any_value(wind_speed_10m) AS wind_speed_10m,
       any_value(wind_direction_10m) AS wind_direction_10m, any_value(relative_humidity_2m) AS relative_humidity_2m,
       any_value(pressure_msl) AS pressure_msl, any_value(cloud_cover) AS cloud_cover
FROM g GROUP BY city_id, observation_time, version
"""

BACKFILL_SOIL_MEASURES_SQL = """
WITH d AS (SELECT DISTINCT ON (_id) _id, data.hourly AS h FROM raw_forecasts),
f AS (
  SELECT f.id, d.h, list_position(d.h.time, strftime(f.observation_time, '%Y-%m-%dT%H:%M')) AS place
  FROM fact_hourly f LEFT JOIN d ON d._id = f.source_doc_id)
SELECT id, CASE WHEN place > 0 THEN h.soil_temperature_0_to_7cm[place] END AS soil_temperature_0_to_7cm,
       CASE WHEN place > 0 THEN h.soil_moisture_0_to_7cm[place] END AS soil_moisture_0_to_7cm
FROM f
"""
