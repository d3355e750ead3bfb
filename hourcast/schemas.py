"""Declared schemas of the raw documents and of the warehouse tables.

Reading with a declared schema (never inferred) keeps scans cheap, lets
Catalyst prune unused nested arrays, and makes a missing field read as NULL
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Hourly variables requested from the forecast API, in request order.
REQUESTED_VARIABLES = (
    "temperature_2m",
    "precipitation",
    "wind_speed_10m",
    "wind_direction_10m",
    "relative_humidity_2m",
    "pressure_msl",
    "soil_temperature_0_to_7cm",
    "soil_moisture_0_to_7cm",
    "cloud_cover",
)

# The seven variables loaded into the warehouse, in fact-table column order.
LOADED_MEASURES = (
    "temperature_2m",
    "precipitation",
    "wind_speed_10m",
    "wind_direction_10m",
    "relative_humidity_2m",
    "pressure_msl",
    "cloud_cover",
)

# Warehouse type of each loaded measure: fixed decimals or integers.
MEASURE_TYPES = {
    "temperature_2m": T.DecimalType(5, 2),
    "precipitation": T.DecimalType(6, 2),
    "wind_speed_10m": T.DecimalType(5, 2),
    "wind_direction_10m": T.IntegerType(),
    "relative_humidity_2m": T.IntegerType(),
    "pressure_msl": T.DecimalType(7, 2),
    "cloud_cover": T.IntegerType(),
}

DECIMAL_MEASURES = tuple(m for m in LOADED_MEASURES if isinstance(MEASURE_TYPES[m], T.DecimalType))
INTEGER_MEASURES = tuple(m for m in LOADED_MEASURES if isinstance(MEASURE_TYPES[m], T.IntegerType))

# Analysis-frame measure names and the raw variable each one reads.
ANALYSIS_MEASURES = {
    "temperature": "temperature_2m",
    "precipitation": "precipitation",
    "humidity": "relative_humidity_2m",
    "wind_speed": "wind_speed_10m",
}

# Longest city name the warehouse accepts.
CITY_NAME_MAX = 100

# Assumed forecast horizon of one document, in hours.
HOURS_PER_DOCUMENT = 168

HOURLY_SCHEMA = T.StructType(
    [T.StructField("time", T.ArrayType(T.StringType()))]
    + [T.StructField(v, T.ArrayType(T.DoubleType())) for v in REQUESTED_VARIABLES]
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("generationtime_ms", T.DoubleType()),
        T.StructField("utc_offset_seconds", T.IntegerType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("timezone_abbreviation", T.StringType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField(
            "hourly_units",
            T.StructType([T.StructField(v, T.StringType()) for v in ("time",) + REQUESTED_VARIABLES]),
        ),
        T.StructField("hourly", HOURLY_SCHEMA),
    ]
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("ingestion_timestamp", T.TimestampNTZType()),
        T.StructField("execution_date", T.StringType()),
        T.StructField("dag_run_id", T.StringType()),
        T.StructField("data", PAYLOAD_SCHEMA),
    ]
)

LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

DIM_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("latitude", T.DecimalType(8, 5)),
        T.StructField("longitude", T.DecimalType(8, 5)),
        T.StructField("region", T.StringType()),
    ]
)

_MEASURE_FIELDS = [T.StructField(m, MEASURE_TYPES[m]) for m in LOADED_MEASURES]

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("observation_time", T.TimestampNTZType()),
        T.StructField("ingestion_time", T.TimestampNTZType()),
    ]
    + _MEASURE_FIELDS
    + [
        T.StructField("source_doc_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("processed", T.BooleanType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("observation_time", T.TimestampNTZType()),
        T.StructField("ingestion_time", T.TimestampNTZType()),
    ]
    + _MEASURE_FIELDS
    + [
        T.StructField("source_doc_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

FACT_KEY = ("city_id", "observation_time", "ingestion_time")

LOAD_MARKS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("last_processed_timestamp", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

FETCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("dag_run_id", T.StringType()),
        T.StructField("execution_date", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("elapsed_ms", T.DoubleType()),
    ]
)

METRIC_SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("sample_time", T.TimestampNTZType()),
        T.StructField("metric", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

COLLECTOR_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("cycle_time", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("duration_ms", T.DoubleType()),
    ]
)

LOAD_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("source_doc_ids", T.ArrayType(T.StringType())),
    ]
)

# Declared schema of every stored table, by table name.
TABLE_SCHEMAS = {
    "raw_forecasts": RAW_SCHEMA,
    "locations": LOCATIONS_SCHEMA,
    "city_dim": DIM_SCHEMA,
    "staging_hourly": STAGING_SCHEMA,
    "fact_hourly": FACT_SCHEMA,
    "load_marks": LOAD_MARKS_SCHEMA,
    "fetch_log": FETCH_LOG_SCHEMA,
    "metric_samples": METRIC_SAMPLES_SCHEMA,
    "collector_runs": COLLECTOR_RUNS_SCHEMA,
    "load_ledger": LOAD_LEDGER_SCHEMA,
}
