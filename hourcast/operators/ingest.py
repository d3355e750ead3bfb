"""Operators over fetch attempts: outcomes, payload profiles, raw documents.

A fetch attempt is one row of the fetch log: the request (place, requested
coordinates, run) and the response (status, body, error). An attempt
succeeds when its status is below 400 and its body is JSON; a failure never
stops the other attempts, it only becomes a row with a failure kind.
Bodies are parsed once into a variant and read with typed paths, inside
the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.time import epoch_seconds
from hourcast.functions.fetch import (
    decode_payload,
    fetch_failure,
    hourly_keys,
    is_json,
    parsed_body,
    request_url,
    variant_array_length,
    variant_number,
    variant_string,
)

# Public forecast endpoint the requests are built for.
FORECAST_ENDPOINT = "https://api.open-meteo.com/v1/forecast"

FIRST_HOURS = 3


def classify_attempts(attempts: DataFrame) -> DataFrame:
    """Attempts with ``v`` (parsed body), ``ok`` and ``failure`` columns."""
    v = parsed_body(F.col("body"))
    with_v = attempts.withColumn("v", v)
    failure = fetch_failure(F.col("http_status"), is_json(F.col("body")))
    return with_v.withColumn("failure", failure).withColumn("ok", F.col("failure").isNull())


def fetch_outcomes(attempts: DataFrame) -> DataFrame:
    """Success or failure kind of every attempt, and the hours a success returned."""
    c = classify_attempts(attempts)
    n_hours = F.when(F.col("ok"), variant_array_length(F.col("v"), "$.hourly.time")).cast("int")
    return c.select("attempt_id", "city", "ok", "failure", n_hours.alias("n_hours"))


def fetch_errors_by_city(attempts: DataFrame) -> DataFrame:
    """Attempts, failures by kind and failure rate per listed place."""
    c = classify_attempts(attempts)
    kind = F.col("failure")
    return (
        c.groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(~F.col("ok")).alias("failures"),
            F.count_if(kind == "network").alias("network"),
            F.count_if(kind == "http").alias("http"),
            F.count_if(kind == "decode").alias("decode"),
        )
        .withColumn("failure_rate", F.col("failures").cast("double") / F.col("attempts"))
    )


def profile_payloads(attempts: DataFrame) -> DataFrame:
    """Returned coordinates, time zone, elevation, hourly variables and hours.

    Only attempts with status 200 whose body is a JSON object are profiled.
    ``variables`` lists the keys of the hourly object (``time`` included) in
    ascending order.
    """
    c = attempts.withColumn("v", parsed_body(F.col("body")))
    objects = c.filter((F.col("http_status") == 200) & F.schema_of_variant(F.col("v")).startswith("OBJECT"))
    hourly_is_object = F.schema_of_variant(F.variant_get(F.col("v"), "$.hourly", "variant")).startswith("OBJECT")
    keys = hourly_keys(F.col("body"))
    return objects.select(
        "attempt_id",
        variant_number(F.col("v"), "$.latitude").alias("latitude"),
        variant_number(F.col("v"), "$.longitude").alias("longitude"),
        variant_string(F.col("v"), "$.timezone").alias("timezone"),
        variant_number(F.col("v"), "$.elevation").alias("elevation"),
        F.when(hourly_is_object, keys).alias("variables"),
        F.when(hourly_is_object, F.size(keys)).cast("int").alias("n_variables"),
        F.when(hourly_is_object, variant_array_length(F.col("v"), "$.hourly.time")).cast("int").alias("n_timestamps"),
    )


def first_hours(attempts: DataFrame, n: int = FIRST_HOURS) -> DataFrame:
    """The first ``n`` forecast hours of every JSON body with an hourly time array.

    Positions are literal paths, so no array is materialised beyond them.
    """
    v = F.col("v")
    c = attempts.select("attempt_id", parsed_body(F.col("body")).alias("v"))
    c = c.withColumn("L", variant_array_length(v, "$.hourly.time")).filter(F.col("L") > 0)

    def at(path: str, dtype: str):
        return F.array(*[F.try_variant_get(v, f"{path}[{i}]", dtype) for i in range(n)])

    picked = c.select(
        "attempt_id",
        "L",
        F.arrays_zip(
            at("$.hourly.time", "string").alias("time"),
            at("$.hourly.temperature_2m", "double").alias("temperature_2m"),
            at("$.hourly.precipitation", "double").alias("precipitation"),
            at("$.hourly.wind_speed_10m", "double").alias("wind_speed_10m"),
        ).alias("z"),
    )
    rows = picked.select("attempt_id", "L", F.posexplode("z").alias("position", "h"))
    return rows.filter(F.col("position") < F.col("L")).select(
        "attempt_id",
        F.col("position").cast("int").alias("position"),
        F.col("h.time").alias("time"),
        F.col("h.temperature_2m").alias("temperature_2m"),
        F.col("h.precipitation").alias("precipitation"),
        F.col("h.wind_speed_10m").alias("wind_speed_10m"),
    )


def document_id(attempt_id, requested_at):
    """A 24-hex-character document id: fetch second, then the attempt number.

    Distinct for distinct attempts, stable when a task is retried.
    """
    seconds = epoch_seconds(requested_at).cast("long")
    return F.concat(
        F.lpad(F.lower(F.hex(seconds)), 8, "0"),
        F.lpad(F.lower(F.hex(attempt_id)), 16, "0"),
    )


def wrap_documents(attempts: DataFrame) -> DataFrame:
    """Raw documents for the successful attempts, with their envelope.

    The place and requested coordinates come from the request, the payload
    is the body decoded against the declared payload schema, and the
    ingestion time is one clock reading per run: the run's last successful
    request, found from the runs' times alone, so no body is shuffled.
    """
    ok = classify_attempts(attempts).filter(F.col("ok"))
    clocks = ok.groupBy("dag_run_id").agg(F.max("requested_at").alias("run_clock"))
    return ok.join(clocks, "dag_run_id").select(
        "attempt_id",
        document_id(F.col("attempt_id"), F.col("requested_at")).alias("_id"),
        "city",
        "latitude",
        "longitude",
        F.col("requested_at").alias("timestamp"),
        F.col("run_clock").alias("ingestion_timestamp"),
        "execution_date",
        "dag_run_id",
        decode_payload(F.col("body")).alias("data"),
    )


def run_outcomes(attempts: DataFrame) -> DataFrame:
    """Per run: successes, errors, all attempts, and whether the run failed."""
    c = classify_attempts(attempts)
    return (
        c.groupBy("dag_run_id")
        .agg(
            F.count_if(F.col("ok")).alias("success_count"),
            F.count_if(~F.col("ok")).alias("error_count"),
            F.count(F.lit(1)).alias("total_cities"),
        )
        .withColumn("failed", F.col("success_count") == 0)
    )


def build_requests(locations: DataFrame, base: str = FORECAST_ENDPOINT) -> DataFrame:
    """The forecast request URL of every listed entry, repeats kept."""
    return locations.select("city", request_url(base, F.col("latitude"), F.col("longitude")).alias("url"))


def fetch_latency(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Request latency per place and outcome: attempts, median and 95th percentile.

    Latencies are continuous, so quantiles come from a bounded sketch whose
    rank error is at most ``1 / accuracy`` of the group size.
    """
    c = classify_attempts(attempts).filter(F.col("elapsed_ms").isNotNull())
    return c.groupBy("city", "ok").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.percentile_approx("elapsed_ms", [0.5, 0.95], accuracy).alias("q"),
        F.max("elapsed_ms").alias("max_ms"),
    ).select(
        "city", "ok", "attempts",
        F.col("q")[0].alias("median_ms"),
        F.col("q")[1].alias("p95_ms"),
        "max_ms",
    )


_JSON_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}
# Paths that a task adds up before it hands them on.
_HELD_PATHS = 100_000


def value_types(body: str) -> set[tuple[str, str]]:
    """Path and type of every value in a JSON text; all elements of an array share a path."""
    found, todo = set(), [("$", [json.loads(body, parse_int=float)])]
    while todo:
        path, values = todo.pop()
        types = set(map(type, values))
        found.update((path, _JSON_TYPES[t]) for t in types)
        if dict in types or list in types:
            for value in values:
                if type(value) is dict:
                    todo += [(f"{path}.{key}", [x]) for key, x in value.items()]
                elif type(value) is list:
                    todo.append((f"{path}[]", value))
    return found


def _sightings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def handed_on() -> pa.RecordBatch:
        # half a surrogate pair, which JSON can name, is no text
        paths = [path.encode("utf-8", "replace").decode() for path, _ in held]
        counts, first, last = zip(*held.values()) if held else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array([t for _, t in held], pa.string()), pa.array(counts, pa.int64()),
             pa.array(first, pa.timestamp("us")), pa.array(last, pa.timestamp("us"))],
            ["path", "type", "n", "first_seen", "last_seen"],
        )

    held: dict[tuple[str, str], tuple] = {}
    for batch in batches:
        for body, at in zip(batch.column("body").to_pylist(), batch.column("requested_at").to_pylist()):
            for key in value_types(body):
                n, first, last = held.get(key, (0, at, at))
                held[key] = n + 1, min(first, at), max(last, at)
            if len(held) > _HELD_PATHS:
                yield handed_on()
                held = {}
    yield handed_on()


def payload_fields(attempts: DataFrame) -> DataFrame:
    """Every path and type of value in the successful responses: how many have it, first and last seen.

    Bodies may hold any fields at any depth, which no declared schema can list, so
    each is walked in Python; a task hands on one row for each path and type.
    """
    failure = fetch_failure(F.col("http_status"), is_json(F.col("body")))
    bodies = attempts.filter(failure.isNull()).select("body", "requested_at")
    seen = bodies.mapInArrow(_sightings, "path string, type string, n long, first_seen timestamp_ntz, last_seen timestamp_ntz")
    return seen.groupBy("path", "type").agg(
        F.sum("n").alias("n_responses"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
