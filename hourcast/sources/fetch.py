"""Fetching forecasts from the API on executors.

One GET per listed place, spread over ``partitions`` tasks: the partition
count caps how many requests run at once. A failed request (network error,
HTTP error or timeout) becomes a row with its error and never stops the
others. The transport is a parameter, so a run can replay recorded
responses instead of calling the network.

A task retry repeats its requests, so a job persists the attempts once
(as a fetch log) and derives raw documents and run outcomes from that
stored table, never from the live fetch twice.
"""

from __future__ import annotations

import datetime as dt
import time
import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.functions.fetch import request_url
from hourcast.operators.ingest import FORECAST_ENDPOINT

# A transport takes a URL and returns (http status or None, body or None, error or None).
Transport = Callable[[str], tuple]

REQUEST_TIMEOUT_S = 30.0

ATTEMPT_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("url", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("elapsed_ms", T.DoubleType()),
    ]
)


def http_transport(url: str, timeout: float = REQUEST_TIMEOUT_S) -> tuple:
    """GET ``url``; returns (status, body, error)."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as err:
        try:
            body = err.read().decode("utf-8", errors="replace") if err.fp is not None else None
        except (http.client.HTTPException, OSError):  # cut off in transit
            body = None
        return err.code, body, f"{err.code} {err.reason}"
    except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError) as err:
        return None, None, str(err)


def fetch_forecasts(locations: DataFrame, transport: Transport = http_transport, partitions: int = 6,
                    base: str = FORECAST_ENDPOINT) -> DataFrame:
    """One request attempt per listed place, made on executors."""
    with_urls = locations.select(
        "city", "latitude", "longitude", request_url(base, F.col("latitude"), F.col("longitude")).alias("url")
    )
    return with_urls.repartition(partitions).mapInPandas(_fetcher(transport), ATTEMPT_SCHEMA)


def _fetcher(transport: Transport):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for rec in batch.itertuples(index=False):
                started = time.perf_counter()
                requested_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                status, body, error = transport(rec.url)
                rows.append(
                    (rec.city, rec.latitude, rec.longitude, rec.url, requested_at, status, body, error,
                     (time.perf_counter() - started) * 1000.0)
                )
            out = pd.DataFrame(rows, columns=ATTEMPT_SCHEMA.fieldNames())
            out["http_status"] = out["http_status"].astype("Int32")
            yield out

    return fetch
