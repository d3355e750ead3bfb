"""Zoneless times: parsing, literals and distances, whatever the time zone of session and process."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of a forecast hour as the API returns it: yyyy-MM-ddTHH:mm.
FORECAST_HOUR_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"


def zoneless(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal. It passes as text: a datetime literal would be shifted by the process's zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Exact decimal seconds from one zoneless time to another, clock changes ignored."""
    return (end - start).cast("interval second").cast("decimal(18,6)")


def epoch_seconds(ts: Column) -> Column:
    """Exact decimal seconds from 1970-01-01 to a zoneless time read as UTC."""
    return seconds_between(zoneless(dt.datetime(1970, 1, 1)), ts)


def parse_forecast_hour(text: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of a ``yyyy-MM-ddTHH:mm`` text, else NULL.

    The layout is checked exactly; the cast then rejects impossible dates
    (30 February), hour 24 and minute 60. No time zone is applied, so an hour
    skipped by a clock change still parses as written. Invalid text gives
    NULL rather than an error under ANSI mode.
    """
    return F.when(text.rlike(FORECAST_HOUR_PATTERN), text.try_cast("timestamp_ntz"))
