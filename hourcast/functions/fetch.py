"""Expressions over recorded API requests: outcome classification and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourcast.schemas import PAYLOAD_SCHEMA, REQUESTED_VARIABLES

# Time zone every forecast is requested in.
FORECAST_TIMEZONE = "Europe/Paris"

# Spark's reader would take text in single quotes, and bare words like INF or NaN, for JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def is_json(body: Column) -> Column:
    """Whether the whole body is one JSON value. Repeated keys are allowed, text after the value isn't."""
    in_array = F.from_json(F.concat(F.lit("["), body, F.lit(",0]")), "array<string>", _STRICT)
    return F.coalesce(F.size(in_array) == 2, F.lit(False))


def parsed_body(body: Column) -> Column:
    """The body as a variant, or NULL when it is not JSON (truncated text included).

    A variant can't hold an object that repeats a key. Such a body is read with
    the payload schema first, where the last value of a key counts.
    """
    without_repeats = F.try_parse_json(F.to_json(decode_payload(body)))
    return F.when(is_json(body), F.coalesce(F.try_parse_json(body), without_repeats))


def hourly_keys(body: Column) -> Column:
    """The distinct keys of the body's ``hourly`` object in ascending order."""
    hourly = F.from_json(body, "hourly map<string,string>", _STRICT)["hourly"]
    return F.array_sort(F.array_distinct(F.map_keys(hourly)))


def decode_payload(body: Column) -> Column:
    """The body decoded against the declared payload schema.

    Fields outside the schema are dropped and missing ones are NULL, so the
    stored documents keep one shape whatever the API adds.
    """
    return F.from_json(body, PAYLOAD_SCHEMA, _STRICT)


def fetch_failure(status: Column, decoded: Column) -> Column:
    """'network' (no status), 'http' (400 or more), 'decode' (no JSON body) or NULL."""
    return (
        F.when(status.isNull(), F.lit("network"))
        .when(status >= 400, F.lit("http"))
        .when(~decoded, F.lit("decode"))
    )


def variant_number(v: Column, path: str) -> Column:
    """A JSON number at ``path`` as double; NULL when absent or of another type."""
    node = F.variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(node).rlike(_NUMERIC_VARIANT), F.try_variant_get(v, path, "double"))


def variant_string(v: Column, path: str) -> Column:
    """A JSON string at ``path``; NULL when absent or of another type."""
    node = F.variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(node) == F.lit("STRING"), F.try_variant_get(v, path, "string"))


def variant_array_length(v: Column, path: str) -> Column:
    """Length of a JSON array at ``path``; NULL when absent or not an array."""
    return F.array_size(F.try_variant_get(v, path, "array<variant>"))


def coordinate_text(x: Column) -> Column:
    """Shortest decimal text of a coordinate (43.6047), never in exponent form."""
    plain = x.cast("string")
    as_decimal = F.regexp_replace(F.regexp_replace(x.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
    return F.when(plain.contains("E"), as_decimal).otherwise(plain)


def request_url(base: str, latitude: Column, longitude: Column, variables: tuple[str, ...] = REQUESTED_VARIABLES,
                timezone: str = FORECAST_TIMEZONE) -> Column:
    """Form-encoded forecast request for one place."""
    hourly = "%2C".join(variables)
    return F.concat(
        F.lit(f"{base}?latitude="),
        F.url_encode(coordinate_text(latitude)),
        F.lit("&longitude="),
        F.url_encode(coordinate_text(longitude)),
        F.lit(f"&hourly={hourly}&timezone="),
        F.url_encode(F.lit(timezone)),
    )
