"""Queries without a SQL statement, checked against plain-Python versions."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from hourcast.plans import queries as q
from hourcast.sources.tables import read_table

from .conftest import data_dir

FOLDERS = ["sf0.001", "odd"]
LOADED = ("temperature_2m", "precipitation", "wind_speed_10m", "wind_direction_10m",
          "relative_humidity_2m", "pressure_msl", "cloud_cover")
DECIMALS = {"temperature_2m": (5, 2), "precipitation": (6, 2), "wind_speed_10m": (5, 2), "pressure_msl": (7, 2)}


def _raw_rows(spark, folder):
    return [r.asDict(recursive=True) for r in read_table(spark, data_dir(folder), "raw_forecasts").collect()]


def _parse(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%dT%H:%M")
    except ValueError:
        return None


def _strict_rows(doc):
    h = (doc.get("data") or {}).get("hourly")
    if h is None or any(h.get(k) is None for k in ("time",) + LOADED):
        return []
    n = max(len(h[k]) for k in ("time",) + LOADED)
    out = []
    for i in range(n):
        t = h["time"][i] if i < len(h["time"]) else None
        vals = {k: (h[k][i] if i < len(h[k]) else None) for k in LOADED}
        out.append((t, vals))
    return out


def _fits(value, precision, scale):
    if value is None:
        return True
    try:
        d = Decimal(repr(value)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return False
    return abs(d) < Decimal(10) ** (precision - scale)


@pytest.mark.parametrize("folder", FOLDERS)
def test_dropped_documents(spark, folder):
    expected = {}
    for doc in _raw_rows(spark, folder):
        data = doc.get("data")
        h = None if data is None else data.get("hourly")
        if h is None:
            expected[doc["_id"]] = ("no_payload", [])
            continue
        missing = sorted(k for k in ("time",) + LOADED if h.get(k) is None)
        if missing:
            expected[doc["_id"]] = ("missing_array", missing)
        elif max(len(h[k]) for k in ("time",) + LOADED) == 0:
            expected[doc["_id"]] = ("empty", [])
        elif not any(_parse(t) for t in h["time"]):
            expected[doc["_id"]] = ("untimed", [])
    got = {r._id: (r.reason, list(r.missing)) for r in q.dropped_documents(spark, data_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_conform_types_and_constraints(spark, folder):
    rows = []
    for doc in _raw_rows(spark, folder):
        for t, vals in _strict_rows(doc):
            if _parse(t) is not None:
                rows.append((doc["city"], _parse(t), doc["ingestion_timestamp"], vals))
    conformed = q.conform_types(spark, data_dir(folder)).collect()
    assert len(conformed) == len(rows)
    overflow_expected = sum(1 for *_, v in rows if not all(_fits(v[m], *DECIMALS[m]) for m in DECIMALS))
    assert sum(1 for r in conformed if r.overflow) == overflow_expected
    for r in conformed:
        if r.temperature_2m is not None:
            assert r.temperature_2m.as_tuple().exponent == -2

    dim_names = {r.city_name for r in read_table(spark, data_dir(folder), "city_dim").collect()}
    named = [r for r in rows if r[0] is not None]
    expected = {
        "city_not_null": sum(1 for r in rows if r[0] is None),
        "city_length": sum(1 for r in named if len(r[0]) > 100),
        "temperature_range": sum(1 for *_, v in rows if not _fits(v["temperature_2m"], 5, 2)),
        "precipitation_range": sum(1 for *_, v in rows if not _fits(v["precipitation"], 6, 2)),
        "wind_speed_range": sum(1 for *_, v in rows if not _fits(v["wind_speed_10m"], 5, 2)),
        "pressure_range": sum(1 for *_, v in rows if not _fits(v["pressure_msl"], 7, 2)),
        "city_known": sum(1 for r in named if r[0] not in dim_names),
        "fact_key_unique": len(named) - len({(r[0], r[1], r[2]) for r in named}),
    }
    got = {r.rule: r.violations for r in q.check_constraints(spark, data_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_city_names(spark, folder):
    cities = {d["city"] for d in _raw_rows(spark, folder) if d["city"] is not None}

    def norm(c):
        return unicodedata.normalize("NFC", c).strip().lower()

    groups = Counter(norm(c) for c in cities)
    got = {r.city: (r.normalized, r.variants) for r in q.city_name_variants(spark, data_dir(folder)).collect()}
    assert got == {c: (norm(c), groups[norm(c)]) for c in cities}

    def repair(c):
        if all(ord(ch) <= 0xFF for ch in c):
            try:
                return c.encode("latin-1").decode("utf-8")
            except UnicodeDecodeError:
                return c
        return c

    ids = {r.city_name: r.city_id for r in read_table(spark, data_dir(folder), "city_dim").collect()}
    got = {r.city: (r.repaired, r.city_id) for r in q.repair_city_names(spark, data_dir(folder)).collect()}
    assert got == {c: (repair(c), ids.get(repair(c))) for c in cities}


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_hours(spark, folder):
    fact = read_table(spark, data_dir(folder), "fact_hourly").collect()
    hours, rows = defaultdict(set), Counter()
    for r in fact:
        if r.city_id is not None:
            hours[r.city_id].add(r.observation_time)
            rows[r.city_id] += 1
    got = {r.city_id: (r.rows, r.approx_hours) for r in q.approx_distinct_hours(spark, data_dir(folder)).collect()}
    assert set(got) == set(rows)
    for city, (n, est) in got.items():
        exact = len(hours[city])
        assert n == rows[city]
        assert est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact
