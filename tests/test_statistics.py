"""Statistics edge cases, checked against NumPy where a result is numeric."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.operators import analytics


def _frame(spark, rows):
    return spark.createDataFrame(
        rows, "city string, temperature double, precipitation double, humidity double, wind_speed double"
    )


def test_box_stats_on_known_values(spark):
    rows = [("A", float(v), 0.0, float(v), float(v)) for v in (1, 2, 3, 10)]
    stats = {r.measure: r for r in analytics.box_stats(_frame(spark, rows)).collect()}
    t = stats["temperature"]
    assert (t.n, t.q1, t.median, t.q3, t.whisker_lo, t.whisker_hi) == (4, 1.75, 2.5, 4.75, 1.0, 4.75)
    outliers = analytics.box_outliers(_frame(spark, rows)).collect()
    assert sorted((r.measure, r.value) for r in outliers) == [
        ("humidity", 10.0), ("temperature", 10.0), ("wind_speed", 10.0)]


def test_box_stats_match_numpy_on_random_groups(spark):
    rng = np.random.default_rng(7)
    rows = []
    for city in ("A", "B", "C"):
        for v in np.round(rng.normal(10, 5, 400), 1):
            rows.append((city, float(v), None, float(v) + 1, abs(float(v))))
    rows.append((None, 1.0, None, 1.0, 1.0))
    rows.append(("A", float("nan"), None, None, None))
    stats = {(r.city, r.measure): r for r in analytics.box_stats(_frame(spark, rows)).collect()}
    assert {c for c, _ in stats} == {"A", "B", "C"}
    for (city, measure), r in stats.items():
        idx = {"temperature": 1, "humidity": 3, "wind_speed": 4}[measure]
        vals = np.array([row[idx] for row in rows if row[0] == city and row[idx] is not None and not np.isnan(row[idx])])
        q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
        assert r.n == len(vals)
        assert r.q1 == pytest.approx(q1) and r.median == pytest.approx(med) and r.q3 == pytest.approx(q3)
        iqr = q3 - q1
        assert r.whisker_lo == pytest.approx(min(vals[vals >= q1 - 1.5 * iqr].min(), q1))
        assert r.whisker_hi == pytest.approx(max(vals[vals <= q3 + 1.5 * iqr].max(), q3))


def test_histogram_matches_numpy_including_edges(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.uniform(0, 11.9, 3000), 1).tolist() + [0.0, 11.9, 3.57, 7.14]
    rows = [("A", None, v, None, None) for v in vals] + [("A", None, None, None, None)]
    got = sorted(analytics.histogram(_frame(spark, rows)).collect(), key=lambda r: r.bin)
    counts, edges = np.histogram(vals, bins=30)
    assert [r.n for r in got] == counts.tolist()
    assert [r.lo_edge for r in got] == pytest.approx(edges[:-1].tolist())
    assert sum(r.n for r in got) == len(vals)


def test_histogram_of_constant_column(spark):
    rows = [("A", None, 0.0, None, None)] * 5
    got = sorted(analytics.histogram(_frame(spark, rows)).collect(), key=lambda r: r.bin)
    assert got[0].lo_edge == -0.5 and got[-1].hi_edge == 0.5
    assert [r.bin for r in got if r.n] == [15] and got[15].n == 5


def test_histogram_of_nothing_is_empty(spark):
    assert analytics.histogram(_frame(spark, [("A", None, None, None, None)])).collect() == []


def test_single_value_has_no_deviation(spark):
    r = analytics.summary_stats(_frame(spark, [("A", None, 2.5, None, None)])).first()
    assert (r.n, r.min, r.max, r.mean, r.std) == (1, 2.5, 2.5, 2.5, None)
    empty = analytics.summary_stats(_frame(spark, [("A", None, None, None, None)])).first()
    assert (empty.n, empty.min, empty.mean, empty.std) == (0, None, None, None)


def test_median_is_exact(spark):
    rows = [("A", None, float(v), None, None) for v in (5, 1, 4, 2)]
    assert analytics.median_value(_frame(spark, rows)).first().median == 3.0


def test_approx_quartiles_within_stated_rank_error(spark):
    vals = [float(v) for v in range(1, 10_001)]
    rows = [("A", v, None, v, v) for v in vals]
    r = {x.measure: x for x in analytics.approx_box_stats(_frame(spark, rows)).collect()}["temperature"]
    n = len(vals)
    for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
        rank = vals.index(q) + 1
        assert abs(rank - p * n) <= 0.01 * n + 1


def test_rank_breaks_ties_by_city_with_null_last(spark):
    docs = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("c",)], "city string")
    got = [(r.city, r.n, r.rank) for r in analytics.rank_cities(docs).orderBy("rank").collect()]
    assert got == [("c", 2, 1), ("a", 1, 2), ("b", 1, 3), (None, 1, 4)]


def test_an_outlier_repeated_many_times_keeps_every_repeat(spark):
    # Made-up rows: many equal outliers above a larger block of equal values.
    low = spark.range(100_000).select(F.lit("a").alias("city"), F.lit(1.0).alias("temperature"))
    high = spark.range(24_001).select(F.lit("a").alias("city"), F.lit(50.0).alias("temperature"))
    found = analytics.box_outliers(low.union(high), ("temperature",))
    assert found.groupBy("value").count().collect() == [(50.0, 24_001)]
