"""Monitoring operators across day boundaries and with missing collections."""

from __future__ import annotations

import datetime as dt

from hourcast.operators import monitoring

T0 = dt.datetime(2026, 3, 1, 23, 59, 30)


def _runs(spark, rows):
    return spark.createDataFrame(rows, "cycle_time timestamp_ntz, source string, ok boolean, error string, duration_ms double")


def _cycle(i):
    return T0 + dt.timedelta(seconds=15 * i)


def test_running_errors_and_streaks_cross_midnight(spark):
    # Made-up collection history: mongodb fails in cycles 1-3 (across midnight) and 5.
    fails = {1, 2, 3, 5}
    rows = []
    for i in range(8):
        rows.append((_cycle(i), "mongodb", i not in fails, None, 1.0))
        rows.append((_cycle(i), "postgresql", True, None, 1.0))
    rows.append(rows[2])  # a stored copy
    runs = _runs(spark, rows)
    totals = {(r.cycle_time, r.source): r.total for r in monitoring.collection_errors(runs).collect()}
    assert [totals[(_cycle(i), "mongodb")] for i in range(1, 8)] == [1, 2, 3, 3, 4, 4, 4]
    assert not any(s == "postgresql" for _, s in totals)
    streaks = sorted((r.started, r.ended, r.cycles) for r in monitoring.collector_outage_streaks(runs).collect())
    assert streaks == [(_cycle(1), _cycle(3), 3), (_cycle(5), _cycle(5), 1)]


def test_last_collection_needs_one_source(spark):
    one_down = _runs(spark, [(_cycle(0), "mongodb", False, "x", 1.0), (_cycle(0), "postgresql", True, None, 1.0)])
    assert monitoring.last_collection(one_down).first().last_success == _cycle(0)
    both_down = _runs(spark, [(_cycle(0), "mongodb", True, None, 1.0), (_cycle(1), "mongodb", False, "x", 1.0),
                              (_cycle(1), "postgresql", False, "x", 1.0)])
    r = monitoring.last_collection(both_down).first()
    assert r.last_success == _cycle(0)
    assert r.epoch_ms == int((_cycle(0) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def test_held_values_carry_over_days_and_gaps(spark):
    # Made-up samples: series a has values on day 1 only, b starts later, c is all NULL.
    rows = [
        (_cycle(0), "a", None, 1.0),
        (_cycle(1), "a", None, None),
        (_cycle(1), "b", "x", 5.0),
        (_cycle(3), "a", None, 2.0),
        (_cycle(3), "a", None, 3.0),
        (_cycle(6), "c", None, None),
        (_cycle(6) + dt.timedelta(days=2), "b", "x", None),
    ]
    samples = spark.createDataFrame(rows, "sample_time timestamp_ntz, metric string, label string, value double")
    got = {(r.sample_time, r.metric): r.value for r in monitoring.hold_last_value(samples).collect()}
    times = sorted({r[0] for r in rows})
    assert [got.get((t, "a")) for t in times] == [1.0, 1.0, 3.0, 3.0, 3.0]
    assert [got.get((t, "b")) for t in times] == [None, 5.0, 5.0, 5.0, 5.0]
    assert not any(m == "c" for _, m in got)


def test_volume_windows_align_to_epoch(spark):
    end = dt.datetime(2026, 3, 2, 0, 0, 7)
    rows = [
        (end - dt.timedelta(seconds=3), "forecast_raw_documents_total", None, 10.0),
        (end - dt.timedelta(seconds=1), "forecast_raw_documents_total", None, 11.0),
        (end, "forecast_raw_documents_total", None, None),
        (end - dt.timedelta(hours=1), "forecast_raw_documents_total", None, 1.0),
        (end, "forecast_staging_rows_total", None, 3.0),
    ]
    samples = spark.createDataFrame(rows, "sample_time timestamp_ntz, metric string, label string, value double")
    got = [(r.window_start, r.value) for r in monitoring.volume_over_time(samples).collect()]
    assert got == [(dt.datetime(2026, 3, 2, 0, 0, 0), 11.0)]


def test_mixed_rows_count_as_error_but_not_as_outage(spark):
    # Made-up cycle where one source reported both a failure and a success.
    rows = [
        (_cycle(0), "mongodb", True, None, 1.0),
        (_cycle(1), "mongodb", False, "x", 1.0),
        (_cycle(1), "mongodb", True, None, 1.0),
        (_cycle(2), "mongodb", False, "x", 1.0),
    ]
    runs = _runs(spark, rows)
    totals = {r.cycle_time: r.total for r in monitoring.collection_errors(runs).collect()}
    assert totals == {_cycle(1): 1, _cycle(2): 2}
    streaks = [(r.started, r.ended, r.cycles) for r in monitoring.collector_outage_streaks(runs).collect()]
    assert streaks == [(_cycle(2), _cycle(2), 1)]
