"""The report jobs agree with the queries they are made of."""

from __future__ import annotations

import pytest

from hourcast.operators import monitoring
from hourcast.plans import queries as q
from hourcast.plans import reports

from .conftest import data_dir

PANELS = {
    "raw_documents", "processed_rows", "staging_unprocessed", "processing_ratio", "raw_by_city",
    "processed_by_city", "volume_over_time", "collection_errors", "last_collection",
}


def test_dashboard_has_all_nine_panels(spark):
    tables = data_dir("sf0.01")
    rows = reports.dashboard_refresh(spark, tables).collect()
    assert {r.panel for r in rows} == PANELS
    latest = {(r.metric, r.label): r.value for r in q.latest_value(spark, tables).collect()}
    for r in rows:
        if r.panel in ("raw_documents", "processed_rows", "staging_unprocessed", "raw_by_city", "processed_by_city"):
            assert latest[(r.metric, r.label)] == r.value
    volume = q.volume_over_time(spark, tables).count()
    assert sum(1 for r in rows if r.panel == "volume_over_time") == volume
    last = q.last_collection(spark, tables).first()
    (panel,) = [r for r in rows if r.panel == "last_collection"]
    assert panel.sample_time == last.last_success and panel.value * 1000 == last.epoch_ms
    ratio = [r for r in rows if r.panel == "processing_ratio"]
    assert len(ratio) == 1 and ratio[0].band in ("red", "yellow", "green", None)
    assert all(r.metric == monitoring.COLLECTION_ERRORS for r in rows if r.panel == "collection_errors")


def test_analysis_report_matches_the_queries(spark):
    tables = data_dir("sf0.001")
    rows = reports.forecast_analysis_report(spark, tables).collect()
    by = {}
    for r in rows:
        by.setdefault(r.section, []).append(r)
    summary = {r.name: r.value for r in by["summary"]}
    s = q.summary_stats(spark, tables).first()
    # Floating-point sums may associate differently between the two plans.
    assert summary["n"] == s.n and summary["max"] == s.max and summary["std"] == pytest.approx(s.std)
    assert by["median"][0].value == q.median_value(spark, tables).first().median
    hist_n = sum(r.value for r in by["histogram"] if r.name == "n")
    assert hist_n == s.n
    box = {(r.city, r.measure, r.name): r.value for r in by["box"]}
    for b in q.box_stats(spark, tables).collect():
        assert box[(b.city, b.measure, "q3")] == b.q3 and box[(b.city, b.measure, "whisker_hi")] == b.whisker_hi
    ranks = {(r.city, r.name): r.value for r in by["documents_by_city"]}
    for c in q.rank_cities(spark, tables).collect():
        assert ranks[(c.city, "n")] == c.n and ranks[(c.city, "rank")] == c.rank
    assert by["city_series"][0].value == q.city_series(spark, tables).count()
