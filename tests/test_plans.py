"""Physical plans: pruning, pushdown, broadcasts and shuffles where intended."""

from __future__ import annotations

import datetime as dt
import re

from hourcast.operators import upkeep
from hourcast.operators import warehouse as ops
from hourcast.plans import load
from hourcast.plans import queries as q
from hourcast.sources.tables import read_table

from .conftest import data_dir


def _plan(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flatten_reads_only_the_arrays_it_uses(spark):
    plan = _plan(q.transform_documents(spark, data_dir("sf0.001")))
    assert "soil_moisture_0_to_7cm" not in plan and "hourly_units" not in plan
    # At most the round-robin spread of a scan with too few splits; never a keyed shuffle.
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan


def test_dimension_is_broadcast(spark):
    plan = _plan(q.resolve_city(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_fact_scan_is_limited_to_the_batch_range(spark):
    fact = read_table(spark, data_dir("sf0.001"), "fact_hourly")
    lo, hi = dt.datetime(2026, 3, 10), dt.datetime(2026, 3, 11)
    plan = _plan(ops.fact_keys_near(fact, ops.BatchSpan(lo, hi)))
    assert "GreaterThanOrEqual(ingestion_time" in plan and "LessThanOrEqual(ingestion_time" in plan
    assert "ReadSchema: struct<city_id:bigint,observation_time:timestamp_ntz,ingestion_time:timestamp_ntz>" in plan


def test_city_counts_aggregate_before_the_shuffle(spark):
    plan = _plan(q.raw_count_by_city(spark, data_dir("sf0.001")))
    assert plan.count("HashAggregate") >= 2 and "partial_count" in plan


def test_hot_place_is_counted_map_side(spark):
    # Made-up analysis rows: one place holds a third of them.
    rows = [("hot" if i % 3 == 0 else f"p{i % 50}", float(i % 40), None, float(i % 90), float(i % 30))
            for i in range(30_000)]
    flat = spark.createDataFrame(
        rows, "city string, temperature double, precipitation double, humidity double, wind_speed double"
    ).repartition(8)
    from hourcast.operators import analytics

    counts = analytics.value_counts(flat)
    plan = _plan(counts)
    assert "partial_count" in plan
    hot = counts.filter("city = 'hot' AND measure = 'temperature'").agg({"count": "sum"}).first()[0]
    assert hot == 10_000
    # Rows crossing the shuffle for the hot place are its distinct values, not its rows.
    assert counts.filter("city = 'hot' AND measure = 'temperature'").count() <= 40


def test_box_statistics_reuse_the_value_counts(spark):
    df = q.box_stats(spark, data_dir("sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final and "ReusedExchange" in final


def test_soil_measures_unfold_no_document(spark):
    folder = data_dir("sf0.001")
    plan = _plan(upkeep.with_soil_measures(read_table(spark, folder, "fact_hourly"), read_table(spark, folder, "raw_forecasts")))
    assert "Generate" not in plan and "source_doc_id" in plan


def test_constraint_keys_are_dealt_out_before_they_are_counted(spark):
    plan = _plan(q.check_constraints(spark, data_dir("sf0.001")))
    assert re.search(r"Arguments: hashpartitioning\(city_name.*, observation_time.*, ingestion_time.*REPARTITION_BY_COL", plan)
