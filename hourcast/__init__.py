"""hourcast: hourly forecast time series on Spark.

The package collects nested JSON forecasts, flattens their parallel hourly
arrays into typed rows, loads them idempotently into a star schema (batch or
Structured Streaming) and computes descriptive statistics and pipeline-health
metrics, all as DataFrame-to-DataFrame operators.

Layout:

* ``schemas``     declared schemas of every table and of the raw document.
* ``functions``   column expressions (time parsing, decimal conformance,
                  name repair, request URLs, threshold bands).
* ``sources``     readers and writers (locations, raw store, warehouse
                  tables, the fetch transport).
* ``operators``   the data work: flattening, warehouse load, analytics,
                  volumes and monitoring.
* ``plans``       whole jobs (transform and load, incremental load, ingest,
                  reports) and the table-folder entry points.
* ``streaming``   the recurring flows as Structured Streaming queries.

``python -m hourcast`` runs the recurring jobs from the command line.
"""

__version__ = "0.1.0"

__all__ = ["functions", "operators", "plans", "schemas", "session", "sources", "streaming"]
