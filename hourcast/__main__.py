"""Command line for the recurring jobs: ``python -m hourcast <job> ...``.

Run it with ``spark-submit`` (or plain ``python`` with PySpark installed);
the session comes from the environment, and ``spark.checkpoint.dir`` must
name a folder every executor can reach.

Jobs:

* ``ingest``       fetch every listed place and store its forecast as a raw document
* ``load``         transform every raw document into staging and promote it
* ``incremental``  load documents at or after the job's high-water mark
* ``promote``      promote pending staged rows into the fact table
* ``stream-load``  keep the fact table current from a folder of raw files
* ``dashboard``    print the monitoring panels of a table folder
"""

from __future__ import annotations

import argparse
import sys


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m hourcast", description=__doc__.split("\n\n")[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    ingest = jobs.add_parser("ingest", help="fetch every listed place and store the raw documents")
    ingest.add_argument("--places", required=True, help="JSON array of city, latitude and longitude")
    ingest.add_argument("--attempts", required=True, help="folder that keeps all request attempts")
    ingest.add_argument("--raw", required=True, help="store of raw documents")

    load = jobs.add_parser("load", help="transform raw documents into staging and promote them")
    load.add_argument("--warehouse", required=True)
    load.add_argument("--raw", required=True, help="raw documents (Parquet file or folder)")

    inc = jobs.add_parser("incremental", help="load documents at or after the job's mark")
    inc.add_argument("--warehouse", required=True)
    inc.add_argument("--raw", required=True)
    inc.add_argument("--job-name", default="forecast_transform")

    promote = jobs.add_parser("promote", help="promote pending staged rows")
    promote.add_argument("--warehouse", required=True)

    stream = jobs.add_parser("stream-load", help="keep the fact table current from arriving raw files")
    stream.add_argument("--warehouse", required=True)
    stream.add_argument("--raw", required=True, help="folder the raw files arrive in")
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--once", action="store_true", help="process what is there, then stop")

    dash = jobs.add_parser("dashboard", help="print the monitoring panels")
    dash.add_argument("--tables", required=True, help="folder holding metric_samples and collector_runs")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from pyspark.sql import SparkSession

    from hourcast.plans import jobs, load, reports
    from hourcast.sources.tables import read_locations
    from hourcast.sources.warehouse_tables import Warehouse
    from hourcast.streaming import flows

    spark = SparkSession.builder.appName(f"hourcast-{args.job}").getOrCreate()
    if args.job == "ingest":
        places, _incomplete = read_locations(spark, args.places)
        jobs.fetch_and_store(spark, places, args.attempts, args.raw).show(truncate=False)
    elif args.job == "load":
        load.transform_and_load(spark, Warehouse(args.warehouse), args.raw).show(truncate=False)
    elif args.job == "incremental":
        load.incremental_load(spark, Warehouse(args.warehouse), args.raw, args.job_name).show(truncate=False)
    elif args.job == "promote":
        print(load.promote_staging(spark, Warehouse(args.warehouse)))
    elif args.job == "stream-load":
        trigger = {"availableNow": True} if args.once else None
        query = flows.stream_load_fact(spark, Warehouse(args.warehouse), args.raw, args.checkpoint, trigger=trigger)
        flows.run_to_completion(query)
    elif args.job == "dashboard":
        panels = reports.dashboard_refresh(spark, args.tables).orderBy("panel", "metric", "label", "sample_time")
        panels.show(panels.count(), truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
