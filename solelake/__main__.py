"""Command line: run a pipeline stage against a feed and a warehouse folder.

    python -m solelake refresh --feed /data/order_feed.parquet --warehouse hdfs:///lake/sales
    python -m solelake refresh --csv /landing/orders --warehouse hdfs:///lake/sales
    python -m solelake gold --warehouse hdfs:///lake/sales
    python -m solelake stream-silver --landing /landing/orders --warehouse hdfs:///lake/sales \
        --checkpoint hdfs:///checkpoints/silver
    python -m solelake on-arrival --landing /landing/orders --warehouse hdfs:///lake/sales \
        --checkpoint hdfs:///checkpoints/refresh
    python -m solelake database-kpis --source-url jdbc:... --source-table clean_orders --target-url jdbc:... \
        --staging hdfs:///lake/staging

Databases take their user, password and driver from a properties file (one ``name=value`` a line).
The master and resources come from spark-submit or the environment.
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame

from solelake.plans.gold import GoldKeyError, build_gold
from solelake.plans.kpis_db import kpis_between_databases
from solelake.plans.refresh import run_full_refresh
from solelake.plans.warehouse import Warehouse
from solelake.schemas import CLEAN_SCHEMA, GOLD_TABLES
from solelake.session import build_session
from solelake.sources.feed import read_feed, read_feed_csv
from solelake.sources.layers import read_table
from solelake.streaming.arrivals import layer_report, run_on_arrival, stream_to_silver


def _properties(path: str | None) -> dict[str, str] | None:
    if path is None:
        return None
    with open(path, encoding="utf-8") as lines:
        return {k.strip(): v.strip() for k, _, v in (line.partition("=") for line in lines) if k.strip()}


def _report_keys(job: Callable[[], DataFrame]) -> int:
    """Show the key report of a KPI job; 1 if a key check failed, so that nothing was written."""
    try:
        job().show(truncate=False)
    except GoldKeyError as failure:
        failure.report.show(truncate=False)
        return 1
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="solelake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="raw load, validation, cleaned layer, copy and KPI tables")
    source = refresh.add_mutually_exclusive_group(required=True)
    source.add_argument("--feed", help="feed rows stored as Parquet")
    source.add_argument("--csv", help="folder of delivered CSV files")
    refresh.add_argument("--warehouse", required=True)
    gold = sub.add_parser("gold", help="KPI tables from the current cleaned layer")
    gold.add_argument("--warehouse", required=True)
    for name, purpose in [("stream-silver", "cleaned layer from newly landed feed files"),
                          ("on-arrival", "whole refresh, up to the KPI tables, for newly landed feed files")]:
        stream = sub.add_parser(name, help=purpose)
        stream.add_argument("--landing", required=True)
        stream.add_argument("--warehouse", required=True)
        stream.add_argument("--checkpoint", required=True)
        stream.add_argument("--max-files", type=int, default=None)
        stream.add_argument("--format", choices=["parquet", "csv"], default="csv", help="format of the landed files")
    database = sub.add_parser("database-kpis", help="KPI tables of one database from the cleaned layer in another")
    for side in ("source", "target"):
        database.add_argument(f"--{side}-url", required=True)
        database.add_argument(f"--{side}-properties", help="file with user, password and driver")
    database.add_argument("--source-table", required=True)
    database.add_argument("--staging", required=True, help="folder for KPI tables that aren't checked yet")
    database.add_argument("--partition-column", help="numeric column by which the source is read in parallel")
    database.add_argument("--lower-bound", type=int)
    database.add_argument("--upper-bound", type=int)
    database.add_argument("--partitions", type=int)
    args = parser.parse_args(argv)

    spark = build_session("solelake-" + args.command)
    if args.command == "database-kpis":
        return _report_keys(lambda: kpis_between_databases(
            spark, args.source_url, args.source_table, args.target_url, args.staging,
            partition_column=args.partition_column, lower_bound=args.lower_bound, upper_bound=args.upper_bound,
            num_partitions=args.partitions, source_properties=_properties(args.source_properties),
            target_properties=_properties(args.target_properties)))
    wh = Warehouse(args.warehouse)
    run_ts = dt.datetime.now(dt.timezone.utc)
    if args.command == "refresh":
        feed = read_feed(spark, args.feed) if args.feed else read_feed_csv(spark, args.csv)
        report = run_full_refresh(feed, wh, run_ts)
        report.show(truncate=False)
        # Without rejected rows nothing is appended to them; every other table must have been written.
        return int(not report.where("NOT written AND table_name != 'rejected'").isEmpty())
    elif args.command == "gold":
        return _report_keys(lambda: build_gold(read_table(spark, wh.clean, CLEAN_SCHEMA), wh.gold))
    elif args.command == "on-arrival":
        written = run_on_arrival(spark, args.landing, wh, args.checkpoint, args.max_files, args.format)
        layer_report(spark, wh, written).show(truncate=False)
        # Nothing is written when no file has landed; otherwise the KPI tables must have been.
        return int(any(written.values()) and not all(written[t] for t in GOLD_TABLES))
    else:
        stream_to_silver(spark, args.landing, wh, args.checkpoint, args.max_files, args.format)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
