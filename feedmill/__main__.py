"""Command line: run one job or report over a folder of landed tables.

    python -m feedmill QUERY TABLES_DIR [--out PATH] [--show N]
    python -m feedmill ingest|replay|refresh|repair TABLES_DIR --state DIR

QUERY is any function of (spark, tables_dir) in ``feedmill.plans.reports``
or ``feedmill.plans.runs``; ``--list`` prints them.  The result is written
as parquet to PATH, or its first N rows are shown.

The jobs with ``--state`` keep new messages, stored posts, cursors, quarantine and
checkpoints in DIR, where the next one carries on.  ``ingest`` is the scheduled run and
shows what it sent and stored per feed.  ``replay`` stores rejected messages that can be
read by now and shows their posts.  ``refresh`` brings scores and comment counts of stored
posts up to date, ``repair`` fills their missing creation times; both show the posts.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from feedmill.plans import reports, runs, upkeep
from feedmill.plans.ingest import reported_ingest
from feedmill.plans.snapshot import Snapshot
from feedmill.plans.workspace import open_workspace


def available() -> dict:
    found = {}
    for module in (reports, runs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def scheduled_run(spark: SparkSession, tables_dir: str, state_dir: str) -> DataFrame:
    """Publish and load with the state kept in ``state_dir``; posts sent and stored per feed."""
    s = Snapshot(spark, tables_dir)
    ws = open_workspace(s, state_dir)
    return reported_ingest(s.submissions, s.feeds, ws.cursors, ws.topic, ws.target, ws.checkpoint(), ws.quarantine)


def replay(spark: SparkSession, tables_dir: str, state_dir: str) -> DataFrame:
    """Store quarantined messages that can be read by now; the posts that this adds."""
    ws = open_workspace(Snapshot(spark, tables_dir), state_dir)
    return upkeep.replay_quarantine(spark, ws.quarantined, ws.target)


def refresh(spark: SparkSession, tables_dir: str, state_dir: str) -> DataFrame:
    """Bring scores and comment counts of stored posts up to date; the stored posts."""
    s = Snapshot(spark, tables_dir)
    ws = open_workspace(s, state_dir)
    upkeep.refresh_figures(ws.target, s.submissions)
    return ws.target.scan(spark)


def repair(spark: SparkSession, tables_dir: str, state_dir: str) -> DataFrame:
    """Fill missing creation times of stored posts from all messages, else the listings; the stored posts."""
    s = Snapshot(spark, tables_dir)
    ws = open_workspace(s, state_dir)
    ws.topic.ensure(spark)
    upkeep.repair_creation_times(ws.target, ws.topic.read(spark), s.submissions)
    return ws.target.scan(spark)


STATE_JOBS = {"ingest": scheduled_run, "replay": replay, "refresh": refresh, "repair": repair}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m feedmill", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--state", help=f"folder that keeps the state of {', '.join(STATE_JOBS)}")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        for name, fn in sorted(queries.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.query in STATE_JOBS and args.state:
        queries[args.query] = lambda spark, tables_dir: STATE_JOBS[args.query](spark, tables_dir, args.state)
    if args.query not in queries or not args.tables_dir:
        parser.error(f"unknown query {args.query!r} or missing TABLES_DIR or --state; see --list")
    spark = SparkSession.builder.appName(f"feedmill {args.query}").getOrCreate()
    result = queries[args.query](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
