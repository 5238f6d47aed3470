"""Command line: run a named job over a folder of input tables, or the monitor over live topics.

    python -m stillwater list
    python -m stillwater run channel_interrupts /data/tables /data/out/interrupts [--master local[*]]

    python -m stillwater feeder /data/landing /shared/feeder --once
    python -m stillwater monitor /shared/stage/manifest /shared/monitor --brokers host:9092
    python -m stillwater feeder /data/landing /shared/feeder --once
    python -m stillwater monitor /shared/stage/manifest /shared/monitor --log /shared/feeder/messages --once

A job's result is written as Parquet to the output folder (which must not exist).
The feeder appends the reports of new downloads below a folder to a stored log of the
station topics. The monitor subscribes to the feeds of a staged manifest, on a message queue or in
a stored log. Both go on where they stopped when they are started again.
On a cluster, submit this module with spark-submit and set spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from stillwater.plans import catalog, detection, ingest, jobs, network, streams, transport

MODULES = (ingest, detection, transport, catalog, jobs, streams, network)


def named_jobs() -> dict:
    """Public ``(spark, data_dir)`` functions of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _session(master: str | None):
    from pyspark.sql import SparkSession

    from stillwater.session import apply_settings, build_session

    if master:
        return build_session(master)
    spark = SparkSession.builder.getOrCreate()
    apply_settings(spark)
    return spark


def run_monitor(args: argparse.Namespace) -> int:
    """Starts the monitor's queries and waits until one fails or, with ``--once``, until all are done."""
    from stillwater.sources.manifest import read_manifest, route_topics
    from stillwater.streaming import monitor, queries

    spark = _session(args.master)
    topics = route_topics(read_manifest(spark, args.manifest))
    where = {"options": {"kafka.bootstrap.servers": args.brokers}} if args.brokers else {"fmt": "parquet", "path": args.log}

    def messages():
        return queries.message_stream(spark, topics=topics, **where)

    paths, every = monitor.MonitorPaths(args.out_dir), None if args.once else monitor.ALERT_TRIGGER
    running = [
        monitor.start_live_blocks(messages(), args.out_dir, every),
        monitor.start_alert_query(messages(), paths, every),
        monitor.start_quarantine_query(messages(), paths, every),
    ]
    return _wait(spark, running, args.once)


def run_feeder(args: argparse.Namespace) -> int:
    """Starts the feeder over downloaded text files and waits as the monitor does."""
    from stillwater.functions.frames import read_or_empty
    from stillwater.schema import MESSAGE_SCHEMA
    from stillwater.streaming import feeder, ingest

    spark = _session(args.master)
    sent = read_or_empty(spark, args.log, MESSAGE_SCHEMA) if args.log else spark.createDataFrame([], MESSAGE_SCHEMA)
    every = None if args.once else args.every
    running = feeder.start_feeder(lambda: ingest.landed_text_stream(spark, args.landing), sent, args.out_dir, every)
    return _wait(spark, running, args.once)


def _wait(spark, running, once: bool) -> int:
    if not once:
        spark.streams.awaitAnyTermination()
    for query in running:
        query.awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stillwater", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("name")
    run.add_argument("data_dir")
    run.add_argument("out_dir")
    run.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[*]")
    watch = sub.add_parser("monitor", help="store context blocks and alerts of live topics")
    watch.add_argument("manifest", help="folder of the staged manifest")
    watch.add_argument("out_dir", help="folder for blocks, alerts and checkpoints")
    source = watch.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="message queue to subscribe to")
    source.add_argument("--log", help="stored message log to follow")
    watch.add_argument("--once", action="store_true", help="stop after the messages that are there")
    watch.add_argument("--master", default=None)
    feed = sub.add_parser("feeder", help="append the reports of new downloads to the station topics")
    feed.add_argument("landing", help="folder that downloads land in")
    feed.add_argument("out_dir", help="folder for the topics' messages, rejected lines and checkpoints")
    feed.add_argument("--log", help="stored message log whose reports are sent already")
    feed.add_argument("--every", default="1 minute", help="how often to look for downloads")
    feed.add_argument("--once", action="store_true", help="stop after the downloads that are there")
    feed.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "feeder":
        return run_feeder(args)
    if args.command == "monitor":
        return run_monitor(args)

    available = named_jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.name not in available:
        parser.error(f"unknown job {args.name!r}; see 'list'")
    spark = _session(args.master)
    available[args.name](spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
