"""Command-line runner for the queries and the writing jobs.

    python -m issuelens.cli list
    python -m issuelens.cli query top_closer_per_repo --tables /data/issues --out /out/top
    python -m issuelens.cli ingest-archive --archive '/data/archive/*.json.gz' --log /data/issue_log --rejects /data/rejects
    python -m issuelens.cli publish-archive --archive '/data/archive/*.json.gz' --topic /data/event_topic --rejects /data/rejects
    python -m issuelens.cli live-ingest --archive /data/archive --out /data/live --every "30 seconds"
    python -m issuelens.cli compact --log /data/issue_log
    python -m issuelens.cli stream-load --topic /data/issue_topic --log /data/issue_log --rejects /data/rejects --checkpoint /ck/load
    python -m issuelens.cli stream-flatten --topic /data/event_topic --out /data/issue_topic --checkpoint /ck/flatten
    python -m issuelens.cli stream-feed --topic /data/issue_topic --out /data/feed --checkpoint /ck/feed-1
    python -m issuelens.cli merge --table /data/issues_current --messages /data/issue_topic --rejects /data/rejects
    python -m issuelens.cli stream-summaries --topic /data/issue_topic --out /data/summaries --checkpoint /ck/sum --method keys

Streaming commands process what is available and stop, unless ``--every``
gives a trigger interval (for example ``"30 seconds"``) to keep running.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from issuelens.plans import jobs as batch_jobs
from issuelens.plans import queries, streams
from issuelens.session import build_session
from issuelens.sources.archive import read_archive_files
from issuelens.sources.topics import read_topic
from issuelens.streaming import jobs as stream_jobs
from issuelens.streaming import keyed_state, summaries


def available() -> dict:
    """Every named query and streaming query, by name."""
    found = {}
    for module in (queries, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                found[name] = fn
    return found


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="issuelens", description="Issue-activity analytics on Spark.")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the query names")

    q = sub.add_parser("query", help="run a named query and write its result")
    q.add_argument("name")
    q.add_argument("--tables", required=True, help="folder holding the stored tables")
    q.add_argument("--out", required=True)
    q.add_argument("--format", default="parquet")
    q.add_argument("--repo", help="one repository, where the query takes one")

    a = sub.add_parser("ingest-archive", help="archive .json.gz files to the issue log")
    a.add_argument("--archive", required=True, help="files or a glob of .json.gz archive files")
    a.add_argument("--log", required=True)
    a.add_argument("--rejects", required=True)

    p = sub.add_parser("publish-archive", help="archive .json.gz files to the raw event topic")
    p.add_argument("--archive", required=True, help="files or a glob of .json.gz archive files")
    p.add_argument("--topic", required=True, help="topic folder, or topic name with --kafka")
    p.add_argument("--rejects", required=True)
    p.add_argument("--kafka", help="bootstrap servers; writes a Kafka topic")

    v = sub.add_parser("live-ingest", help="archive files as they arrive, through both topics into the issue log")
    v.add_argument("--archive", required=True, help="folder where hourly .json.gz files appear")
    v.add_argument("--out", required=True, help="folder for topics, log, rejects and checkpoints")
    v.add_argument("--every", help="keep running with this trigger interval")

    c = sub.add_parser("compact", help="replace the small batches of an issue log by few files")
    c.add_argument("--log", required=True)

    for name, text in (
        ("stream-load", "issue topic to the issue log"),
        ("stream-flatten", "raw event topic to the issue topic"),
        ("stream-feed", "issue topic to a feed of event-stream frames"),
        ("stream-summaries", "open issues and top closers kept current from the issue topic"),
    ):
        s = sub.add_parser(name, help=text)
        s.add_argument("--topic", required=True, help="topic folder, or topic name with --kafka")
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--kafka", help="bootstrap servers; reads a Kafka topic")
        s.add_argument("--every", help="keep running with this trigger interval")
        if name == "stream-load":
            s.add_argument("--log", required=True)
            s.add_argument("--rejects", required=True)
            s.add_argument("--preview", action="store_true", help="print each batch")
        else:
            s.add_argument("--out", required=True)
        if name == "stream-feed":
            s.add_argument("--start", type=int, help="first offset to deliver")
            s.add_argument("--event", help="event name of every frame")
            s.add_argument("--latest", action="store_true", help="only messages after the first start")
        if name == "stream-flatten":
            s.add_argument("--to-kafka", action="store_true", help="--out is a Kafka topic of the same brokers")
        if name == "stream-summaries":
            s.add_argument("--method", choices=["buckets", "keys"], default="buckets")
            s.add_argument("--buckets", type=int, default=64)

    m = sub.add_parser("merge", help="upsert issue-topic messages into the keyed table")
    m.add_argument("--table", required=True)
    m.add_argument("--messages", required=True, help="topic folder of issue messages")
    m.add_argument("--rejects", required=True)
    m.add_argument("--base", help="issue log folder to seed a new table with")
    return parser


def _topic(spark, args, stream: bool):
    if args.kafka:
        return read_topic(spark, args.topic, "kafka", stream, {"kafka.bootstrap.servers": args.kafka})
    return read_topic(spark, args.topic, "parquet", stream)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(available())))
        return 0
    spark = build_session(args.master, app_name=f"issuelens-{args.command}")
    if args.command == "query":
        found = available()
        if args.name not in found:
            raise SystemExit(f"unknown query {args.name}; see 'list'")
        job = found[args.name]
        kwargs = {"repo": args.repo} if args.repo and "repo" in inspect.signature(job).parameters else {}
        job(spark, args.tables, **kwargs).write.mode("overwrite").format(args.format).save(args.out)
    elif args.command == "ingest-archive":
        batch_jobs.ingest_archive(read_archive_files(spark, args.archive), args.log, args.rejects)
    elif args.command == "publish-archive":
        sink = {"fmt": "kafka", "options": {"kafka.bootstrap.servers": args.kafka}} if args.kafka else {}
        batch_jobs.publish_archive(read_archive_files(spark, args.archive), args.topic, args.rejects, **sink)
    elif args.command == "compact":
        batch_jobs.compact_log(spark, args.log)
    elif args.command == "live-ingest":
        trigger = {"processingTime": args.every} if args.every else None
        for started in stream_jobs.start_live_ingest(spark, args.archive, args.out, trigger):
            started.awaitTermination()
    elif args.command == "merge":
        from issuelens.sources.issue_table import read_issue_log

        base = read_issue_log(spark, args.base) if args.base else None
        messages = read_topic(spark, args.messages)
        print(batch_jobs.merge_messages(spark, args.table, messages, args.rejects, base=base))
    else:
        trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
        source = _topic(spark, args, stream=True)
        if args.command == "stream-load":
            query = stream_jobs.start_load(source, args.log, args.rejects, args.checkpoint, args.preview, trigger)
        elif args.command == "stream-flatten":
            if args.to_kafka and not args.kafka:
                raise SystemExit("--to-kafka needs --kafka")
            sink = {"sink_format": "kafka", "options": {"kafka.bootstrap.servers": args.kafka}} if args.to_kafka else {}
            query = stream_jobs.start_flatten(source, args.out, args.checkpoint, trigger=trigger, **sink)
        elif args.command == "stream-summaries":
            if args.method == "keys":
                for started in keyed_state.run_pipeline(spark, source, args.out, args.checkpoint, trigger):
                    started.awaitTermination()
                return 0
            query = summaries.start_summaries(source, args.out, args.checkpoint, args.buckets, trigger)
        else:
            query = stream_jobs.start_feed(
                source, args.out, args.checkpoint, args.start, args.event, trigger=trigger, latest=args.latest
            )
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
