"""Command line: run the jobs against a data folder.

    python -m pagewatch report --data DIR --as-of "2026-03-05 14:30:00" --store DIR [--event-table DIR]
    python -m pagewatch backfill --data DIR --first "..." --last "..." --store DIR
    python -m pagewatch event-table --data DIR --out DIR
    python -m pagewatch answer-calls --data DIR --out DIR
    python -m pagewatch ingest --log DIR --root DIR [--kafka-servers HOSTS --topic NAME]

Each command builds (or joins, under spark-submit) a Spark session with the
settings the jobs rely on.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    from pagewatch.session import build_session

    return build_session("pagewatch")


def _report(args) -> None:
    from pagewatch.plans import batch

    batch.run_report_job(_session(), args.data, args.as_of, args.store, event_table=args.event_table)


def _backfill(args) -> None:
    from pagewatch.operators import reports
    from pagewatch.plans import common
    from pagewatch.sources import sinks

    spark = _session()
    events = common.events(spark, args.data, common.WINDOW_FIELDS)
    sinks.write_report(reports.hourly_report_backfill(events, args.first, args.last), f"{args.store}/hourly")
    sinks.write_report(reports.bot_report_backfill(events, args.first, args.last), f"{args.store}/bots")
    sinks.write_report(reports.top_users_backfill(events, args.first, args.last), f"{args.store}/top_users")


def _event_table(args) -> None:
    from pagewatch.plans import batch

    batch.event_table_write_job(_session(), args.data, root=args.out)


def _answer_calls(args) -> None:
    from pagewatch.plans import api

    spark = _session()
    jobs = {
        "page_lookups": api.api_page_lookups_job, "user_page_lists": api.api_user_page_lists_job,
        "domain_page_counts": api.api_domain_page_counts_job, "domain_lists": api.api_domain_list_job,
        "active_users": api.api_active_users_job, "statuses": api.api_call_validation_job,
    }
    for name, job in jobs.items():
        job(spark, args.data).write.mode("overwrite").parquet(f"{args.out}/{name}")


def _ingest(args) -> None:
    from pagewatch.streaming import ingest

    spark = _session()
    if args.kafka_servers:
        decoded = ingest.decoded_log_stream(spark, "", fmt="kafka", **{
            "kafka.bootstrap.servers": args.kafka_servers, "subscribe": args.topic})
    else:
        decoded = ingest.decoded_log_stream(spark, args.log)
    wait = ingest.await_all if args.once else ingest.await_either
    wait(ingest.ingest(decoded, args.root, available_now=args.once))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pagewatch")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("report", help="run the hourly report job for one hour")
    p.add_argument("--data", required=True)
    p.add_argument("--as-of", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--event-table")
    p.set_defaults(run=_report)

    p = sub.add_parser("backfill", help="store the reports of every hourly run in a span")
    p.add_argument("--data", required=True)
    p.add_argument("--first", required=True)
    p.add_argument("--last", required=True)
    p.add_argument("--store", required=True)
    p.set_defaults(run=_backfill)

    p = sub.add_parser("event-table", help="decode the log once into the event table")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    p.set_defaults(run=_event_table)

    p = sub.add_parser("answer-calls", help="answer every logged call of the question endpoints")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    p.set_defaults(run=_answer_calls)

    p = sub.add_parser("ingest", help="keep the users and pages tables current from the log")
    p.add_argument("--log", default="")
    p.add_argument("--root", required=True)
    p.add_argument("--kafka-servers")
    p.add_argument("--topic", default="page-create")
    p.add_argument("--once", action="store_true", help="process what is available, then stop")
    p.set_defaults(run=_ingest)

    args = parser.parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main(sys.argv[1:])
