"""Command-line runner: ``python -m feedlens <command> ...``.

Commands:

* ``jobs`` lists the named jobs.
* ``job NAME --tables DIR [--out DIR] [--show N]`` runs one job over the
  tables in DIR and writes its result as Parquet to ``--out`` or shows rows.
* ``poll --tables DIR --store DIR`` runs one incremental pass for the newest
  landed poll into the store (seeded with the tables) and shows its report.
* ``stream --landing DIR --store DIR [--every '30 minutes']`` keeps the
  store current as polls land in DIR, until stopped.
"""

from __future__ import annotations

import argparse

from feedlens.plans import catalog
from feedlens.plans.poll import newest_landed_poll, poll_report, run_poll
from feedlens.plans.store import FeedStore
from feedlens.session import build_session
from feedlens.sources.tables import FeedTables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedlens", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the named jobs")
    job = sub.add_parser("job", help="run one named job")
    job.add_argument("name", choices=sorted(catalog.JOBS))
    job.add_argument("--tables", required=True)
    job.add_argument("--out")
    job.add_argument("--show", type=int, default=20)
    one = sub.add_parser("poll", help="one incremental pass for the newest landed poll")
    one.add_argument("--tables", required=True)
    one.add_argument("--store", required=True)
    stream = sub.add_parser("stream", help="keep a store current as polls land")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--store", required=True)
    stream.add_argument("--base", default=None, help="folder of tables the store starts from")
    stream.add_argument("--every", default="30 minutes")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name, fn in sorted(catalog.JOBS.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    spark = build_session(args.master)
    if args.command == "job":
        df = catalog.JOBS[args.name](spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=80)
    elif args.command == "poll":
        store = FeedStore(spark, args.store, base_dir=args.tables)
        responses = FeedTables(spark, args.tables).api_responses
        poll_id, as_of = newest_landed_poll(responses)
        poll_report(spark, run_poll(store, responses, poll_id, as_of)).show(50, truncate=60)
    else:
        from feedlens.streaming.jobs import poll_stream

        store = FeedStore(spark, args.store, base_dir=args.base)
        poll_stream(spark, args.landing, store, trigger={"processingTime": args.every}).awaitTermination()


if __name__ == "__main__":
    main()
