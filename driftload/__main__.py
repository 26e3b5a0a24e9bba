"""Command line: ``python -m driftload ingest|run ...``.

    python -m driftload ingest --landing DIR --warehouse DIR [--database NAME] [--action recreate|create|purge]
    python -m driftload run JOB --landing DIR [--show N]

``ingest`` loads a landing folder into a warehouse and prints the per-table
summary; ``run`` executes one job of ``driftload.jobs`` (for example
``cross_version_rollup``) and prints its first rows.
"""

from __future__ import annotations

import argparse

from driftload import jobs
from driftload.plans import ingest as I
from driftload.plans.warehouse import Warehouse
from driftload.session import build_session
from driftload.sources.landing import read_landing


def main(argv=None):
    parser = argparse.ArgumentParser(prog="driftload")
    sub = parser.add_subparsers(dest="command", required=True)
    ing = sub.add_parser("ingest", help="load a landing folder into a warehouse")
    ing.add_argument("--landing", required=True)
    ing.add_argument("--warehouse", required=True)
    ing.add_argument("--database", default="driftload")
    ing.add_argument("--action", default="recreate", choices=I.ACTIONS)
    ing.add_argument("--master", default=None)
    run = sub.add_parser("run", help="run one job over a landing folder")
    run.add_argument("job")
    run.add_argument("--landing", required=True)
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "ingest":
        summary = I.ingest_dumps(spark, read_landing(spark, args.landing), Warehouse(args.warehouse, args.database), args.action)
        if summary is not None:
            summary.orderBy("version_table").show(1000, truncate=False)
    else:
        fn = getattr(jobs, args.job, None)
        if fn is None or args.job.startswith("_"):
            parser.error(f"unknown job {args.job!r}")
        fn(spark, args.landing).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
