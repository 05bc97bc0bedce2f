"""Command line: run one job over a folder of tables and write or show its result.

    python -m riskflow list
    python -m riskflow run score_topic_transactions /data/tables --out /data/out/scored
    python -m riskflow run train_boosted_job /data/tables --master local[8] --show 5
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskflow.plans import features, landed, payments, predictions, production, scored_reports, topic_reports, training
from riskflow.streaming import daily_topic, topic_streams

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: fn
    for module in (landed, payments, scored_reports, predictions, topic_reports, features, training, production, topic_streams, daily_topic)
    for name, fn in vars(module).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
    and fn.__code__.co_varnames[:2] == ("spark", "tables_dir")
    and fn.__code__.co_argcount - len(fn.__defaults__ or ()) == 2
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="riskflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    from riskflow.session import build_session

    spark = build_session(args.master, app_name=f"riskflow-{args.job}")
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
