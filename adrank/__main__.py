"""Command line: ``spark-submit adrank/__main__.py <command> ...`` or ``python -m adrank``.

Commands:
  run-day   --tables DIR --top-ctr PATH --top-views PATH --run-date YYYY-MM-DD
            [--snapshot-ads PATH --snapshot-views PATH] [--k 20]
  backfill  --tables DIR --top-ctr PATH --top-views PATH --first-run DATE --last-run DATE
  catch-up  --tables DIR --top-ctr PATH --top-views PATH --start DATE --end DATE
  job       NAME --tables DIR --out PATH      run a ready-made job, write its result as Parquet
  jobs                                        list the ready-made jobs
"""

from __future__ import annotations

import argparse
import inspect
import sys

from adrank import jobs
from adrank.functions.days import to_day
from adrank.plans import daily
from adrank.plans.publish import RankingTargets


def _job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__
                  and not n.startswith("_"))


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="adrank", description="Daily ad-product rankings on Spark")
    sub = p.add_subparsers(dest="command", required=True)

    def targets(sp):
        sp.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
        sp.add_argument("--top-ctr", required=True)
        sp.add_argument("--top-views", required=True)
        sp.add_argument("--format", default="parquet", help="format of the published tables")
        sp.add_argument("--k", type=int, default=20)

    r = sub.add_parser("run-day", help="rank and publish the day before the run date")
    targets(r)
    r.add_argument("--run-date", required=True)
    r.add_argument("--snapshot-ads")
    r.add_argument("--snapshot-views")
    b = sub.add_parser("backfill", help="every daily run of a range, in one job")
    targets(b)
    b.add_argument("--first-run", required=True)
    b.add_argument("--last-run", required=True)
    c = sub.add_parser("catch-up", help="publish only the days the targets lack")
    targets(c)
    c.add_argument("--start", required=True)
    c.add_argument("--end", required=True)
    j = sub.add_parser("job", help="run a ready-made job and write its result")
    j.add_argument("name", choices=_job_names())
    j.add_argument("--tables", required=True)
    j.add_argument("--out", required=True)
    sub.add_parser("jobs", help="list the ready-made jobs")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "jobs":
        print("\n".join(_job_names()))
        return 0
    from adrank.session import build_session
    from adrank.tables import Tables
    spark = build_session(app_name=f"adrank-{args.command}")
    if args.command == "job":
        getattr(jobs, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
        return 0
    sources = Tables(spark, args.tables)
    targets = RankingTargets(args.top_ctr, args.top_views, args.format)
    if args.command == "run-day":
        snaps = None
        if args.snapshot_ads and args.snapshot_views:
            snaps = daily.SnapshotTargets(args.snapshot_ads, args.snapshot_views)
        cleared = daily.run_day(sources, targets, to_day(args.run_date), args.k, snaps)
    elif args.command == "backfill":
        cleared = daily.backfill(sources, targets, to_day(args.first_run), to_day(args.last_run),
                                 args.k)
    else:
        cleared = daily.catch_up(sources, targets, to_day(args.start), to_day(args.end), args.k)
    print({model: [d.isoformat() for d in days] for model, days in cleared.items()})
    return 0


if __name__ == "__main__":
    sys.exit(main())
