"""Command line: list the reports or run one against a data folder.

    python -m ledgerlens list
    python -m ledgerlens run retail_mom_growth /data/exports [--out /data/reports/mom] [--show 20]
    python -m ledgerlens run league_team_slice /data/exports --team Royals --season 2023 --season 2024
    python -m ledgerlens run staff_sliced_role_rates /data/exports --department Sales

``run`` prints the first rows, or with ``--out`` writes the whole result as
Parquet (replacing earlier output). Spark settings come from the usual
places (``spark-submit`` options, ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerlens.jobs import league, live, profile, retail, shop, staff

_MODULES = (retail, shop, staff, league, profile, live)
_PREFIXES = ("retail_", "shop_", "staff_", "league_", "raw_")


def reports() -> dict:
    """Every report job by name."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith(_PREFIXES) and callable(fn) and not name.isupper():
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report")
    run.add_argument("data_dir", help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print without --out")
    run.add_argument("--team", help="team to report on (league_team_slice)")
    run.add_argument("--season", dest="seasons", type=int, action="append", help="season to include; may be repeated")
    run.add_argument("--department", dest="departments", action="append",
                     help="department to include (staff_sliced_role_rates); may be repeated")
    args = parser.parse_args(argv)
    jobs = reports()
    if args.command == "list":
        print("\n".join(jobs))
        return 0
    if args.report not in jobs:
        parser.error(f"unknown report {args.report!r}; see 'list'")
    job = jobs[args.report]
    chosen = {k: v for k in ("team", "seasons", "departments") if (v := getattr(args, k)) is not None}
    if unknown := chosen.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.report} can't be filtered by {', '.join(sorted(unknown))}")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"ledgerlens {args.report}").getOrCreate()
    result = job(spark, args.data_dir, **chosen)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
