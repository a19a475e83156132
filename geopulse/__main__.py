"""Command line: ``python -m geopulse list`` or ``python -m geopulse run NAME FOLDER``."""

from __future__ import annotations

import argparse

from geopulse.config import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="geopulse", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job on a data folder")
    run.add_argument("name")
    run.add_argument("folder")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--out", help="write the result as Parquet to this new path")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    from geopulse.plans.registry import JOBS

    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    spark = build_session(args.master)
    df = JOBS[args.name](spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(df.count())


if __name__ == "__main__":
    main()
