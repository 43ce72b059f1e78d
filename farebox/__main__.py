"""Command line: ``python -m farebox list`` or ``python -m farebox run JOB TABLES_DIR``.

``run`` prints the first rows of the job's result, with ``--out`` writes the
whole result as Parquet, and with ``--explain`` prints the physical plan.
What the job saved on the way is deleted at the end, except for named tables,
text outputs and steps that a later run resumes from.
"""

from __future__ import annotations

import argparse

from farebox.plans.catalog import jobs
from farebox.session import build_session, remove_saved_steps


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="farebox")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--master", help="Spark master, for example local[8]")
    run.add_argument("--explain", action="store_true",
                     help="print the formatted physical plan instead of running the job")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        for name, fn in catalog.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see 'python -m farebox list'")
    spark = build_session(args.master)
    result = catalog[args.job](spark, args.tables_dir)
    if args.explain:
        result.explain(mode="formatted")
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    remove_saved_steps(spark)


if __name__ == "__main__":
    main()
