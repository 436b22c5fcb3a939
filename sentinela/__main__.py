"""Command line: ``python -m sentinela list`` or
``python -m sentinela run JOB DATA_DIR [--out PATH]``."""

from __future__ import annotations

import argparse

from sentinela.jobs import JOBS


def main(argv=None) -> None:
    """Parse the command line and run it."""
    parser = argparse.ArgumentParser(prog="sentinela")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over the tables in DATA_DIR")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result here as Parquet (replacing it)")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(JOBS.items()):
            doc = (job.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"sentinela {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
