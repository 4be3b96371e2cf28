"""Command line: ``python -m ledgerlens <job> <root> [--out DIR] [--show N]``.

Runs one job over the archive tables in ``root`` (``transactions``,
``blocks``, ``api_pages``, ``refined_shards`` as Parquet) and prints the first
rows.  With ``--out``, jobs that write files (such as ``build_transfers`` or
``write_all_reports``) write them there; other jobs write their result there
as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerlens.plans.catalog import job, job_names
from ledgerlens.session import configure


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerlens")
    parser.add_argument("job", help="job name; 'list' prints them all")
    parser.add_argument("root", nargs="?", help="folder holding the archive tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return
    if not args.root:
        parser.error("root is required")
    spark = configure(SparkSession.builder.appName(f"ledgerlens {args.job}").getOrCreate())
    fn = job(args.job)
    if "out" in inspect.signature(fn).parameters and args.out:
        fn(spark, args.root, out=args.out).show(args.show, truncate=False)
        return
    result = fn(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
