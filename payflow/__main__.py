"""Run one job by name: python -m payflow JOB RAW_DIR [--out PATH] [--show N]."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from payflow.plans.catalog import JOBS
from payflow.sources.tables import WORKSPACE_CONF, write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="payflow", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("raw_dir", help="folder holding the raw landing tables")
    parser.add_argument("--out", help="write the result as a Parquet table here")
    parser.add_argument("--workspace", help="shared folder for tables the job writes")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"payflow-{args.job}").config("spark.sql.session.timeZone", "UTC")
    if args.workspace:
        builder = builder.config(WORKSPACE_CONF, args.workspace)
    spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.raw_dir)
    if args.out:
        write_table(result, args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
