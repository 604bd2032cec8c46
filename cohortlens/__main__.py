"""Run one report from the command line.

    python -m cohortlens REPORT DATA_FOLDER [--param name=value ...] [--out PATH] [--show N]

REPORT is a job name from ``cohortlens.jobs`` without the ``_job`` suffix
(for example ``cohort_cost_deviation``); DATA_FOLDER holds
``bene_2008.parquet``, ``bene_2009.parquet`` and ``bene_2010.parquet``.
With ``--out`` the result is written as Parquet; otherwise the first rows
are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cohortlens import jobs
from cohortlens.session import local_session


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    names = sorted(n[: -len("_job")] for n in dir(jobs) if n.endswith("_job"))
    parser = argparse.ArgumentParser(prog="python -m cohortlens", description="Run a cohort report.")
    parser.add_argument("report", choices=names)
    parser.add_argument("data")
    parser.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=50)
    parser.add_argument("--local", metavar="CORES", help="run on this machine with so many cores (* for all)")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    # submitted work runs where spark-submit or the configuration says
    spark = local_session(cores=args.local) if args.local else SparkSession.builder.appName("cohortlens").getOrCreate()
    df = getattr(jobs, f"{args.report}_job")(spark, args.data, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
