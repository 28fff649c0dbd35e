"""Run one job from the command line.

    python -m finsentry JOB DATA_DIR [--out PATH] [--format parquet|csv|json] [--master URL]

DATA_DIR holds the tables as ``<table>.parquet``.  With ``--out`` the result is
written there (replacing earlier output); without it the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from finsentry.jobs import bank, compliance, crypto, cycles, ledger, models, streams
from finsentry.session import build_session

MODULES = (bank, ledger, compliance, crypto, models, cycles, streams)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                returns = inspect.signature(fn).return_annotation
                if params == ["spark", "data_dir"] and returns in ("DataFrame", DataFrame):
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m finsentry", description="Run one finsentry job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(f"finsentry-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
