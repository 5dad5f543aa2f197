"""Run one job from the command line (locally or under spark-submit).

    python -m skyledger recent_weather_by_municipality --tables /data/wh --out /data/out/recent
    python -m skyledger list

A job that writes its own tables gets ``--out`` as its output folder; the
result of any other job is written there as Parquet.  Without ``--out`` the
first rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from skyledger.plans import as_written, feed, forecasts, history, landed, municipal, runlog, sql, timelines
from skyledger.streaming import jobs as streams

MODULES = [feed, forecasts, history, as_written, landed, municipal, runlog, sql, timelines, streams]

# Parameters through which a job takes its own output folder.
OUTPUT_PARAMS = ["out_dir", "history_dir", "summary_dir", "enriched_dir", "state_dir"]


def available_jobs() -> dict:
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] and not name.startswith("_"):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skyledger")
    parser.add_argument("job")
    parser.add_argument("--tables", help="folder of stored tables")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--as-of", help="local hour for point-in-time jobs, e.g. 2024-05-15T12:00")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            print(name)
        return
    fn = jobs[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = dt.datetime.fromisoformat(args.as_of)
    out_param = next((p for p in OUTPUT_PARAMS if p in params), None)
    if args.out and out_param:
        kwargs[out_param] = args.out
    spark = SparkSession.builder.appName(f"skyledger-{args.job}").getOrCreate()
    result = fn(spark, args.tables, **kwargs)
    if args.out and not out_param:
        result.write.mode("overwrite").parquet(args.out)
    elif not args.out:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
