"""Command line: run one job over a folder of raw exports.

    python -m shopmarts list
    python -m shopmarts <job> <source_dir> [--out PATH] [--format parquet|csv|json] [--show N]
        [--expected PATH] [--source-format parquet|csv]

Without ``--out`` the first rows are printed; with it the result is written
(replacing PATH). The session comes from ``spark-submit`` settings when run
that way, or is a local session otherwise.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shopmarts import jobs


def available_jobs() -> dict:
    """Jobs of :mod:`shopmarts.jobs` that need a session, a source folder and at most an expectations table."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        if [p.name for p in params[:2]] == ["spark", "source_dir"] and all(
                p.name == "expected" or p.default is not inspect.Parameter.empty for p in params[2:]):
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shopmarts", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source_dir", nargs="?", help="folder with the raw exports")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--expected", help="Parquet table (metric, expected) for full_refresh and baseline_validation")
    parser.add_argument("--source-format", default="parquet", choices=["parquet", "csv"],
                        help="format of the raw exports; csv is for full_refresh")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.job == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir; try 'list'")
    from pyspark.sql import SparkSession

    from shopmarts.session import build_session
    active = SparkSession.getActiveSession()
    spark = active or build_session()
    options = {}
    if "expected" in inspect.signature(registry[args.job]).parameters:
        if not args.expected:
            parser.error(f"{args.job} needs --expected")
        options["expected"] = spark.read.parquet(args.expected)
    if args.source_format != "parquet":
        if "fmt" not in inspect.signature(registry[args.job]).parameters:
            parser.error(f"{args.job} reads Parquet exports only")
        options["fmt"] = args.source_format
    df = registry[args.job](spark, args.source_dir, **options)
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
        print(f"wrote {args.job} to {args.out}")
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
