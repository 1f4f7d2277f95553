"""Run one job from the command line.

    spark-submit --py-files obslake.zip -m obslake weather_daily_fact /data/landed --output /lake/out/daily
    python -m obslake climate_trends_monthly /data/landed --show 20

The job reads the landed tables under `tables_dir`; its result is written
as Parquet to `--output` (replacing what is there) or shown.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from obslake import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="obslake", description="Run one obslake job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder with weather_payloads, weather_sites, sdmx_payloads, dataset_specs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="last day of archive requests (yyyy-mm-dd)")
    parser.add_argument("--lake-root", help="folder of the lake that landing, refresh and ingest jobs write to")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    options = {name: value for name in ("as_of", "lake_root") if (value := getattr(args, name))}
    if unknown := options.keys() - inspect.signature(job).parameters:
        parser.error(f"{args.job} takes no --{min(unknown).replace('_', '-')}")
    spark = SparkSession.builder.appName(f"obslake-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
