"""Run one job from the command line, e.g. under ``spark-submit``.

    spark-submit --py-files tripstack.zip tripstack/__main__.py build_raw_layer /data/trips \
        --param processed_date=20250905 --param root=/lake/raw --out /lake/reports/build_20250905

The job's result is written as Parquet to ``--out`` (replacing it), or its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tripstack.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripstack", description="Run one tripstack job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding trip_records, source_files, ... as Parquet")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)

    fn = getattr(jobs, args.job)
    accepted = inspect.signature(fn).parameters
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        if name not in accepted:
            parser.error(f"{args.job} takes no parameter {name!r}")
        default = accepted[name].default
        params[name] = int(value) if isinstance(default, int) and not isinstance(default, bool) else value

    spark = SparkSession.builder.appName(f"tripstack-{args.job}").getOrCreate()
    result = fn(spark, args.data_dir, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
