"""Run one job: ``python -m datataller <job> <base_dir> <output_dir>``.

The job reads the raw tables from ``base_dir`` (one Parquet per table) and
its result is written as Parquet into ``output_dir`` (replaced).  Jobs that also
write CSV files, warehouse tables or a model take their places as options, for
example ``--set csv_dir=/data/clean`` or ``--set fact_table=sales``.
"""

from __future__ import annotations

import argparse
import inspect

from datataller.plans import (catalogue, charts, churn, customers, erasure, etl, forecast, messages, readings,
                              readings_weather, sales, segments, star, weather)
from datataller.session import build_session


def available_jobs() -> dict:
    jobs = {}
    for module in (charts, readings, sales, customers, churn, messages, weather, catalogue, etl, star, erasure, forecast,
                   readings_weather, segments):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                jobs[name[:-4]] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="datataller", description=__doc__)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("base_dir", help="folder with one Parquet file per raw table")
    parser.add_argument("output_dir", help="where the job's result is written as Parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="options",
                        help="an option of the job: csv_dir, fact_table, summary_table, tables, location, model_path, endpoint, root")
    args = parser.parse_args(argv)
    options = dict(option.split("=", 1) for option in args.options)
    unknown = set(options) - set(inspect.signature(jobs[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown))}")
    spark = build_session(master=args.master, app_name=f"datataller-{args.job}")
    jobs[args.job](spark, args.base_dir, **options).write.mode("overwrite").parquet(args.output_dir)


if __name__ == "__main__":
    main()
