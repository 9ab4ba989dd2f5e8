"""Run one job from the command line and write its result.

    spark-submit --py-files ledgerflow.zip ledgerflow/__main__.py \\
        statements.category_report /warehouse/ledgers /reports/category.parquet

The job is named ``<module>.<function>`` inside ``ledgerflow.plans`` and is
called with the session and the warehouse folder.  The result is written
as Parquet, or as one headed CSV file sorted by its columns when the
output ends in ``.csv``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from ledgerflow.sinks import files


def resolve(name: str):
    module_name, _, function = name.rpartition(".")
    if not module_name or not function:
        raise SystemExit(f"job must look like module.function, got {name!r}")
    module = importlib.import_module(f"ledgerflow.plans.{module_name}")
    job = getattr(module, function, None)
    if not callable(job):
        raise SystemExit(f"no job {function!r} in ledgerflow.plans.{module_name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function inside ledgerflow.plans")
    parser.add_argument("tables_dir", help="folder holding the <table>.parquet datasets")
    parser.add_argument("output", help="where to write the result (.csv for one CSV file)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerflow {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.tables_dir)
    if args.output.endswith(".csv"):
        files.write_report_csv(result, args.output, result.columns)
    else:
        files.write_new_parquet(result, args.output)


if __name__ == "__main__":
    main()
