"""Run one report from the command line and print its first rows.

    python -m tabulon list
    python -m tabulon price_report /data/raw --rows 20
    python -m tabulon quotes_load /data/raw --out /data/clean/quotes.parquet

Reports are the public functions of the ``tabulon.plans`` modules that take
``(spark, data_dir)`` and return a DataFrame.  ``--out`` writes the whole result as Parquet instead of
printing it.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

from tabulon import plans


def reports() -> dict[str, object]:
    """Every report function of the plan modules, by name."""
    found: dict[str, object] = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"tabulon.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = str(sig.return_annotation).rsplit(".", 1)[-1].strip("'>")
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tabulon", description=__doc__.splitlines()[0])
    parser.add_argument("report", help="report name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the whole result as Parquet here instead of printing")
    args = parser.parse_args(argv)
    available = reports()
    if args.report == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.report not in available or not args.data_dir:
        parser.error(f"unknown report or missing data_dir: {args.report}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tabulon-{args.report}").getOrCreate()
    result = available[args.report](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
