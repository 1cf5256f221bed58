"""Command line: run one job over a folder of tables and write or show its result.

    python -m barworks core_layer /data/tables --out /data/out/core
    python -m barworks monthly_mart /data/tables --show 20
    python -m barworks --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from barworks.jobs import bars, features, layers, market, messages, model, reports, streams

MODULES = (bars, layers, features, model, reports, messages, streams, market)


def is_job(value, module) -> bool:
    """A public function of the module taking (spark, tables_dir, ...)."""
    if not callable(value) or getattr(value, "__module__", "") != module.__name__:
        return False
    params = list(inspect.signature(value).parameters.values())
    names = [p.name for p in params[:2]]
    rest_optional = all(p.default is not inspect.Parameter.empty or p.kind is p.VAR_KEYWORD for p in params[2:])
    return names == ["spark", "tables_dir"] and rest_optional


def find_job(name: str):
    """The job called ``name``; the layer-writing variant wins over the planned one."""
    for module in (layers, model, streams, messages, reports, features, bars, market):
        job = getattr(module, name, None)
        if not name.startswith("_") and is_job(job, module):
            return job
    raise SystemExit(f"unknown job {name!r}; use --list")


def job_names() -> list[str]:
    return sorted({
        name for module in MODULES for name, value in vars(module).items()
        if not name.startswith("_") and is_job(value, module)
    } - {"run_layout"})


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="barworks", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables as Parquet")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.tables:
        parser.error("job and tables are required")
    from pyspark.sql import SparkSession

    from barworks.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = find_job(args.job)(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
