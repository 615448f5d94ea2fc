"""Run one job over a folder of tables and write its result.

    python -m transitflow list
    python -m transitflow <job> <tables folder> <output folder> [--format parquet|csv|json]

The job names are the ``*_job`` functions of the ``transitflow.plans`` modules and of ``transitflow.streaming.live``
without the suffix, e.g. ``vehicle_positions`` or ``stop_pagerank``. The session
comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings
(master, memory, ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from transitflow.plans import alerts, feeds, ingest, journeys, models, network, quality, service, trends, trips, vehicles, weak_points, weather
from transitflow.streaming import live

MODULES = [feeds, ingest, quality, vehicles, trips, network, alerts, weather, models, service, trends, journeys, weak_points, live]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the modules by name."""
    out = {}
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_job") and callable(getattr(module, name)):
                out.setdefault(name[: -len("_job")], getattr(module, name))
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="transitflow", description="Run a transitflow job over a folder of tables.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables or not args.output:
        parser.error("give a known job name, a tables folder and an output folder")
    spark = SparkSession.builder.appName(f"transitflow-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
