"""Run one job over a folder of landed tables and write its result.

    spark-submit --py-files inventa.zip -m inventa JOB ROOT OUTPUT [--format parquet] [--files N] [--set NAME=VALUE]

``JOB`` is a job name such as ``dataset_list`` or ``refresh_failure_risk``
(``--list`` prints them all).  Jobs that keep tables or stream checkpoints continue
from an earlier run when ``--set`` names the same place again.  ``fetch_inventory`` and
``usage_details_scan`` take the address of the service as ``ROOT``.  The session comes from ``spark-submit`` or the
environment; set ``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import importlib
import sys

_MODULES = [
    "inventa.plans.inventory",
    "inventa.plans.analysis",
    "inventa.plans.tables",
    "inventa.plans.refresh",
    "inventa.plans.history",
    "inventa.plans.provisioning",
    "inventa.plans.quality",
    "inventa.plans.adherence",
    "inventa.plans.capacity",
    "inventa.plans.followup",
    "inventa.plans.risk",
    "inventa.plans.usage",
    "inventa.plans.fetching",
    "inventa.plans.incidents",
    "inventa.plans.slowdowns",
    "inventa.plans.templates",
    "inventa.plans.access",
    "inventa.plans.critical",
    "inventa.plans.rebalancing",
    "inventa.plans.similar_names",
    "inventa.streaming.refresh",
    "inventa.streaming.ingest",
    "inventa.streaming.overdue",
    "inventa.streaming.periods",
]


def jobs() -> dict:
    """Every ``<name>_job(spark, root)`` function of the job modules, by name."""
    found = {}
    for name in _MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="inventa", description="Run one job over landed tables.")
    parser.add_argument("job", nargs="?", help="job name, for example dataset_list")
    parser.add_argument("root", nargs="?", help="folder holding the landed tables <name>.parquet, or the service to fetch from")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--files", type=int, default=None, help="bound on the number of output files")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE",
        help="a further argument of the job, for example database=inventory or output=/data/streams/completion",
    )
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not (args.job and args.root and args.output):
        parser.error("JOB, ROOT and OUTPUT are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; use --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"inventa-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.root, **dict(pair.split("=", 1) for pair in args.set))
    out = result.repartition(args.files) if args.files else result
    out.write.format(args.format).mode("errorifexists").save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
