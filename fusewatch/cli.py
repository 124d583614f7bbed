"""Run one named job over a folder of tables and store its result.

    spark-submit fusewatch/cli.py incident_flagship /data/tables /data/out/incidents
    python -m fusewatch kpi_snapshot /data/tables /data/out/kpi --format json

The session's ``spark.checkpoint.dir`` must name a shared folder on a cluster;
``--checkpoint-dir`` sets it when the session has none.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession

from fusewatch.plans import queries
from fusewatch.session import build_session, checkpoint_folder


def job_names() -> list[str]:
    """Jobs that take (spark, tables_dir) and nothing else that is required."""
    names = []
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if fn.__module__ != queries.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters.values())
        required = [p for p in params if p.default is inspect.Parameter.empty]
        if [p.name for p in required] == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a fusewatch job and store its result.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "errorifexists"])
    parser.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)

    # A session already running in this process (a notebook, an embedding
    # application) is used as it is and left running; otherwise start one.
    spark = SparkSession.getActiveSession()
    owned = spark is None
    if owned:
        spark = build_session(args.master or os.environ.get("SPARK_MASTER", "local[*]"),
                              app_name=f"fusewatch-{args.job}",
                              shuffle_partitions=args.shuffle_partitions,
                              checkpoint_dir=args.checkpoint_dir)
    elif args.checkpoint_dir and not (spark.sparkContext.getCheckpointDir()
                                      or spark.conf.get("spark.checkpoint.dir", None)):
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if not checkpoint_folder(spark):
        print("warning: spark.checkpoint.dir is not set; ordered jobs will persist instead",
              file=sys.stderr)
    result = getattr(queries, args.job)(spark, args.tables_dir)
    writer = result.write.mode(args.mode).format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)
    if owned:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
