"""Command line: run one job over a study folder.

    python -m corridorlab JOB FOLDER [--out PATH] [--checkpoint-dir PATH] [--show N]

The job's result is written to ``--out`` as Parquet (or shown); report jobs
also write their own table under the checkpoint folder.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from corridorlab.plans import corridor, exports, headways, intersections, network, scenarios, travel_time
from corridorlab.session import apply_recommended, checkpoint_folder

JOB_MODULES = (intersections, travel_time, headways, corridor, network, exports, scenarios)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public functions of the plan modules that take ``(spark, folder)``."""
    found = {}
    for module in JOB_MODULES:
        for name in getattr(module, "__dict__", {}):
            fn = getattr(module, name)
            if name.startswith(("_", "build_")) or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code and code.co_varnames[:2] == ("spark", "folder"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write or show its result."""
    available = jobs()
    parser = argparse.ArgumentParser(prog="corridorlab", description="Run a corridorlab job over a study folder.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding the study's Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--checkpoint-dir", help="shared folder for written tables, if the session names none")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    builder = apply_recommended(SparkSession.builder.appName(f"corridorlab {args.job}"))
    spark = builder.config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate()
    if args.checkpoint_dir and not checkpoint_folder(spark):
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0
