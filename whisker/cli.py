"""Command line: run one job over a folder of input tables.

    spark-submit --py-files whisker.zip whisker/cli.py hits_to_detections \\
        --tables /data/tables --out /data/results/detections

Every `<name>_job(spark, tables_dir)` function of the library is a job; the
result is written as Parquet to --out, or counted when --out is omitted.
"""

from __future__ import annotations

import argparse
import importlib

MODULES = [
    "whisker.sources.corpus", "whisker.sources.landmarks", "whisker.sources.labels",
    "whisker.sources.examples", "whisker.sources.models", "whisker.operators.corpus",
    "whisker.operators.boxes", "whisker.operators.training", "whisker.operators.patches",
    "whisker.operators.images", "whisker.operators.detection", "whisker.plans.end_to_end",
    "whisker.streaming.hit_streams", "whisker.streaming.image_streams",
]


def jobs() -> dict:
    """Job name -> function, from the `*_job` functions of the modules."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv=None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(description="Run one whisker job over a folder of input tables.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"whisker-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
