"""Run one named job: ``python -m lockstep JOB ROOT OUTPUT`` (or through ``spark-submit``).

ROOT is the folder of tables; the job's result is written to OUTPUT as parquet. The session
comes from the environment (``spark-submit`` settings); set ``spark.checkpoint.dir`` to shared
storage on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from lockstep.functions.json import REPEATED_KEYS
from lockstep.plans.catalog import JOBS


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lockstep", description="Run a lockstep job.")
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB", help="job name: " + ", ".join(sorted(JOBS)))
    parser.add_argument("root", help="folder holding one parquet dataset per table")
    parser.add_argument("output", help="where to write the result (parquet); must not exist")
    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"lockstep-{args.job}").config(REPEATED_KEYS, "true").getOrCreate()
    JOBS[args.job](spark, args.root).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
