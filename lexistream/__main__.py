"""Run one job over a folder of tables and write its result as Parquet to a new folder.

    python -m lexistream <job> <data_dir> <output_dir>
    python -m lexistream --list

The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` settings (master, ``spark.checkpoint.dir``, memory) apply.
"""

from __future__ import annotations

import sys

from lexistream.jobs import JOBS


def main(argv: list[str]) -> int:
    if argv[:1] == ["--list"]:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if len(argv) != 3 or argv[0] not in JOBS:
        print(__doc__, file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"lexistream-{argv[0]}").getOrCreate()
    JOBS[argv[0]](spark, argv[1]).write.parquet(argv[2])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
