"""Run one job from the command line and store its result as Parquet.

    python -m trackline <job> <tables_dir> <output_dir>

``job`` is a job name from ``trackline.jobs`` (for example ``stage_results`` or
``route_metrics``); ``tables_dir`` holds the raw tables; the result replaces
``output_dir``. The session comes from ``spark-submit`` or a local session.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from trackline.jobs import analyses, lake, learned, models

JOB_MODULES = (models, analyses, lake, learned)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str]) -> None:
    if len(argv) != 3:
        raise SystemExit(__doc__)
    name, tables_dir, output_dir = argv
    job = find_job(name)
    spark = SparkSession.getActiveSession()
    if spark is None:
        from trackline.session import local_session

        spark = local_session()
    job(spark, tables_dir).write.mode("overwrite").parquet(output_dir)


if __name__ == "__main__":
    main(sys.argv[1:])
