"""Run one job from the command line.

    spark-submit --py-files tradelens.zip tradelens/__main__.py JOB TABLES_DIR [OUTPUT] [NAME=VALUE ...]
    python -m tradelens JOB TABLES_DIR [OUTPUT] [NAME=VALUE ...]

JOB is a function name in ``tradelens.jobs`` (for example
``value_range_per_country_year``). Without OUTPUT the first rows are shown;
with it the result is written there, refusing an existing path: as Parquet,
or by a report job as its sorted text file. NAME=VALUE sets a parameter of the
job, for example ``country=Chile``.
``reports_from_landing LANDING_DIR OUTPUT`` writes the eight report folders
from a landing folder of text files.
"""

from __future__ import annotations

import inspect
import sys


def main(argv: list[str]) -> int:
    if len(argv) < 2:
        print(__doc__)
        return 2
    from pyspark.sql import SparkSession

    from tradelens import jobs

    options = dict(a.split("=", 1) for a in argv[2:] if a.split("=", 1)[0].isidentifier() and "=" in a)
    argv = argv[:2] + [a for a in argv[2:] if a.split("=", 1)[0] not in options]
    name, tables_dir = argv[0], argv[1]
    job = getattr(jobs, name, None)
    if job is None or not callable(job) or name.startswith("_"):
        print(f"unknown job {name!r}")
        return 2
    spark = SparkSession.builder.appName(f"tradelens-{name}").getOrCreate()
    takes_output = len(inspect.signature(job).parameters) >= 3 and list(
        inspect.signature(job).parameters.values()
    )[2].default is inspect.Parameter.empty
    if takes_output:
        if len(argv) < 3:
            print(f"{name} needs an output folder")
            return 2
        job(spark, tables_dir, argv[2]).show(50, truncate=False)
        return 0
    if "path" in inspect.signature(job).parameters and len(argv) > 2:
        job(spark, tables_dir, path=argv[2], **options).show(50, truncate=False)
        return 0
    result = job(spark, tables_dir, **options)
    if len(argv) > 2:
        result.write.mode("errorifexists").parquet(argv[2])
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
