"""Sinks: report text files, stored tables and the shared work folder.

A report file is one key-sorted, tab-separated text file without header,
written into a new folder; writing into an existing folder fails and leaves
it untouched. Report results hold one row per group, so gathering them into
one sorted file is cheap; large tables (typed records, quarantine, rejects)
are written as Parquet by every task in parallel.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Fail if one of the output folders exists, before a job reads or writes anything."""
    for path in paths:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            raise FileExistsError(f"{path} exists already")


def write_report_text(df: DataFrame, path: str, keys: Sequence[str], text: str = "text",
                      single_file: bool = True, mode: str = "errorifexists") -> None:
    """Write ``text`` in ascending byte order of ``keys``, without header.

    With ``single_file`` (the default) the rows are gathered into one sorted
    file, which suits report results (one row per group). Otherwise the rows
    are range-partitioned by the keys and written by many tasks, the files
    being in key order by their part numbers. The default ``mode`` fails if
    ``path`` exists. No quoting or escaping, ``\\n`` after every line.
    """
    if single_file:
        ordered = df.repartition(1).sortWithinPartitions(*keys)
    else:
        ordered = df.orderBy(*keys)
    ordered.select(text).write.mode(mode).option("lineSep", "\n").text(path)


def read_report_text(spark: SparkSession, path: str) -> DataFrame:
    """Read one report folder back as (position, text), position 1-based in file order."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("file"),
        F.monotonically_increasing_id().alias("seq"),
    )
    w = Window.orderBy("file", "seq")
    return lines.select(F.row_number().over(w).cast("bigint").alias("position"), "text")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a table as Parquet, written by all tasks in parallel."""
    df.write.mode(mode).parquet(path)


def write_parts(df: DataFrame, path: str, column: str, most_values: int) -> None:
    """Store a new table partitioned by ``column``, which has at most ``most_values`` values.

    Spark sorts the rows of a task by that column before it writes them, which
    takes memory for all of them. With so few values, a task keeps a file open
    for each instead and passes its rows on.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    writers = conf.get(setting)
    conf.set(setting, str(max(int(writers), most_values)))
    try:
        df.write.mode("errorifexists").partitionBy(column).parquet(path)
    finally:
        conf.set(setting, writers)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir`` (or the directory set on the
    SparkContext). Only a local session without one gets a fresh private
    folder, since on a cluster every executor must see the same location.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tradelens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the shared folder, for one run's outputs."""
    return f"{checkpoint_dir(spark)}/runs/{name}-{uuid.uuid4().hex}"
