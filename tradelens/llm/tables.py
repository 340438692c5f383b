"""Helpers shared by the operators: stored tables, tables of a folder, gapless numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.sources.sinks import new_run_dir


#: Folders that ``stored`` wrote for the result that is being built, if they are to be deleted after it.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder, by any path that Spark can read."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and read it back.

    What follows starts from files that every executor sees: a lost executor
    costs only its running tasks, and no later step computes ``df`` again.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    if (steps := _steps.get()) is not None:
        steps.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_result(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``build`` returns, then delete the tables that it stored on the way.

    If it fails, its tables stay for inspection.
    """
    steps: list[str] = []
    token = _steps.set(steps)
    try:
        result = build()
    finally:
        _steps.reset(token)
    result = stored(result, name)
    for path in steps:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def arrow_map(df: DataFrame, fn, schema: T.StructType) -> DataFrame:
    """``df.mapInArrow`` for a function from one record batch to one record batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield fn(batch)

    return df.mapInArrow(run, schema)


def with_running_total(df: DataFrame, keys: list[str], weight: str | None, out: str, whole: str | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (1 if None) over earlier rows with equal keys.

    ``whole`` names a further column for the sum over all rows with equal keys.

    Rows keep the order in which they are stored. Every task adds up its own
    rows; only one sum per task and key is shuffled, so that a key which holds
    most of the rows costs no task more than its own input. The result is
    stored, since the numbers depend on how the input is cut into tasks.
    Keys may be null; weights may not.
    """
    part, local, total = f"{out}_part", f"{out}_local", f"{out}_total"
    fields = [*df.schema.fields, T.StructField(part, T.LongType()), T.StructField(local, T.LongType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            if not batch.num_rows:
                continue
            n = batch.num_rows
            code = np.zeros(n, np.int64)
            groups: list[tuple] = [()] * n
            if keys:
                index: dict[tuple, int] = {}
                rows = zip(*(batch.column(batch.schema.get_field_index(k)).to_pylist() for k in keys), strict=True)
                code = np.fromiter((index.setdefault(r, len(index)) for r in rows), np.int64, n)
                groups = list(index)
            w = np.ones(n, np.int64) if weight is None else batch.column(batch.schema.get_field_index(weight)).to_numpy(zero_copy_only=False).astype(np.int64)
            order = np.argsort(code, kind="stable")
            before = np.cumsum(w[order]) - w[order]
            first = np.flatnonzero(np.diff(code[order], prepend=-1))
            size = np.diff(np.append(first, n))
            base = np.array([seen.get(groups[code[order[i]]], 0) for i in first], np.int64) - before[first]
            start = np.empty(n, np.int64)
            start[order] = before + np.repeat(base, size)
            for i, last in zip(first, first + size - 1, strict=True):
                seen[groups[code[order[i]]]] = int(start[order[last]] + w[order[last]])
            columns = [*batch.columns, pa.array(np.full(n, task)), pa.array(start)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, part, local])

    numbered = stored(df.mapInArrow(run, T.StructType(fields)), "numbered")
    amount = F.lit(1) if weight is None else F.col(weight)
    sums = numbered.groupBy(part, *keys).agg(F.sum(amount).cast("long").alias(total))
    same_key = Window.partitionBy(*(keys or [F.lit(0)]))
    earlier = same_key.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    renamed = sums.select(
        F.col(part).alias("_part"), F.coalesce(F.sum(total).over(earlier), F.lit(0)).alias("_total"), F.sum(total).over(same_key).alias("_whole"),
        *(F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)),
    )
    same = numbered[part] == renamed["_part"]
    for i, k in enumerate(keys):
        same &= numbered[k].eqNullSafe(renamed[f"_key{i}"])
    more = [F.col("_whole").alias(whole)] if whole else []
    return numbered.join(renamed, same).select(*df.columns, (F.col(local) + F.col("_total")).alias(out), *more)


def utf8_bytes(text: Column) -> Column:
    """UTF-8 length of a text, 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose (doc_id, MD5 of text) are in ``rejected`` as (doc_id, text_key)."""
    gone = rejected.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["_id"]) & F.md5(docs["text"]).eqNullSafe(gone["_key"]), "left_anti")
