"""The stored typed trade table and in-place merges into it.

The table is Parquet partitioned by year. A merge rewrites only the year
partitions that corrections touch, using Spark's dynamic partition
overwrite; other years are never read or written. The merged rows of the
touched years are staged first, because Spark refuses to overwrite a table
that the same job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.plans.revisions import MERGED_COLUMNS, apply_trade_revisions, merge_value_ranges
from tradelens.sources.sinks import checkpoint_dir


def by_year_for_writing(df: DataFrame) -> DataFrame:
    """Bring rows of one year together before a year-partitioned write; large years are split by size."""
    return df.hint("rebalance", "year")


def write_store(df: DataFrame, store: str) -> None:
    """Write a new year-partitioned store; fails if ``store`` exists."""
    by_year_for_writing(df).write.mode("errorifexists").partitionBy("year").parquet(store)


def merge_corrections_into_store(spark: SparkSession, store: str, corrections: DataFrame, staging: str) -> None:
    """Upsert corrections into the year-partitioned store at ``store``.

    Idempotent: merging the same corrections again leaves the store as it was.
    """
    # The corrections feed three steps (touched years, matching keys, inserted
    # rows); they are materialised once in the shared checkpoint folder.
    checkpoint_dir(spark)
    corrections = corrections.checkpoint(eager=True)
    years = [r[0] for r in corrections.select(F.col("year").cast("int")).distinct().collect()]  # at most 10,000
    touched = spark.read.parquet(store).where(F.col("year").isin(years))
    merged = apply_trade_revisions(touched, corrections)
    by_year_for_writing(merged.select(*MERGED_COLUMNS)).write.mode("errorifexists").partitionBy("year").parquet(staging)
    staged = spark.read.parquet(staging).select(*MERGED_COLUMNS)
    # Touched years left without any row (every record withdrawn) get no
    # staged file, so dynamic overwrite would keep their old rows; each is
    # overwritten with an empty file instead. Years number a few dozen.
    emptied = set(years) - {r["year"] for r in staged.select("year").distinct().collect()}
    replace_years(staged, store)
    if emptied:
        present = current_years(spark, store)
        no_rows = staged.where(F.lit(False)).drop("year")
        for year in emptied:
            if year in present:
                no_rows.write.mode("overwrite").parquet(f"{store.rstrip('/')}/year={year}")


def replace_years(df: DataFrame, store: str) -> None:
    """Overwrite just the years of the store that ``df`` has rows for."""
    by_year_for_writing(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(store)


def write_ranges(ranges: DataFrame, store: str) -> None:
    """Write a new store of (country, year, min_value, max_value), partitioned by year."""
    by_year_for_writing(ranges).write.mode("errorifexists").partitionBy("year").parquet(store)


def read_ranges(spark: SparkSession, store: str) -> DataFrame:
    schema = "country string, min_value bigint, max_value bigint, year string"
    return spark.read.schema(schema).parquet(store).select("country", "year", "min_value", "max_value")


def merge_ranges_into_store(spark: SparkSession, store: str, new: DataFrame, staging: str) -> None:
    """Widen the stored ranges by ``new`` ones; years without new ranges are neither read nor written."""
    checkpoint_dir(spark)
    new = new.checkpoint()
    years = [r["year"] for r in new.select("year").distinct().collect()]  # four digits: at most 10,000
    merged = merge_value_ranges(read_ranges(spark, store).where(F.col("year").isin(years)), new)
    write_ranges(merged, staging)
    replace_years(read_ranges(spark, staging), store)


def current_years(spark: SparkSession, store: str) -> set[int]:
    """Year partitions present in the store (one row per year is read back)."""
    return {r["year"] for r in spark.read.parquet(store).select("year").distinct().collect()}
