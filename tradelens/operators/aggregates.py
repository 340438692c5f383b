"""Grouped aggregates of the reports.

All are single ``groupBy().agg()`` calls, so Spark plans a map-side partial
aggregate before the shuffle: only one small state per group and task
crosses the network, whatever the skew of the input (a hot country or flow
costs nothing extra). Grouping by literals gives no row for empty input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAJOR_MINOR_LABELS = ("Maior valor", "Menor valor")


def _keys(keys: Sequence[Column | str]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def count_by(df: DataFrame, keys: Sequence[Column | str], output: str = "n_transactions") -> DataFrame:
    """Rows per key, duplicates included."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(output))


def mean_by(df: DataFrame, keys: Sequence[Column | str], value: str = "trade_value", with_count: bool = True) -> DataFrame:
    """Mean value per key: total sum over total count, in double precision.

    The partial states are (sum, count) pairs, never partial means. A NaN
    value makes its group's mean NaN.
    """
    aggs = [F.avg(F.col(value).cast("double")).alias("avg_value")]
    if with_count:
        aggs.append(F.count(F.col(value)).alias("n_values"))
    return df.groupBy(*_keys(keys)).agg(*aggs)


def min_max_by(df: DataFrame, keys: Sequence[Column | str], value: str = "trade_value", ignore_nan: bool = True) -> DataFrame:
    """Smallest and largest value per key in one pass.

    Spark orders NaN above every number, so for real values NaN is filtered
    first (``ignore_nan``); an all-NaN group then has no row.
    """
    if ignore_nan:
        df = df.where(~F.isnan(F.col(value)))
    return df.groupBy(*_keys(keys)).agg(
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def unpivot_extremes(df: DataFrame, keys: Sequence[str] = (), labels: Sequence[str] = MAJOR_MINOR_LABELS) -> DataFrame:
    """Two labelled rows per input row: the largest value (rank 1), then the smallest (rank 2)."""
    major, minor = labels
    pairs = F.array(
        F.struct(F.lit(major).alias("label"), F.lit(1).alias("rank"), F.col("max_value").cast("double").alias("trade_value")),
        F.struct(F.lit(minor).alias("label"), F.lit(2).alias("rank"), F.col("min_value").cast("double").alias("trade_value")),
    )
    return df.select(*keys, F.inline(pairs))
