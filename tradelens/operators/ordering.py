"""Ordering and text rendering of report rows.

Reports return typed, unsorted DataFrames; order and text belong to the
output step. Ordering is by UTF-8 bytes, Spark's default string collation,
so ``CZECH REP.`` precedes ``CÔTE D'IVOIRE`` and upper case precedes lower.

Report results hold one row per group (a few thousand at most), which is why
numbering them with a single ordered window is cheap; the input lines never
reach this step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.render import double_text


def sort_by_key(df: DataFrame, keys: Sequence[str], output: str = "position") -> DataFrame:
    """Add a 1-based position in ascending byte order of ``keys``."""
    w = Window.orderBy(*[F.col(k).asc() for k in keys])
    return df.select(F.row_number().over(w).cast("bigint").alias(output), *df.columns)


def key_value_text(key: str, value: str, kind: str = "double", single: bool = False):
    """``key<TAB>value``; doubles print the JVM way, counts as plain integers."""
    if kind == "double":
        v = double_text(value, single=single)
    else:
        v = F.col(value).cast("string")
    return F.concat(F.col(key), F.lit("\t"), v)


def render_key_value(df: DataFrame, key: str, value: str, kind: str = "double", single: bool = False, output: str = "text") -> DataFrame:
    """Add ``output`` = ``key<TAB>value`` for each row."""
    return df.withColumn(output, key_value_text(key, value, kind, single))


def min_max_text(country: str = "country", year: str = "year", low: str = "min_value", high: str = "max_value"):
    """``COUNTRY<TAB>year<TAB>Min: a<TAB>  Max: b`` with two spaces before Max."""
    return F.concat(
        F.col(country), F.lit("\t"), F.col(year),
        F.lit("\tMin: "), F.col(low).cast("string"),
        F.lit("\t  Max: "), F.col(high).cast("string"),
    )


def render_min_max(df: DataFrame, output: str = "text") -> DataFrame:
    """Add the range report's line layout as ``output``."""
    return df.withColumn(output, min_max_text())
