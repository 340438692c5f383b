"""Estimates over the typed trade table: distinct counts from mergeable
sketches, quantiles with bounded rank error, top countries and sampled
counts.

Sketches are combined map-side like any aggregate, so their memory stays
fixed per group whatever the data size. Theta sketches are exact while a
group holds fewer distinct values than their nominal size, which makes
small groups exact and large ones estimated within about 1/sqrt(k).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.text import strip
from tradelens.operators.records import drop_header_lines, split_records
from tradelens.plans import reports as R

# log2 of the theta sketch's nominal entries: exact below 16,384 distinct
# values, relative standard error about 0.8% above.
THETA_LG_NOM_ENTRIES = 14

# Relative rank error of percentile_approx is 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_commodities_per_country(clean: DataFrame) -> DataFrame:
    """Estimated distinct commodity codes per upper-cased country, with exact row counts."""
    # Rows are counted per country and code first, so the sketches take few rows.
    per_code = clean.groupBy(F.upper("country").alias("country"), "comm_code").agg(F.count(F.lit(1)).alias("n"))
    return per_code.groupBy("country").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("comm_code", THETA_LG_NOM_ENTRIES)).cast("bigint").alias("approx_codes"),
        F.sum("n").alias("exact_rows"),
    )


def approx_distinct_countries_per_year(clean: DataFrame) -> DataFrame:
    """Estimated distinct upper-cased countries per year."""
    return clean.groupBy("year").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(F.upper("country"), THETA_LG_NOM_ENTRIES))
        .cast("bigint")
        .alias("approx_countries")
    )


def approx_value_quantiles_per_flow(clean: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile trade value per flow, each a value of the group."""
    q = F.percentile_approx("trade_usd", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = clean.groupBy("flow").agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
    return agg.select(
        "flow", "n_values",
        F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"),
    )


def approx_top_countries(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` countries with the most clean lines.

    Counting per country is one pass with map-side combining, so a hot
    country is pre-aggregated in every task; with a few hundred countries the
    counts are exact, which is within any allowed error. Only the ``k``
    largest are returned (a top-k report).
    """
    counts = clean.groupBy(F.upper("country").alias("country")).agg(F.count(F.lit(1)).alias("approx_lines"))
    return counts.orderBy(F.col("approx_lines").desc(), F.col("country")).limit(k)


def sampled_transactions_per_year(lines: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Per-year line counts estimated from a random sample of the landed lines.

    A hash of file and offset chooses each line with probability ``fraction``
    before it is split, so the sample is the same however the files are read.
    The year report's rules decide which of the chosen lines count.
    """
    place = F.pmod(F.xxhash64("feed_file", "byte_offset", F.lit(seed)), F.lit(1 << 30))
    kept = split_records(drop_header_lines(lines.where(place < int(fraction * (1 << 30))))).where(R.accepts_year_count())
    counts = kept.groupBy(strip("year").alias("year")).agg(F.count(F.lit(1)).alias("sampled"))
    return counts.select("year", "sampled", (F.col("sampled") / F.lit(float(fraction))).alias("estimate"))
