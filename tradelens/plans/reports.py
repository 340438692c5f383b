"""The eight trade reports.

Each report accepts its own set of lines; cleaning once and sharing the
result would change the answers on dirty input. So every report is written
as an acceptance rule (a boolean column over split records), a grouping key
and a measure. The same rules drive the per-line acceptance audit and the
one-scan run of all eight reports, so there is one definition of each.

=====================================  =====  ===================================
report                                 width  other rules
=====================================  =====  ===================================
country_transaction_count              -      country (stripped, any case) = parameter
transactions_per_year                  >= 2   stripped year is four ASCII digits
transactions_per_category              = 10   stripped category not empty
transactions_per_flow                  >= 6   stripped flow not empty
country_avg_value_per_year             >= 6   country, four-digit year, real value
country_year_value_extremes            >= 6   country, year = parameter, real, not NaN
country_flow_avg_value_per_year        >= 6   country and flow, four-digit year, real
value_range_per_country_year           >= 6   raw four-digit year, raw 64-bit integer
=====================================  =====  ===================================
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.numbers import integer_value, real_value
from tradelens.functions.text import normalize, strip
from tradelens.operators.aggregates import (
    MAJOR_MINOR_LABELS,
    count_by,
    mean_by,
    min_max_by,
    unpivot_extremes,
)
from tradelens.operators.ordering import key_value_text, min_max_text
from tradelens.operators.records import (
    matches,
    non_blank,
    range_report_candidate,
    valid_year,
    width_at_least,
    width_exactly,
)

DEFAULT_COUNTRY = "Brazil"
DEFAULT_YEAR = "2016"
DEFAULT_FLOW = "Export"

REPORT_NAMES = (
    "country_transaction_count",
    "transactions_per_year",
    "transactions_per_category",
    "transactions_per_flow",
    "country_avg_value_per_year",
    "country_year_value_extremes",
    "country_flow_avg_value_per_year",
    "value_range_per_country_year",
)


# ---------------------------------------------------------------- acceptance


def accepts_country_count(country: str = DEFAULT_COUNTRY) -> Column:
    """No width check; a line with no field never matches."""
    return width_at_least(1) & matches("country", country)


def accepts_year_count() -> Column:
    return width_at_least(2) & valid_year(trim=True)


def accepts_category_count() -> Column:
    return width_exactly(10) & (normalize("category", "lower") != F.lit(""))


def accepts_flow_count() -> Column:
    return width_at_least(6) & non_blank("flow")


def accepts_country_mean(country: str = DEFAULT_COUNTRY) -> Column:
    return (
        width_at_least(6)
        & matches("country", country)
        & valid_year(trim=True)
        & real_value("value_text").isNotNull()
    )


def accepts_country_year_extremes(country: str = DEFAULT_COUNTRY, year: str = DEFAULT_YEAR) -> Column:
    value = real_value("value_text")
    return (
        width_at_least(6)
        & matches("country", country)
        & (strip("year") == F.lit(year))
        & value.isNotNull()
        & ~F.isnan(value)
    )


def accepts_country_flow_mean(country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW) -> Column:
    return accepts_country_mean(country) & matches("flow", flow)


def accepts_value_range() -> Column:
    return range_report_candidate() & integer_value("value_text").isNotNull()


# ------------------------------------------------------------------- reports


def country_transaction_count(records: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Lines of one country, labelled with the parameter as given.

    Grouping by a literal gives no row at all when no line matches.
    """
    kept = records.where(accepts_country_count(country))
    return count_by(kept, [F.lit(country).alias("country")])


def transactions_per_year(records: DataFrame) -> DataFrame:
    """Lines per stripped four-digit year; padding never splits a year."""
    kept = records.where(accepts_year_count())
    return count_by(kept, [strip("year").alias("year")])


def transactions_per_category(records: DataFrame) -> DataFrame:
    """Lines of width exactly 10 per stripped, lower-cased category."""
    kept = records.where(accepts_category_count())
    return count_by(kept, [normalize("category", "lower").alias("category")])


def transactions_per_flow(records: DataFrame) -> DataFrame:
    """Lines of width >= 6 per stripped, upper-cased flow."""
    kept = records.where(accepts_flow_count())
    return count_by(kept, [normalize("flow", "upper").alias("flow")])


def country_avg_value_per_year(records: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Mean real value per year for one country, over all flows."""
    kept = records.where(accepts_country_mean(country)).withColumn("trade_value", real_value("value_text"))
    return mean_by(kept, [strip("year").alias("year")], with_count=False)


def country_year_value_extremes(records: DataFrame, country: str = DEFAULT_COUNTRY, year: str = DEFAULT_YEAR,
                                labels: tuple[str, str] = MAJOR_MINOR_LABELS) -> DataFrame:
    """Largest then smallest real value for one country and year, as two labelled rows."""
    kept = records.where(accepts_country_year_extremes(country, year)).withColumn("trade_value", real_value("value_text"))
    extremes = min_max_by(kept, [F.lit(1).alias("_one")], ignore_nan=False)
    return unpivot_extremes(extremes, labels=labels).select("label", "trade_value")


def country_flow_avg_value_per_year(records: DataFrame, country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW) -> DataFrame:
    """Mean real value per year for one country and one flow (whole-field match)."""
    kept = records.where(accepts_country_flow_mean(country, flow)).withColumn("trade_value", real_value("value_text"))
    return mean_by(kept, [strip("year").alias("year")], with_count=False)


def value_range_per_country_year(records: DataFrame) -> DataFrame:
    """Exact integer min and max per upper-cased country and raw year."""
    kept = records.where(accepts_value_range()).withColumn("trade_value", integer_value("value_text"))
    return min_max_by(
        kept,
        [normalize("country", "upper").alias("country"), F.col("year")],
        ignore_nan=False,
    )


def value_ranges_with_rejects(records: DataFrame) -> DataFrame:
    """The range report and the lines it rejects for their value, from one pass over the records.

    One row per country and year with a null ``rejected``, and one per rejected
    line with its feed_file, byte_offset, line and value_text in ``rejected``.
    """
    value = integer_value("value_text")
    # The number keeps equal lines apart.
    line = F.struct("feed_file", "byte_offset", "line", "value_text", F.monotonically_increasing_id().alias("number"))
    tested = records.where(range_report_candidate()).select(
        F.when(value.isNotNull(), normalize("country", "upper")).alias("country"),
        F.when(value.isNotNull(), F.col("year")).alias("year"),
        value.alias("trade_value"),
        F.when(value.isNull(), line).alias("rejected"),
    )
    return min_max_by(tested, ["country", "year", "rejected"], ignore_nan=False)


# ------------------------------------------------------------------ rendering


@dataclass(frozen=True)
class ReportLayout:
    keys: tuple[str, ...]
    text: Column


def report_layout(name: str) -> ReportLayout:
    """Sort keys and text line of one report's file."""
    if name == "country_transaction_count":
        return ReportLayout(("country",), key_value_text("country", "n_transactions", kind="count"))
    if name == "transactions_per_year":
        return ReportLayout(("year",), key_value_text("year", "n_transactions", kind="count"))
    if name == "transactions_per_category":
        return ReportLayout(("category",), key_value_text("category", "n_transactions", kind="count"))
    if name == "transactions_per_flow":
        return ReportLayout(("flow",), key_value_text("flow", "n_transactions", kind="count"))
    if name in ("country_avg_value_per_year", "country_flow_avg_value_per_year"):
        return ReportLayout(("year",), key_value_text("year", "avg_value"))
    if name == "country_year_value_extremes":
        return ReportLayout(("label",), key_value_text("label", "trade_value"))
    if name == "value_range_per_country_year":
        return ReportLayout(("country", "year"), min_max_text())
    raise ValueError(f"unknown report {name!r}")


def run_report(records: DataFrame, name: str, **options: str) -> DataFrame:
    """One report; ``options`` are its country, year or flow where it has them."""
    return {
        "country_transaction_count": country_transaction_count,
        "transactions_per_year": transactions_per_year,
        "transactions_per_category": transactions_per_category,
        "transactions_per_flow": transactions_per_flow,
        "country_avg_value_per_year": country_avg_value_per_year,
        "country_year_value_extremes": country_year_value_extremes,
        "country_flow_avg_value_per_year": country_flow_avg_value_per_year,
        "value_range_per_country_year": value_range_per_country_year,
    }[name](records, **options)


# ---------------------------------------------------- whole-population forms


def transactions_per_country(records: DataFrame) -> DataFrame:
    """The one-country count for every country at once (lower-cased, non-empty key).

    For any country C, the row for ``lower(C)`` equals
    ``country_transaction_count(records, C)``.
    """
    key = normalize("country", "lower")
    kept = records.where(width_at_least(1) & (key != F.lit("")))
    return count_by(kept, [key.alias("country")])


def flow_avg_value_per_country_year(records: DataFrame) -> DataFrame:
    """The one-country, one-flow mean report for every country and flow at once."""
    country = normalize("country", "lower")
    flow = normalize("flow", "lower")
    kept = records.where(
        width_at_least(6) & valid_year(trim=True) & (country != F.lit("")) & (flow != F.lit(""))
    ).withColumn("trade_value", real_value("value_text")).where(F.col("trade_value").isNotNull())
    return mean_by(kept, [country.alias("country"), flow.alias("flow"), strip("year").alias("year")])


def acceptance_flags(lines: DataFrame, header_prefix: str = "country_or_area") -> DataFrame:
    """One row per landed line with one flag per report (default parameters).

    ``rejected`` marks the lines the range report lists as bad values.
    Header lines are false everywhere. Per report, the count of true flags
    equals that report's total.
    """
    from tradelens.operators.records import split_records

    recs = split_records(lines)
    data = ~F.col("line").startswith(header_prefix)
    flag = lambda c: F.coalesce(data & c, F.lit(False))
    rejected = range_report_candidate() & integer_value("value_text").isNull()
    return recs.select(
        "feed_file",
        "byte_offset",
        flag(accepts_country_count()).alias("q1"),
        flag(accepts_year_count()).alias("q2"),
        flag(accepts_category_count()).alias("q3"),
        flag(accepts_flow_count()).alias("q4"),
        flag(accepts_country_mean()).alias("q5"),
        flag(accepts_country_year_extremes()).alias("q6"),
        flag(accepts_country_flow_mean()).alias("q7"),
        flag(accepts_value_range()).alias("q8"),
        flag(rejected).alias("rejected"),
    )
