"""Statistics that count every delivered line once: the typed table without
repeats, corrected annual totals, their history, and what readers look up in them.

Senders resend files and repeat lines. Copies are lines with exactly the same
text, so they are combined before a line is parsed, in each task and then by one
shuffle; a line that makes up a third of the feed costs one row per task.
Later steps group further and see few rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.operators.records import drop_header_lines, split_records
from tradelens.plans.audit import classified_table, typed_part
from tradelens.plans.revisions import MATCH, RECORD_KEY, apply_trade_revisions, latest_revision_per_record, match_key
from tradelens.sources.sinks import checkpoint_dir

#: Category of records that report the total of all commodities.
REPORTED_TOTAL = "all_commodities"

EXACT = "decimal(38,0)"


def records_without_repeats(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of the clean lines, one per distinct text, with ``n_copies``.

    File and offset are those of the first delivery: the earliest landing, then
    the smallest file name and offset. ``keep`` can add its ``landed_at``.
    """
    data = drop_header_lines(lines).where(F.col("line") != F.lit(""))
    # Spark sorts by the keys here; a number in front makes that cheaper than comparing texts.
    once = data.groupBy(F.xxhash64("line").alias("hash"), "line").agg(
        F.min(F.struct("landed_at", "feed_file", "byte_offset")).alias("first"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    keep = ("n_copies", *keep)
    return typed_part(classified_table(split_records(once.select("line", "first.*", "n_copies")), keep), keep)


def exact_sum(column: str) -> Column:
    return F.sum(F.col(column).cast(EXACT)).cast(EXACT)


def is_detail() -> Column:
    """Not a reported total of all commodities."""
    return F.coalesce(F.col("category") != F.lit(REPORTED_TOTAL), F.lit(True))


def usable_weight() -> Column:
    return (F.col("weight_kg") > 0) & (F.col("weight_kg") < float("inf"))


def _with_listed_category(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Records with the category that the code list gives their code ('' if none), without reported totals."""
    listed = codes.select("comm_code", "category").dropDuplicates(["comm_code"])
    joined = records.join(listed, "comm_code", "left").withColumn("category", F.coalesce("category", F.lit("")))
    return joined.where(is_detail())


def annual_trade_yearbook(records: DataFrame, revisions: DataFrame, codes: DataFrame) -> DataFrame:
    """Corrected totals per year at all levels of country, category and flow.

    A column is null where all its values are taken together. Records are summed
    to the finest level first, so that only those sums are repeated for the other levels.
    """
    corrected = apply_trade_revisions(records, latest_revision_per_record(revisions))
    finest = _with_listed_category(corrected, codes).groupBy(
        "year", F.upper("country").alias("country"), "category", "flow"
    ).agg(F.count(F.lit(1)).alias("n"), exact_sum("trade_usd").alias("usd"))
    year, *parts = (F.col(c) for c in ("year", "country", "category", "flow"))
    levels = [[year, *(p for i, p in enumerate(parts) if level >> i & 1)] for level in range(8)]
    return finest.groupingSets(levels, year, *parts).agg(
        F.sum("n").alias("n_records"), exact_sum("usd").alias("total_usd")
    )


def _month(time: str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(F.to_utc_timestamp(F.col(time), F.current_timezone()).cast("date"), "month")


def _as_issued(time: str) -> Column:
    return F.col(time)


def record_changes(lines: DataFrame, revisions: DataFrame, codes: DataFrame, moment: Callable[[str], Column] = _as_issued) -> DataFrame:
    """What each line and correction changed about a record's corrected total, and when.

    A line adds its value when it first lands and takes it away when its first
    correction is issued; a correction replaces the one before it. So running
    sums over time give the totals as they stood at any moment. ``moment`` turns
    a time column into the time to tell apart, such as its month. Reported
    totals are left out.
    """
    records = records_without_repeats(lines, keep=("landed_at",))
    landed = records.groupBy(*match_key(records), F.upper("country").alias("country"), moment("landed_at").alias("moment")).agg(
        F.count(F.lit(1)).alias("n"), exact_sum("trade_usd").alias("usd")
    )
    corrected = revisions.groupBy(*match_key(revisions)).agg(F.min(moment("revised_at")).alias("corrected"))
    # A line that lands at the moment of its first correction, or later, never counts.
    counted = landed.join(corrected, MATCH, "left").where(F.col("corrected").isNull() | (F.col("moment") < F.col("corrected")))
    key = ("country", F.col("_k_year").alias("year"), F.col("_k_code").alias("comm_code"), F.col("_k_flow").alias("flow"))
    arrival = F.struct("moment", "n", "usd")
    replaced = F.struct(F.col("corrected").alias("moment"), (-F.col("n")).alias("n"), (-F.col("usd")).cast(EXACT).alias("usd"))
    # Both changes come from one row, so that the lines are read and compared once.
    changes = F.when(F.col("corrected").isNull(), F.array(arrival)).otherwise(F.array(arrival, replaced))
    of_lines = counted.select(*key, F.explode(changes).alias("change")).select("country", "year", "comm_code", "flow", "change.*")

    latest = revisions.groupBy(*RECORD_KEY, moment("revised_at").alias("moment")).agg(
        F.max(F.struct("revised_at", "revision_id", "trade_usd"))["trade_usd"].cast(EXACT).alias("value")
    )
    before = F.lag("value").over(Window.partitionBy(*RECORD_KEY).orderBy("moment"))
    zero = F.lit(0).cast(EXACT)
    corrections = latest.withColumn("before", before).select(
        F.upper("country").alias("country"), F.col("year").cast("int").alias("year"), "comm_code", F.upper("flow").alias("flow"), "moment",
        (F.col("value").isNotNull().cast("bigint") - F.col("before").isNotNull().cast("bigint")).alias("n"),
        (F.coalesce("value", zero) - F.coalesce("before", zero)).cast(EXACT).alias("usd"),
    )
    return _with_listed_category(of_lines.unionByName(corrections), codes)


def trade_totals_by_vintage(lines: DataFrame, revisions: DataFrame, codes: DataFrame) -> DataFrame:
    """Each year's corrected total as it stood at the end of every month.

    Running sums of the monthly changes are the totals, so the feed is read
    once, however many months there are.
    """
    monthly = record_changes(lines, revisions, codes, _month).groupBy("year", F.col("moment").alias("month")).agg(
        F.sum("n").alias("n"), exact_sum("usd").alias("usd")
    )
    by_month = Window.partitionBy("year").orderBy("month")
    last = lines.select(_month("landed_at").alias("month")).union(revisions.select(_month("revised_at"))).agg(F.max("month"))
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last.scalar())
    totals = monthly.select(
        "year", "month", until.alias("until"),
        F.sum("n").over(by_month).alias("n_records"), F.sum("usd").over(by_month).cast(EXACT).alias("total_usd"),
    )
    months = F.sequence("month", "until", F.expr("interval 1 month"))
    return totals.where(F.col("n_records") > 0).select(F.explode(months).alias("vintage"), "year", "n_records", "total_usd")


def trade_record_history(lines: DataFrame, revisions: DataFrame, codes: DataFrame) -> DataFrame:
    """Every past state of each trade record, with the span of time in which it was known.

    A span ends when the number of records or their total changes; ``valid_to``
    is null for the present state. Times without a record have no row.
    """
    key = ["country", "year", "comm_code", "flow"]
    changed = record_changes(lines, revisions, codes).groupBy(*key, "moment").agg(F.sum("n").alias("n"), exact_sum("usd").alias("usd"))
    in_time = Window.partitionBy(*key).orderBy("moment")
    states = changed.where((F.col("n") != 0) | (F.col("usd") != 0)).select(
        *key, F.col("moment").alias("valid_from"), F.lead("moment").over(in_time).alias("valid_to"),
        F.sum("n").over(in_time).alias("n_records"), F.sum("usd").over(in_time).cast(EXACT).alias("total_usd"),
    )
    return states.where(F.col("n_records") > 0)


def reported_totals_check(records: DataFrame) -> DataFrame:
    """The totals that countries report per year and flow beside the sum of their records."""
    total = ~is_detail()
    value = F.col("trade_usd")
    sums = records.groupBy(F.upper("country").alias("country"), "year", "flow").agg(
        F.count_if(total).alias("n_totals"),
        F.count_if(~total).alias("n_details"),
        F.min(F.when(total, value)).alias("lowest_total"),
        F.max(F.when(total, value)).alias("highest_total"),
        F.sum(F.when(~total, value.cast(EXACT))).cast(EXACT).alias("details_usd"),
    )
    status = (
        F.when(F.col("n_totals") == 0, "no_total")
        .when(F.col("n_details") == 0, "no_details")
        .when(F.col("details_usd") < F.col("lowest_total"), "below")
        .when(F.col("details_usd") > F.col("highest_total"), "above")
        .otherwise("within")
    )
    return sums.withColumn("status", status)


def category_exports(records: DataFrame, *keys: str) -> DataFrame:
    """Exact export value per country and category, and per value of further keys."""
    exports = records.where((F.col("flow") == "EXPORT") & (F.col("trade_usd") > 0) & F.col("category").isNotNull() & is_detail())
    return exports.groupBy(*keys, F.upper("country").alias("country"), "category").agg(exact_sum("trade_usd").alias("export_usd"))


def specialisation(exports: DataFrame, *keys: str) -> DataFrame:
    """Add a category's share of each country's exports, of all exports, and how they relate."""

    def total(*by: str) -> Column:
        return F.sum("export_usd").over(Window.partitionBy(*keys, *by)).cast("double")

    shares = exports.select(
        "*",
        (F.col("export_usd").cast("double") / total("country")).alias("country_share"),
        (total("category") / total()).alias("world_share"),
    )
    return shares.withColumn("specialisation", F.col("country_share") / F.col("world_share"))


def export_specialisation_index(records: DataFrame) -> DataFrame:
    """A category's share of each country's exports, relative to its share of all countries' exports."""
    return specialisation(category_exports(records, "year"), "year")


def top_commodities_per_country_year(records: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most valuable commodities of every country, year and flow; equal totals go by code."""
    group = ["country", "year", "flow"]
    sums = records.where(is_detail()).groupBy(F.upper("country").alias("country"), "year", "flow", "comm_code").agg(
        exact_sum("trade_usd").alias("total_usd")
    )
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("total_usd"), "comm_code"))
    top = sums.withColumn("position", place).where(F.col("position") <= k)
    listed = codes.select("comm_code", "commodity").dropDuplicates(["comm_code"])
    return top.join(listed, "comm_code", "left").select(*group, "position", "comm_code", "commodity", "total_usd")


def medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """The exact median of a positive ``value`` per ``key``, as ``median``.

    The middle is narrowed down in three passes of grouped counts: by the
    logarithm of the value in coarse and then in fine steps, then by the value
    itself. No key's values are gathered, so a key can hold any share of the rows.
    ``rows`` is read in every pass and should be a stored table.
    """
    checkpoint_dir(rows.sparkSession)
    n, end = F.col("n"), F.col("end")
    # The middle positions (equal for an odd count), and the rows below the values still in question.
    middle = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).select(
        key, F.expr("(n + 1) div 2").alias("low"), F.expr("(n + 2) div 2").alias("high"), F.lit(0).cast("bigint").alias("below")
    )
    for step in (F.floor(F.log(value) * 64), F.floor(F.log(value) * (1 << 22)), F.col(value)):
        sizes = rows.groupBy(key, step.alias("step")).agg(F.count(F.lit(1)).alias("n")).join(middle, key)
        running = F.sum("n").over(Window.partitionBy(key).orderBy("step"))
        found = (
            sizes.withColumn("end", F.col("below") + running)
            .where((end >= F.col("low")) & (end - n < F.col("high")))
            .checkpoint()
        )
        middle = found.groupBy(key).agg(F.min("low").alias("low"), F.min("high").alias("high"), F.min(end - n).alias("below"))
        rows = rows.withColumn("step", step).join(found.select(key, "step"), [key, "step"], "left_semi").drop("step")
    return found.groupBy(key).agg(F.avg("step").alias("median"))


def priced_records(records: DataFrame) -> DataFrame:
    """Records with a price per kilogram, ``unit_value``; reported totals have none."""
    weight = F.col("weight_kg")
    return records.where((F.col("trade_usd") > 0) & usable_weight() & is_detail()).select(
        "feed_file", "byte_offset", "comm_code", "trade_usd", "weight_kg", (F.col("trade_usd") / weight).alias("unit_value")
    )


def unit_value_outliers(priced: DataFrame, factor: float = 10.0) -> DataFrame:
    """Records whose price per kilogram is over ``factor`` times above or below their commodity's median."""
    price, median = F.col("unit_value"), F.col("median")
    joined = priced.join(medians(priced, "comm_code", "unit_value"), "comm_code")
    return joined.where((price > median * factor) | (price < median / factor)).select(
        "feed_file", "byte_offset", "comm_code", "trade_usd", "weight_kg", "unit_value", median.alias("median_unit_value")
    )
