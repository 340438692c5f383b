"""Audits of the landed lines: the typed trade table and its quarantine,
per-file quality counts, the sender manifest check, repeated lines, report
reconciliation and commodity-code checks.

Each is one or two grouped aggregates over the feed with map-side partial
aggregation, so skewed keys (a hot country, a file resent many times, a
line repeated a million times) are combined before the shuffle. Spark
broadcasts the code list, which is small, by its size at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.numbers import integer_value, real_value
from tradelens.functions.text import normalize, strip
from tradelens.operators.records import (
    HEADER_PREFIX,
    range_report_candidate,
    split_records,
    width_at_least,
    width_exactly,
)
from tradelens.plans import reports as R

# A plain decimal number: sign, digits, fraction, exponent.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

QUARANTINE_REASONS = ("width", "year", "value", "country", "flow")

TYPED_COLUMN_NAMES = (
    "feed_file", "byte_offset", "country", "year", "comm_code", "commodity", "flow",
    "trade_usd", "weight_kg", "quantity_name", "quantity", "category",
)


def _decimal(c: Column) -> Column:
    s = strip(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def clean_trade_records(records: DataFrame) -> DataFrame:
    """Typed rows of the clean lines (repeats kept)."""
    return typed_part(classified_table(records))


STRIPPED_FIELDS = ("country", "year", "comm_code", "commodity", "flow", "value_text",
                   "weight_text", "quantity_name", "quantity_text", "category")


def tested_records(records: DataFrame, keep: tuple[str, ...] = ("feed_file", "byte_offset", "line", "n_fields")) -> DataFrame:
    """Split records with every field stripped, the integer value and ``reason``.

    ``reason`` is the first failing cleanliness test, or null for a clean
    line. Clean: width exactly 10, stripped year of four ASCII digits,
    stripped value an optional sign and ASCII digits within 64 bits,
    stripped country and flow not empty. Fields are stripped once and the
    value parsed once; each stage is a projection that Catalyst keeps
    separate because its outputs are used several times.
    """
    stripped = records.select(*keep, *[strip(c).alias(c) for c in STRIPPED_FIELDS])
    valued = stripped.select("*", integer_value("value_text").alias("trade_usd"))
    return valued.select(
        "*",
        F.when(~width_exactly(10), F.lit("width"))
        .when(~F.col("year").rlike(r"\A[0-9]{4}\z"), F.lit("year"))
        .when(F.col("trade_usd").isNull(), F.lit("value"))
        .when(F.col("country") == F.lit(""), F.lit("country"))
        .when(F.col("flow") == F.lit(""), F.lit("flow"))
        .alias("reason"),
    )


def classified_table(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every non-header line once, with ``outcome`` 'clean' or 'quarantine', and the columns ``keep``.

    Clean lines carry the typed columns; quarantined ones carry the raw line
    and the first failing test. Written partitioned by ``outcome``, this is
    the typed table and the quarantine from a single scan, and each line is
    in exactly one of them by construction.
    """
    tested = tested_records(records, ("feed_file", "byte_offset", "line", "n_fields", *keep))
    clean = F.col("reason").isNull()
    lower_category = F.lower("category")
    typed = {
        "country": F.col("country"),
        "year": F.col("year").try_cast("int"),
        "comm_code": F.col("comm_code"),
        "commodity": F.col("commodity"),
        "flow": F.upper("flow"),
        "trade_usd": F.col("trade_usd"),
        "weight_kg": _decimal(F.col("weight_text")),
        "quantity_name": F.col("quantity_name"),
        "quantity": _decimal(F.col("quantity_text")),
        "category": F.when(lower_category != F.lit(""), lower_category),
    }
    return tested.select(
        "feed_file",
        "byte_offset",
        *[F.when(clean, typed[name]).alias(name) for name in TYPED_COLUMN_NAMES[2:]],
        F.when(~clean, F.col("line")).alias("line"),
        "reason",
        F.when(clean, F.lit("clean")).otherwise(F.lit("quarantine")).alias("outcome"),
        *keep,
    )


def typed_part(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return classified.where(F.col("outcome") == "clean").select(*TYPED_COLUMN_NAMES, *keep)


def quarantine_part(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == "quarantine").select("feed_file", "byte_offset", "line", "reason")


def quarantine(records: DataFrame) -> DataFrame:
    """Every other non-header line with its first failing test."""
    return quarantine_part(classified_table(records))


def lines_by_outcome(lines: DataFrame, header_prefix: str = HEADER_PREFIX) -> DataFrame:
    """Per landed file: lines, headers, empty and clean ones, and the others by first failing test."""
    recs = tested_records(split_records(lines))
    header = F.col("line").startswith(header_prefix)
    empty = ~header & (F.col("line") == F.lit(""))
    data = ~header & ~empty
    n = lambda cond: F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
    return recs.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        n(header).alias("n_header"),
        n(empty).alias("n_empty"),
        n(data & F.col("reason").isNull()).alias("n_clean"),
        *(n(data & (F.col("reason") == r)).alias(f"n_bad_{r}") for r in QUARANTINE_REASONS),
    )


def line_quality_summary(lines: DataFrame, header_prefix: str = HEADER_PREFIX) -> DataFrame:
    """Per landed file: lines, headers, empty, clean and quarantined by first failing test."""
    counts = lines_by_outcome(lines, header_prefix)
    return counts.select("feed_file", "n_lines", "n_header", "n_empty", "n_clean", "n_bad_width", "n_bad_year",
                         "n_bad_value", (F.col("n_bad_country") + F.col("n_bad_flow")).alias("n_bad_other"))


def sender_quality_summary(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per sender: landed files, their lines by outcome and the share of dirty ones.

    Senders none of whose files landed have a row of zeros. Files that are
    missing from the manifest, or have no sender there, count for a null sender.
    """
    files = lines_by_outcome(lines).join(manifest.select("feed_file", "sender"), "feed_file", "full_outer")
    bad = [f"n_bad_{r}" for r in QUARANTINE_REASONS]
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    sums = files.groupBy("sender").agg(
        F.count("n_lines").alias("n_files"), *(total(c) for c in ("n_lines", "n_header", "n_empty", "n_clean", *bad))
    )
    dirty = sum((F.col(c) for c in bad[1:]), F.col(bad[0]))
    return sums.select("*", F.when(dirty + F.col("n_clean") > 0, dirty / (dirty + F.col("n_clean"))).alias("dirty_share"))


def feed_manifest_check(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Landed files against the sender manifest.

    status, first that applies: missing, unannounced, line_mismatch,
    byte_mismatch, undeclared, ok. Arrived bytes count each line's UTF-8
    bytes plus its ``\\n``. Both sides hold one row per file, so the full
    outer join is left to the planner (broadcast or shuffle at run time).
    """
    arrived = lines.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("arrived_lines"),
        F.sum(F.octet_length("line") + F.lit(1)).cast("bigint").alias("arrived_bytes"),
    )
    declared = manifest.select(
        "feed_file",
        F.col("declared_lines").cast("bigint").alias("declared_lines"),
        F.col("declared_bytes").cast("bigint").alias("declared_bytes"),
        F.lit(True).alias("_announced"),
    )
    j = declared.join(arrived, "feed_file", "full_outer")
    got_lines = F.coalesce(F.col("arrived_lines"), F.lit(0).cast("bigint"))
    got_bytes = F.coalesce(F.col("arrived_bytes"), F.lit(0).cast("bigint"))
    announced = F.col("_announced").isNotNull()
    status = (
        F.when(announced & F.col("arrived_lines").isNull(), "missing")
        .when(~announced, "unannounced")
        .when(F.col("declared_lines").isNotNull() & (F.col("declared_lines") != got_lines), "line_mismatch")
        .when(F.col("declared_bytes").isNotNull() & (F.col("declared_bytes") != got_bytes), "byte_mismatch")
        .when(F.col("declared_lines").isNull() | F.col("declared_bytes").isNull(), "undeclared")
        .otherwise("ok")
    )
    return j.select(
        "feed_file", "declared_lines", "declared_bytes",
        got_lines.alias("arrived_lines"), got_bytes.alias("arrived_bytes"), status.alias("status"),
    )


def duplicate_lines(lines: DataFrame, header_prefix: str = HEADER_PREFIX) -> DataFrame:
    """Exact line texts delivered two or more times, within or across files.

    Copies are combined in each task before any shuffle, first by line and
    file and then by line, so a line repeated across a third of the feed
    costs one row per task and file.
    """
    data = lines.where((F.col("line") != F.lit("")) & ~F.col("line").startswith(header_prefix))
    per_file = data.groupBy("line", "feed_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("first_landed_at")
    )
    return (
        per_file.groupBy("line")
        .agg(
            F.sum("n").cast("bigint").alias("n_copies"),
            F.count(F.lit(1)).alias("n_files"),
            F.min("first_landed_at").alias("first_landed_at"),
        )
        .where(F.col("n_copies") >= 2)
    )


def report_totals_reconciliation(lines: DataFrame) -> DataFrame:
    """Lines each count report, the range report and the reject list take, and how many they drop."""
    recs = split_records(lines)
    data = ~F.col("line").startswith(HEADER_PREFIX)
    n = lambda cond: F.sum(F.when(data & F.coalesce(cond, F.lit(False)), 1).otherwise(0)).cast("bigint")
    totals = recs.agg(
        n(F.lit(True)).alias("n"),
        n(R.accepts_year_count()).alias("transactions_per_year"),
        n(R.accepts_category_count()).alias("transactions_per_category"),
        n(R.accepts_flow_count()).alias("transactions_per_flow"),
        n(R.accepts_value_range()).alias("value_range_per_country_year"),
        n(range_report_candidate() & integer_value("value_text").isNull()).alias("rejected_value_rows"),
    )
    names = ["transactions_per_year", "transactions_per_category", "transactions_per_flow",
             "value_range_per_country_year", "rejected_value_rows"]
    stacked = totals.select(
        "n", F.inline(F.array(*[F.struct(F.lit(m).alias("report"), F.col(m).alias("total")) for m in names]))
    )
    return stacked.select("report", "total", (F.col("n") - F.col("total")).alias("n_dropped"))


def mean_within_range_check(records: DataFrame, country: str = R.DEFAULT_COUNTRY) -> DataFrame:
    """One country's mean per year beside its exact range; flags means outside the range."""
    averaged = R.accepts_country_mean(country)
    ranged = R.accepts_value_range() & (normalize("country", "upper") == normalize(F.lit(country), "upper"))
    value = F.when(ranged, integer_value("value_text"))
    years = records.where(averaged | ranged).groupBy(strip("year").alias("year")).agg(
        F.avg(F.when(averaged, real_value("value_text"))).alias("avg_value"),
        F.min(value).alias("min_value"), F.max(value).alias("max_value"),
    )
    avg = F.col("avg_value")
    within = (
        F.when(avg.isNull() | F.col("min_value").isNull(), F.lit(None).cast("boolean"))
        .when(F.isnan(avg), F.lit(False))
        .otherwise((F.col("min_value") <= avg) & (avg <= F.col("max_value")))
    )
    return years.withColumn("within", within)


def unknown_commodity_codes(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Codes of width-10 lines missing from the code list, with a zero-padding hint.

    Lines are first counted per code (partial aggregation), so the joins see
    one row per distinct code only.
    """
    per_code = (
        records.where(width_exactly(10))
        .groupBy(strip("comm_code").alias("comm_code"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    listed = codes.select("comm_code").distinct()
    unknown = per_code.join(listed, "comm_code", "left_anti")
    padded = listed.select(F.col("comm_code").alias("padded"), F.lit(True).alias("_hit"))
    candidate = F.when(F.col("comm_code").rlike(r"\A[0-9]{1,5}\z"), F.lpad("comm_code", 6, "0"))
    return (
        unknown.withColumn("padded", candidate)
        .join(padded, "padded", "left")
        .select("comm_code", "n_lines", F.coalesce(F.col("_hit"), F.lit(False)).alias("zero_padded_match"))
    )


def repaired_commodity_codes(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """A listed code for every clean row whose code is unknown.

    A code that lost its leading zeros gets them back ('zero_padded'); otherwise
    the only listed code with the row's description and category is taken
    ('description'), or none ('none').
    """
    listed = codes.select("comm_code").distinct()
    padded = listed.select(F.col("comm_code").alias("padded"), F.col("comm_code").alias("by_padding"))
    described = (
        codes.groupBy(normalize("commodity", "lower").alias("_commodity"), normalize("category", "lower").alias("_category"))
        .agg(F.min("comm_code").alias("by_description"), F.max("comm_code").alias("largest"))
        .where((F.col("by_description") == F.col("largest")) & (F.col("_commodity") != ""))
        .drop("largest")
    )
    short = F.when(F.col("comm_code").rlike(r"\A[0-9]{1,5}\z"), F.lpad("comm_code", 6, "0"))
    unknown = clean.join(listed, "comm_code", "left_anti").select(
        "feed_file", "byte_offset", "comm_code", short.alias("padded"),
        F.lower("commodity").alias("_commodity"), F.col("category").alias("_category"),
    )
    method = (
        F.when(F.col("by_padding").isNotNull(), "zero_padded")
        .when(F.col("by_description").isNotNull(), "description")
        .otherwise("none")
    )
    return unknown.join(padded, "padded", "left").join(described, ["_commodity", "_category"], "left").select(
        "feed_file", "byte_offset", "comm_code",
        F.coalesce("by_padding", "by_description").alias("repaired_code"), method.alias("method"),
    )


def country_spelling_variants(records: DataFrame) -> DataFrame:
    """Raw country spellings behind each normalised (stripped, upper-cased) key."""
    kept = records.where(width_at_least(1) & (strip("country") != F.lit("")))
    return kept.groupBy(
        normalize("country", "upper").alias("country_key"), F.col("country").alias("raw")
    ).agg(F.count(F.lit(1)).alias("n_lines"))


def code_year_validity(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Clean lines that use a listed code outside its validity years, per (code, year)."""
    per_code_year = clean.groupBy("comm_code", "year").agg(F.count(F.lit(1)).alias("n_lines"))
    listed = codes.select("comm_code", "first_year", "last_year")
    j = per_code_year.join(listed, "comm_code")
    outside = (F.col("year") < F.col("first_year")) | (
        F.col("last_year").isNotNull() & (F.col("year") > F.col("last_year"))
    )
    return j.where(outside).select("comm_code", "year", "n_lines", "first_year", "last_year")


def trade_balance_per_country_year(clean: DataFrame) -> DataFrame:
    """Exports minus imports of clean lines per upper-cased country and year.

    Re-exports and re-imports are not part of the balance. Both sides and
    their line counts are kept; a side without lines has value 0.
    """
    flows = clean.where(F.col("flow").isin("EXPORT", "IMPORT"))
    is_export = F.col("flow") == F.lit("EXPORT")
    value = F.col("trade_usd").cast("decimal(38,0)")
    agg = flows.groupBy(F.upper("country").alias("country"), "year").agg(
        F.sum(F.when(is_export, value).otherwise(F.lit(0))).alias("export_value"),
        F.sum(F.when(~is_export, value).otherwise(F.lit(0))).alias("import_value"),
        F.sum(F.when(is_export, 1).otherwise(0)).cast("bigint").alias("n_export"),
        F.sum(F.when(~is_export, 1).otherwise(0)).cast("bigint").alias("n_import"),
    )
    return agg.select(
        "country", "year", "export_value", "import_value",
        (F.col("export_value") - F.col("import_value")).alias("balance"), "n_export", "n_import",
    )


def late_year_share_per_landing_month(lines: DataFrame, years_behind: int = 5) -> DataFrame:
    """Per UTC landing month: year-report lines and how many report a year more than
    ``years_behind`` years before the landing year, to spot late files early.

    Lines count by the year report's rules (width >= 2, stripped four-digit
    year). One grouped pass with map-side combining.
    """
    recs = split_records(lines.where(~F.col("line").startswith(HEADER_PREFIX)))
    kept = recs.where(R.accepts_year_count())
    utc = F.to_utc_timestamp(F.col("landed_at"), F.current_timezone())
    behind = F.year(utc) - strip("year").cast("int")
    agg = kept.groupBy(F.trunc(F.to_date(utc), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(behind > F.lit(years_behind), 1).otherwise(0)).cast("bigint").alias("n_late_year_lines"),
    )
    return agg.select("month", "n_lines", "n_late_year_lines",
                      (F.col("n_late_year_lines") / F.col("n_lines")).alias("late_share"))
