"""All eight reports from one read of the landed lines.

Each line is tagged with every report that accepts it (at most eight small
rows: report name, up to two key texts and its value), and one grouped
aggregate computes every report's groups together. The scan, the split and
the parsing happen once; one shuffle carries only the partial states of a
few thousand groups, so a hot country or flow costs nothing extra. The
reports' acceptance rules are the very columns the single reports use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.numbers import integer_value, real_value
from tradelens.functions.render import double_text
from tradelens.functions.text import normalize, strip
from tradelens.operators.aggregates import MAJOR_MINOR_LABELS
from tradelens.plans import reports as R


def _tag(report_id: int, accepted: str, k1, k2=None, real=None, whole=None):
    return F.when(
        F.col(accepted),
        F.struct(
            F.lit(report_id).alias("rid"),
            k1.cast("string").alias("k1"),
            (k2 if k2 is not None else F.lit(None)).cast("string").alias("k2"),
            (real if real is not None else F.lit(None)).cast("double").alias("real"),
            (whole if whole is not None else F.lit(None)).cast("bigint").alias("whole"),
        ),
    )


def report_groups(records: DataFrame, country: str = R.DEFAULT_COUNTRY, year: str = R.DEFAULT_YEAR,
                  flow: str = R.DEFAULT_FLOW) -> DataFrame:
    """Aggregated groups of all eight reports: report, k1, k2 and the measures.

    One projection evaluates every report's acceptance rule and key per line,
    so shared parts (stripped year, parsed value) are computed once; a
    generator then emits one small tagged row per accepting report, keyed by
    a report number rather than its name.
    """
    per_line = records.select(
        F.coalesce(R.accepts_country_count(country), F.lit(False)).alias("a1"),
        F.coalesce(R.accepts_year_count(), F.lit(False)).alias("a2"),
        F.coalesce(R.accepts_category_count(), F.lit(False)).alias("a3"),
        F.coalesce(R.accepts_flow_count(), F.lit(False)).alias("a4"),
        F.coalesce(R.accepts_country_mean(country), F.lit(False)).alias("a5"),
        F.coalesce(R.accepts_country_year_extremes(country, year), F.lit(False)).alias("a6"),
        F.coalesce(R.accepts_country_flow_mean(country, flow), F.lit(False)).alias("a7"),
        F.coalesce(R.accepts_value_range(), F.lit(False)).alias("a8"),
        strip("year").alias("year_key"),
        normalize("category", "lower").alias("category_key"),
        normalize("flow", "upper").alias("flow_key"),
        normalize("country", "upper").alias("country_key"),
        F.col("year").alias("raw_year"),
        real_value("value_text").alias("real"),
        integer_value("value_text").alias("whole"),
    )
    y, r = F.col("year_key"), F.col("real")
    tags = F.array(
        _tag(1, "a1", F.lit(country)),
        _tag(2, "a2", y),
        _tag(3, "a3", F.col("category_key")),
        _tag(4, "a4", F.col("flow_key")),
        _tag(5, "a5", y, real=r),
        _tag(6, "a6", F.lit(""), real=r),
        _tag(7, "a7", y, real=r),
        _tag(8, "a8", F.col("country_key"), F.col("raw_year"), whole=F.col("whole")),
    )
    tagged = per_line.select(F.explode(tags).alias("t")).where(F.col("t").isNotNull()).select("t.*")
    groups = tagged.groupBy("rid", "k1", "k2").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("real").alias("avg_real"),
        F.min("real").alias("min_real"),
        F.max("real").alias("max_real"),
        F.min("whole").alias("min_whole"),
        F.max("whole").alias("max_whole"),
    )
    name = F.element_at(F.array(*[F.lit(n) for n in R.REPORT_NAMES]), F.col("rid"))
    return groups.select(name.alias("report"), "k1", "k2", "n", "avg_real", "min_real", "max_real",
                         "min_whole", "max_whole")


def report_lines(groups: DataFrame, labels: tuple[str, str] = MAJOR_MINOR_LABELS) -> DataFrame:
    """File lines of all reports: report, position, text, each file in its own order."""
    r = F.col("report")
    major, minor = labels

    def row(s1, s2, head, count=None, real=None):
        return F.struct(
            s1.alias("s1"), s2.alias("s2"), head.alias("head"),
            (count if count is not None else F.lit(None)).cast("bigint").alias("count"),
            (real if real is not None else F.lit(None)).cast("double").alias("real"),
        )

    ranged = F.concat(
        F.col("k1"), F.lit("\t"), F.col("k2"),
        F.lit("\tMin: "), F.col("min_whole").cast("string"),
        F.lit("\t  Max: "), F.col("max_whole").cast("string"),
    )
    rows = (
        F.when(r == "country_year_value_extremes", F.array(
            row(F.lit(major), F.lit(""), F.lit(major), real=F.col("max_real")),
            row(F.lit(minor), F.lit(""), F.lit(minor), real=F.col("min_real")),
        ))
        .when(r == "value_range_per_country_year", F.array(row(F.col("k1"), F.col("k2"), ranged)))
        .when(r.isin("country_avg_value_per_year", "country_flow_avg_value_per_year"),
              F.array(row(F.col("k1"), F.lit(""), F.col("k1"), real=F.col("avg_real"))))
        .otherwise(F.array(row(F.col("k1"), F.lit(""), F.col("k1"), count=F.col("n"))))
    )
    lines = groups.select("report", F.inline(rows))
    value = (
        F.when(F.col("count").isNotNull(), F.col("count").cast("string"))
        .when(F.col("real").isNotNull(), double_text("real"))
    )
    text = F.when(value.isNull(), F.col("head")).otherwise(F.concat(F.col("head"), F.lit("\t"), value))
    w = Window.partitionBy("report").orderBy("s1", "s2")
    return lines.select("report", F.row_number().over(w).cast("bigint").alias("position"), text.alias("text"))


def write_report_folders(lines: DataFrame, base: str) -> None:
    """One folder per report under ``base`` (``report=<name>``), one text file each.

    Rows of one report share a task, sorted by position, so each folder gets
    exactly one data file; a report without rows gets an empty one. Fails if
    ``base`` exists.
    """
    (
        lines.repartition("report")
        .sortWithinPartitions("report", "position")
        .select("report", "text")
        .write.mode("errorifexists")
        .partitionBy("report")
        .option("lineSep", "\n")
        .text(base)
    )
    written = {r["report"] for r in lines.select("report").distinct().collect()}
    for name in R.REPORT_NAMES:
        if name not in written:
            lines.where(F.lit(False)).select("text").write.mode("errorifexists").text(f"{base}/report={name}")
