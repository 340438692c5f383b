"""Laws of the reports: repeats, partitioning and extra header lines."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from tradelens.operators.records import drop_header_lines, split_records
from tradelens.plans import reports as R
from tradelens.sources.feed import load_table

COUNTS = ("country_transaction_count", "transactions_per_year", "transactions_per_category", "transactions_per_flow")
SAME = ("country_avg_value_per_year", "country_year_value_extremes", "country_flow_avg_value_per_year",
        "value_range_per_country_year")


def _norm(row):
    # Sums of fractional doubles depend on the order of addition in the last
    # bits, so real values compare to 12 significant digits.
    return tuple(
        "NaN" if isinstance(v, float) and math.isnan(v) else float(f"{v:.12g}") if isinstance(v, float) else v
        for v in row
    )


def _result(lines, name):
    return Counter(_norm(r) for r in R.run_report(split_records(drop_header_lines(lines)), name).collect())


@pytest.fixture(scope="module")
def feed(spark, odd_dir):
    return load_table(spark, odd_dir, "trade_feed").select("feed_file", "byte_offset", "line").cache()


@pytest.mark.parametrize("name", COUNTS + SAME)
def test_doubling_the_input(feed, name):
    once = _result(feed, name)
    twice = _result(feed.unionByName(feed), name)
    if name in COUNTS:
        assert Counter({k[:-1] + (k[-1] * 2,): v for k, v in once.items()}) == twice
    else:
        assert once == twice


@pytest.mark.parametrize("name", COUNTS + SAME)
def test_partitioning_and_extra_headers_do_not_matter(spark, feed, name):
    base = _result(feed, name)
    header = spark.createDataFrame(
        [("extra.csv", 0, "country_or_area;year;comm_code;commodity;flow;trade_usd;weight_kg;quantity_name;quantity;category")],
        feed.schema,
    )
    assert _result(feed.repartition(7, "line").unionByName(header), name) == base


def test_types_are_wide(feed):
    recs = split_records(drop_header_lines(feed))
    for name in COUNTS:
        assert R.run_report(recs, name).schema["n_transactions"].dataType == LongType()
    assert R.run_report(recs, "country_avg_value_per_year").schema["avg_value"].dataType == DoubleType()
    vr = R.run_report(recs, "value_range_per_country_year").schema
    assert vr["min_value"].dataType == LongType() and vr["max_value"].dataType == LongType()


def test_clean_totals_agree_and_means_lie_within_ranges(spark):
    # Made-up clean lines for the test.
    rows = [("f", i, f"Brazil;{2000 + i % 3};010101;Live horses;{('Export', 'Import')[i % 2]};{10 + i};1;kg;1;01_live_animals")
            for i in range(60)]
    lines = spark.createDataFrame(rows, "feed_file string, byte_offset bigint, line string")
    recs = split_records(lines)
    totals = [sum(r.n_transactions for r in R.run_report(recs, n).collect()) for n in COUNTS[1:]]
    assert totals == [60, 60, 60]
    means = {r.year: r.avg_value for r in R.country_avg_value_per_year(recs).collect()}
    for r in R.value_range_per_country_year(recs).collect():
        assert r.min_value <= means[r.year] <= r.max_value
    ext = {r.label: r.trade_value for r in R.country_year_value_extremes(recs, year="2001").collect()}
    rng = R.value_range_per_country_year(recs).where(F.col("year") == "2001").first()
    assert ext == {"Maior valor": float(rng.max_value), "Menor valor": float(rng.min_value)}


def test_reports_from_stored_records_equal_reports_from_lines(spark, odd_dir):
    from tradelens import jobs

    stored = jobs.persist_split_records(spark, odd_dir)
    path = stored.inputFiles()[0].rsplit("/", 1)[0]
    lines = load_table(spark, odd_dir, "trade_feed")
    for name in COUNTS + SAME:
        from_table = Counter(_norm(r) for r in jobs.report_from_stored(spark, path, name).collect())
        assert from_table == _result(lines, name), name


def test_line_quality_parts_add_up(spark, odd_dir):
    from tradelens.plans.audit import line_quality_summary

    feed = load_table(spark, odd_dir, "trade_feed")
    rows = line_quality_summary(feed).collect()
    assert sum(r.n_lines for r in rows) == feed.count()
    for r in rows:
        assert r.n_lines == (r.n_header + r.n_empty + r.n_clean + r.n_bad_width + r.n_bad_year
                             + r.n_bad_value + r.n_bad_other), r.feed_file


def test_acceptance_flags_total_each_report(spark, odd_dir):
    from pyspark.sql import functions as F

    from tradelens.operators.records import rejected_value_rows

    feed = load_table(spark, odd_dir, "trade_feed")
    flags = R.acceptance_flags(feed)
    sums = flags.agg(*[F.sum(F.col(c).cast("int")).alias(c) for c in ("q1", "q2", "q3", "q4", "rejected")]).first()
    recs = split_records(drop_header_lines(feed))
    for flag, name in zip(("q1", "q2", "q3", "q4"), COUNTS):
        assert sums[flag] == sum(r.n_transactions for r in R.run_report(recs, name).collect()), name
    assert sums["rejected"] == rejected_value_rows(recs).count()
    assert flags.count() == feed.count()
