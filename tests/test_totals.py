"""Totals without repeats: against their reference SQL, and the laws that they keep."""

import random
import statistics
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from tradelens import jobs
from tradelens.plans import totals
from tradelens.plans import totals_sql as T

CASES = {
    "trade_records_without_repeats": (jobs.trade_records_without_repeats, T.TRADE_RECORDS_WITHOUT_REPEATS_SQL),
    "annual_trade_yearbook": (jobs.annual_trade_yearbook, T.ANNUAL_TRADE_YEARBOOK_SQL),
    "trade_totals_by_vintage": (jobs.trade_totals_by_vintage, T.TRADE_TOTALS_BY_VINTAGE_SQL),
    "reported_totals_check": (jobs.reported_totals_check, T.REPORTED_TOTALS_CHECK_SQL),
    "export_specialisation_index": (jobs.export_specialisation_index, T.EXPORT_SPECIALISATION_INDEX_SQL),
    "top_commodities_per_country_year": (jobs.top_commodities_per_country_year, T.TOP_COMMODITIES_PER_COUNTRY_YEAR_SQL),
    "unit_value_outliers": (jobs.unit_value_outliers, T.UNIT_VALUE_OUTLIERS_SQL),
    "repaired_commodity_codes": (jobs.repaired_commodity_codes, T.REPAIRED_COMMODITY_CODES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_totals_match_reference_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    job, sql = CASES[name]
    df = job(spark, tables_dir)
    assert_same_rows([tuple(r) for r in df.collect()], duckdb_rows(tables_dir, sql, df.columns), f"{name}@{tables}")


def test_a_resent_file_changes_only_the_number_of_copies(spark, sf001):
    lines = jobs.feed_lines(spark, sf001)
    resent = lines.unionByName(
        lines.withColumn("feed_file", F.concat(F.lit("again/"), "feed_file")).withColumn("landed_at", F.expr("landed_at + interval 900 days"))
    )
    once, twice = totals.records_without_repeats(lines), totals.records_without_repeats(resent)
    assert once.drop("n_copies").exceptAll(twice.drop("n_copies")).isEmpty()
    copies = [df.agg(F.sum("n_copies"), F.count("*")).first() for df in (once, twice)]
    assert copies[1] == (2 * copies[0][0], copies[0][1])


def test_medians_are_exact_for_ties_and_even_counts(spark):
    rng = random.Random(5)
    values = {
        "one": [3.5], "two": [1e-300, 1e300], "ties": [2.0] * 9 + [7.0] * 9,
        "near": [1.0 + i * 2.0**-52 for i in range(40)], "spread": [rng.lognormvariate(0, 5) for _ in range(1001)],
    }
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double")
    found = {r["k"]: r["median"] for r in totals.medians(rows, "k", "v").collect()}
    assert found == {k: statistics.median(vs) for k, vs in values.items()}


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_history_adds_up_to_present_and_past_totals(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    history = jobs.trade_record_history(spark, tables_dir)
    sums = (F.sum("n_records"), F.sum("total_usd").cast("decimal(38,0)"))
    present = history.where("valid_to is null").groupBy("year").agg(*sums).collect()
    assert_same_rows(map(tuple, present), duckdb_rows(tables_dir, T.CORRECTED_TOTALS_PER_YEAR_SQL, ["year", "n_records", "total_usd"]), "present")
    vintages = jobs.trade_totals_by_vintage(spark, tables_dir)
    end = F.expr("cast(add_months(vintage, 1) as timestamp)")
    months = vintages.select("vintage").distinct().withColumn("end", end)
    valid = (history["valid_from"] < months["end"]) & (history["valid_to"].isNull() | (history["valid_to"] >= months["end"]))
    past = history.join(months, valid).groupBy("vintage", "year").agg(*sums).collect()
    assert_same_rows(map(tuple, past), map(tuple, vintages.select("vintage", "year", "n_records", "total_usd").collect()), "past")
    assert history.where("valid_to <= valid_from").isEmpty()


def test_history_of_one_record(spark):
    """Made-up deliveries and corrections of one record."""
    line = "{};2001;010101;x;Export;{};1;kg;1;01_a"
    day = lambda n: datetime(2017, 1, n)
    lines = [("a", 0, line.format("Chile", 5), day(2)), ("b", 0, line.format("Chile", 5), day(3)), ("b", 9, line.format("chile", 7), day(3)), ("c", 0, line.format("Chile", 9), day(9))]
    revisions = [(1, "Chile", 2001, "010101", "Export", 6, day(5)), (2, "Chile", 2001, "010101", "Export", 6, day(6)), (3, "Chile", 2001, "010101", "Export", None, day(7)), (4, "Chile", 2001, "010101", "Export", 8, day(8))]
    history = totals.trade_record_history(
        spark.createDataFrame(lines, "feed_file string, byte_offset bigint, line string, landed_at timestamp"),
        spark.createDataFrame(revisions, "revision_id bigint, country string, year int, comm_code string, flow string, trade_usd bigint, revised_at timestamp"),
        spark.createDataFrame([("010101", "01_a")], "comm_code string, category string"),
    )
    got = sorted((r.valid_from.day, r.valid_to and r.valid_to.day, r.n_records, int(r.total_usd)) for r in history.collect())
    assert got == [(2, 3, 1, 5), (3, 5, 2, 12), (5, 7, 1, 6), (8, None, 1, 8)]


def test_record_changes_read_the_lines_once(spark, tmp_path, capsys):
    # Made-up lines and corrections for the test: one record is corrected on day 3, one lands with a null time.
    day = lambda n: datetime(2020, 1, n)
    lines = [("a", 0, "Chile;2001;010101;x;Export;5;1;kg;1;01_a", day(1)), ("a", 1, "Peru;2001;010101;x;Export;7;1;kg;1;01_a", None)]
    spark.createDataFrame(lines, "feed_file string, byte_offset bigint, line string, landed_at timestamp").write.parquet(f"{tmp_path}/feed")
    revisions = spark.createDataFrame(
        [(1, "Chile", 2001, "010101", "Export", 9, day(3))],
        "revision_id bigint, country string, year int, comm_code string, flow string, trade_usd bigint, revised_at timestamp",
    )
    codes = spark.createDataFrame([("010101", "01_a")], "comm_code string, category string")
    changes = totals.record_changes(spark.read.parquet(f"{tmp_path}/feed"), revisions, codes)
    capsys.readouterr()
    changes.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    got = {(r.country, r.moment, r.n, int(r.usd)) for r in changes.collect()}
    assert got == {("CHILE", day(1), 1, 5), ("CHILE", day(3), -1, -5), ("CHILE", day(3), 1, 9), ("PERU", None, 1, 7)}
