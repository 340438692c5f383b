"""Hand-written edge lines with results worked out by hand for each report."""

import math

import pytest

from tradelens.operators.records import drop_header_lines, split_records
from tradelens.plans import reports as R
from tradelens.plans.one_scan import report_groups, report_lines

# Made-up trade lines for the test: padding, case, quotes, short rows,
# overflow and non-numeric values.
EDGE_LINES = [
    "country_or_area;year;c2;c3;flow;value;c6;c7;c8;category",
    "Brazil;2016;a;b;Export;100;c;d;e;10_cereals",
    "\tbRaZiL ;2016;a;b; export ;300;c;d;e; 10_CEREALS ",
    "Brazil;2016;a;b;Re-Export;5;c;d;e;50_silk",
    "Brazil;2015;a;b;Import;40;c;d;e;50_silk;;",
    "Brazil; 2016 ;a;b;Export;200;c;d;e;50_silk",
    "Brazil;2016;a;b;Import;12.5;c;d;e;50_silk",
    "Brazil;2016;a;b;Import; 20 ;c;d;e;50_silk",
    "Brazil;2016;a;b;Export;;c;d;e;50_silk",
    "Brazil;20166;a;b;Export;7;c;d;e;50_silk",
    "Brazil;2016;a;b;Export;;;;;",
    "Brazil",
    'Chile;2016;a;"x;y";Export;9;c;d;e;50_silk',
    "Chile;2016;a;b;Import;-3;c;d;e;",
    "Chile;2016;a;b; ;+8;c;d;e; ",
    "Côte d'Ivoire;1995;a;b;Export;5000000000;c;d;e;all_commodities",
    "Czech Rep.;1995;a;b;Re-Import;1;c;d;e;50_silk",
    ";1995;a;b;Import;2;c;d;e;50_silk",
    "Chile;2016;a;b;Import;9223372036854775808;c;d;e;50_silk",
    "country_or_area_2;2016;a;b;Export;1;c;d;e;50_silk",
    "",
    "Brazil;2016;a;b;Export;inf;c;d;e;50_silk",
]

EXPECTED = {
    "country_transaction_count": [("Brazil", 12)],
    "transactions_per_year": [("1995", 3), ("2015", 1), ("2016", 13)],
    "transactions_per_category": [("10_cereals", 2), ("50_silk", 11), ("all_commodities", 1)],
    "transactions_per_flow": [("EXPORT", 7), ("IMPORT", 6), ("RE-EXPORT", 1), ("RE-IMPORT", 1), ('Y"', 1)],
    "country_avg_value_per_year": [("2015", 40.0), ("2016", 106.25)],
    "country_year_value_extremes": [("Maior valor", 300.0), ("Menor valor", 5.0)],
    "country_flow_avg_value_per_year": [("2016", 200.0)],
    "value_range_per_country_year": [
        ("", "1995", 2, 2), ("BRAZIL", "2015", 40, 40), ("BRAZIL", "2016", 5, 300),
        ("CHILE", "2016", -3, 8), ("CZECH REP.", "1995", 1, 1),
        ("CÔTE D'IVOIRE", "1995", 5000000000, 5000000000),
    ],
}


def lines_df(spark, lines):
    rows = [("edge.csv", i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "feed_file string, byte_offset bigint, line string")


@pytest.fixture(scope="module")
def edge_records(spark):
    return split_records(drop_header_lines(lines_df(spark, EDGE_LINES))).cache()


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_on_edge_lines(edge_records, name):
    layout = R.report_layout(name)
    got = sorted(tuple(r) for r in R.run_report(edge_records, name).collect())
    assert got == sorted(EXPECTED[name]), name
    assert layout.keys


def test_one_scan_equals_single_reports(edge_records):
    lines = report_lines(report_groups(edge_records)).collect()
    by_report = {}
    for r in lines:
        by_report.setdefault(r.report, []).append((r.position, r.text))
    assert by_report["transactions_per_year"] == [(1, "1995\t3"), (2, "2015\t1"), (3, "2016\t13")]
    assert by_report["country_year_value_extremes"] == [(1, "Maior valor\t300.0"), (2, "Menor valor\t5.0")]
    assert by_report["value_range_per_country_year"][0] == (1, "\t1995\tMin: 2\t  Max: 2")
    assert by_report["value_range_per_country_year"][-1] == (6, "CÔTE D'IVOIRE\t1995\tMin: 5000000000\t  Max: 5000000000")
    assert by_report["country_avg_value_per_year"] == [(1, "2015\t40.0"), (2, "2016\t106.25")]
    assert set(by_report) == set(R.REPORT_NAMES)


def test_widths(spark):
    recs = split_records(lines_df(spark, ["", ";;;", "a;b;;;", "a", ";a", "a;;b"])).orderBy("byte_offset").collect()
    assert [r.n_fields for r in recs] == [1, 0, 2, 1, 2, 3]
    assert recs[0].country == "" and recs[1].country is None
    assert recs[5].year == "" and recs[5].comm_code == "b"


def _brazil_2016(spark, values):
    lines = [f"Brazil;2016;a;b;Export;{v};c;d;e;10_cereals" for v in values]
    return split_records(lines_df(spark, lines))


def test_nan_makes_mean_nan_but_is_ignored_by_extremes(spark):
    recs = _brazil_2016(spark, ["1", "NaN", "2"])
    mean = R.country_avg_value_per_year(recs).collect()
    assert math.isnan(mean[0].avg_value)
    ext = sorted(tuple(r) for r in R.country_year_value_extremes(recs).collect())
    assert ext == [("Maior valor", 2.0), ("Menor valor", 1.0)]


def test_double_precision_and_negative_extremes(spark):
    assert R.country_avg_value_per_year(_brazil_2016(spark, ["16777217"])).collect()[0].avg_value == 16777217.0
    ext = sorted(tuple(r) for r in R.country_year_value_extremes(_brazil_2016(spark, ["-5", "-2"])).collect())
    assert ext == [("Maior valor", -2.0), ("Menor valor", -5.0)]


def test_all_nan_gives_no_extremes_and_header_only_gives_nothing(spark):
    assert R.country_year_value_extremes(_brazil_2016(spark, ["NaN"])).count() == 0
    header_only = split_records(drop_header_lines(lines_df(spark, [EDGE_LINES[0]])))
    for name in R.REPORT_NAMES:
        assert R.run_report(header_only, name).count() == 0, name


def test_only_separators_matches_nothing(spark):
    recs = split_records(lines_df(spark, [";;;"]))
    for name in R.REPORT_NAMES:
        assert R.run_report(recs, name).count() == 0, name


def test_non_ascii_digits_are_rejected_values(spark):
    from tradelens.operators.records import rejected_value_rows

    # Arabic-Indic digits, made up for the test.
    recs = split_records(lines_df(spark, ["Brazil;2016;a;b;Export;١٢;c;d;e;10_cereals"]))
    assert R.value_range_per_country_year(recs).count() == 0
    assert rejected_value_rows(recs).count() == 1


def test_real_value_spellings(spark):
    from tradelens.functions.numbers import real_value

    cases = {
        " 20 ": 20.0, "+8": 8.0, "1.2500E7": 12500000.0, "1f": 1.0, "0x1p3": 8.0, "1e400": float("inf"),
        "-Infinity": float("-inf"), ".5": 0.5, "1.": 1.0,
        "inf": None, "nan": None, "n/a": None, "": None, "1,000": None, "0x3A": None, "1e": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string").select("v", real_value("v").alias("x"))
    got = {r.v: r.x for r in df.collect()}
    assert got == cases
    nan = spark.createDataFrame([("NaN",), ("-NaN",)], "v string").select(real_value("v").alias("x")).collect()
    assert all(math.isnan(r.x) for r in nan)


def test_integer_value_spellings(spark):
    from tradelens.functions.numbers import integer_value

    cases = {
        "185235399101": 185235399101, "+8": 8, "-3": -3, "007": 7, "9223372036854775807": 9223372036854775807,
        " 20 ": None, "12.5": None, "1.2E7": None, "": None, "1,000": None, "9223372036854775808": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string").select("v", integer_value("v").alias("x"))
    assert {r.v: r.x for r in df.collect()} == cases


def test_full_unicode_case_mapping(spark):
    from tradelens.functions.text import normalize

    df = spark.createDataFrame([("\t straße \u0001",)], "v string")
    assert df.select(normalize("v", "upper").alias("k")).first().k == "STRASSE"
    # A non-breaking space is not a blank.
    nb = spark.createDataFrame([(" x",)], "v string")
    assert nb.select(normalize("v", "none").alias("k")).first().k == " x"


def test_every_manifest_status(spark):
    import datetime

    from tradelens.plans.audit import feed_manifest_check

    when = datetime.datetime(2018, 1, 1)
    # Made-up landed lines and manifest rows for the test.
    lines = spark.createDataFrame(
        [("ok.csv", 0, "ab", when), ("ok.csv", 3, "é", when),
         ("short.csv", 0, "x", when), ("bytes.csv", 0, "xyz", when),
         ("undeclared.csv", 0, "q", when), ("stray.csv", 0, "s", when)],
        "feed_file string, byte_offset bigint, line string, landed_at timestamp",
    )
    manifest = spark.createDataFrame(
        [("ok.csv", 2, 6), ("short.csv", 2, None), ("bytes.csv", 1, 3), ("undeclared.csv", 1, None),
         ("gone.csv", 5, 50)],
        "feed_file string, declared_lines bigint, declared_bytes bigint",
    )
    got = {r.feed_file: (r.arrived_lines, r.arrived_bytes, r.status) for r in feed_manifest_check(lines, manifest).collect()}
    assert got == {
        "ok.csv": (2, 6, "ok"),
        "short.csv": (1, 2, "line_mismatch"),
        "bytes.csv": (1, 4, "byte_mismatch"),
        "undeclared.csv": (1, 2, "undeclared"),
        "stray.csv": (1, 2, "unannounced"),
        "gone.csv": (0, 0, "missing"),
    }
