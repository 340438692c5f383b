"""Report jobs as they are run day by day: new files, parameters, output folders."""

import os
import uuid

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tradelens import jobs
from tradelens.plans import one_scan
from tradelens.plans import reports as R
from tradelens.plans.audit_sql import SENDER_QUALITY_SUMMARY_SQL
from tradelens.sources.feed import read_feed_lines

SCHEMA = "feed_file string, byte_offset bigint, line string, landed_at timestamp"


def land(spark, folder, name, lines):
    """Add a made-up landed file to the feed."""
    rows = [(name, i, line, None) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/trade_feed.parquet")


@pytest.fixture
def folder(scratch_dir):
    return os.path.join(scratch_dir, f"feed-{uuid.uuid4().hex}")


@pytest.mark.parametrize("name", R.REPORT_NAMES)
def test_reports_include_files_that_landed_between_two_runs(spark, folder, name):
    land(spark, folder, "a", ["Brazil;2016;010101;x;Export;5;1;kg;1;01_a"])
    first = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    new = os.path.join(folder, "elsewhere")
    land(spark, new, "b", ["Brazil;2016;010101;x;Export;70;1;kg;1;01_a"])
    for f in os.listdir(f"{new}/trade_feed.parquet"):
        if f.startswith("part-"):  # copied by another program than Spark
            with open(f"{new}/trade_feed.parquet/{f}", "rb") as a, open(f"{folder}/trade_feed.parquet/{f}", "wb") as b:
                b.write(a.read())
    assert [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()] != first


def test_report_with_parameters_and_folder(spark, folder):
    land(spark, folder, "a", ["Chile;2016;010101;x;Export;5;1;kg;1;01_a", "Chile;2016;010101;x;Export;5.5;1;kg;1;01_a"])
    rows = jobs.country_transaction_count(spark, folder, path=f"{folder}/count", country="Chile").collect()
    assert [r[1] for r in rows] == [2]
    assert any(f.startswith("part-") for f in os.listdir(f"{folder}/count"))
    jobs.value_range_per_country_year(spark, folder, path=f"{folder}/ranges")
    assert [r.value_text for r in spark.read.parquet(f"{folder}/ranges-rejects").collect()] == ["5.5"]


def test_reports_without_rows_have_an_empty_file(spark, folder):
    land(spark, folder, "a", ["Chile;2016;010101;x;Export;5;1;kg;1;01_a"])
    lines = one_scan.report_lines(one_scan.report_groups(jobs.feed_records(spark, folder)))
    one_scan.write_report_folders(lines, f"{folder}/out")
    for name in R.REPORT_NAMES:
        assert sum(f.startswith("part-") for f in os.listdir(f"{folder}/out/report={name}")) == 1


def test_file_names_of_folder_file_and_pattern(spark, folder):
    os.makedirs(f"{folder}/in")
    for name in ("trade_2016.csv", "trade_2017.csv"):
        with open(f"{folder}/in/{name}", "w", encoding="utf-8") as out:
            out.write("x\n")
    names = lambda root: sorted(r.feed_file for r in read_feed_lines(spark, root).collect())
    assert names(folder) == ["in/trade_2016.csv", "in/trade_2017.csv"]
    assert names(f"file://{folder}/in/") == ["trade_2016.csv", "trade_2017.csv"]
    assert names(f"{folder}/in/trade_2016.csv") == ["trade_2016.csv"]
    assert names(f"{folder}/in/*6.csv") == ["trade_2016.csv"]


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_sender_quality(spark, request, tables):
    tables = request.getfixturevalue(tables)
    df = jobs.sender_quality_summary(spark, tables)
    assert_same_rows([tuple(r) for r in df.collect()], duckdb_rows(tables, SENDER_QUALITY_SUMMARY_SQL, df.columns), "sender_quality_summary")
