"""Report files byte for byte, refusal of existing folders, the landed-file
reader, and the shape of the physical plans."""

import glob
import gzip
import os

import pytest
from pyspark.errors import AnalysisException

from tests.test_edge_lines import EDGE_LINES, lines_df
from tradelens.operators.ordering import render_min_max
from tradelens.operators.records import drop_header_lines, split_records
from tradelens.plans import one_scan
from tradelens.plans import reports as R
from tradelens.sources.feed import read_feed_lines
from tradelens.sources.sinks import new_run_dir, read_report_text, write_parts, write_report_text


def _data_files(folder):
    return [p for p in glob.glob(os.path.join(folder, "*")) if not os.path.basename(p).startswith(("_", "."))]


def test_range_report_file_is_one_sorted_file_and_refuses_existing_folder(spark):
    recs = split_records(drop_header_lines(lines_df(spark, EDGE_LINES)))
    ranges = render_min_max(R.value_range_per_country_year(recs))
    path = new_run_dir(spark, "test-range").replace("file:", "")
    write_report_text(ranges, path, ["country", "year"])
    files = _data_files(path)
    assert len(files) == 1
    with open(files[0], "rb") as fh:
        body = fh.read().decode("utf-8")
    assert body == (
        "\t1995\tMin: 2\t  Max: 2\n"
        "BRAZIL\t2015\tMin: 40\t  Max: 40\n"
        "BRAZIL\t2016\tMin: 5\t  Max: 300\n"
        "CHILE\t2016\tMin: -3\t  Max: 8\n"
        "CZECH REP.\t1995\tMin: 1\t  Max: 1\n"
        "CÔTE D'IVOIRE\t1995\tMin: 5000000000\t  Max: 5000000000\n"
    )
    back = [tuple(r) for r in read_report_text(spark, path).collect()]
    assert back[0] == (1, "\t1995\tMin: 2\t  Max: 2") and len(back) == 6
    before = sorted(os.listdir(path))
    with pytest.raises(AnalysisException):
        write_report_text(ranges, path, ["country", "year"])
    assert sorted(os.listdir(path)) == before


def test_one_scan_writes_eight_single_file_folders(spark):
    recs = split_records(drop_header_lines(lines_df(spark, EDGE_LINES)))
    lines = one_scan.report_lines(one_scan.report_groups(recs))
    base = new_run_dir(spark, "test-all").replace("file:", "")
    one_scan.write_report_folders(lines, base)
    folders = sorted(os.listdir(base))
    assert [f for f in folders if f.startswith("report=")] == sorted(f"report={n}" for n in R.REPORT_NAMES)
    for name in R.REPORT_NAMES:
        assert len(_data_files(os.path.join(base, f"report={name}"))) == 1
    with open(_data_files(os.path.join(base, "report=transactions_per_flow"))[0], encoding="utf-8") as fh:
        assert fh.read() == 'EXPORT\t7\nIMPORT\t6\nRE-EXPORT\t1\nRE-IMPORT\t1\nY"\t1\n'
    with pytest.raises(AnalysisException):
        one_scan.write_report_folders(lines, base)


def test_reader_takes_plain_and_gzip_files_in_subfolders(spark, scratch_dir):
    # Made-up landed files for the test: a header, an empty line, a carriage
    # return inside a line, tabs and quotes, and a gzip file with a repeat.
    root = os.path.join(scratch_dir, "landing-reader")
    os.makedirs(os.path.join(root, "a", "b"))
    plain = ["country_or_area;year", "", "Brazil;2016\r", "x\ty;\"q\""]
    with open(os.path.join(root, "a", "one.csv"), "wb") as fh:
        fh.write("\n".join(plain).encode("utf-8") + b"\n")
    with gzip.open(os.path.join(root, "a", "b", "two.csv.gz"), "wb") as fh:
        fh.write("Réunion;2001\nRéunion;2001\n".encode("utf-8"))
    with open(os.path.join(root, "a", "x+y z%.csv"), "wb") as fh:
        fh.write(b"odd name\n")
    got = sorted(tuple(r) for r in read_feed_lines(spark, root).collect())
    want = sorted([("a/one.csv", line) for line in plain] + [("a/b/two.csv.gz", "Réunion;2001")] * 2
                  + [("a/x+y z%.csv", "odd name")])
    assert got == want


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", R.REPORT_NAMES)
def test_report_plan_has_one_exchange_and_no_python(spark, sf001, name):
    from tradelens.jobs import feed_records

    spark.catalog.clearCache()
    df = R.run_report(feed_records(spark, sf001), name)
    planned = df._jdf.queryExecution().executedPlan().toString()
    assert planned.count("Exchange hashpartitioning") == 1, planned
    assert "partial_" in planned, planned
    assert "Python" not in planned
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("split(") == 1, optimized


def test_report_over_landed_text_has_one_exchange(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing-plan")
    os.makedirs(root, exist_ok=True)
    with open(os.path.join(root, "f.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(EDGE_LINES) + "\n")
    recs = split_records(drop_header_lines(read_feed_lines(spark, root)))
    df = R.transactions_per_flow(recs)
    planned = df._jdf.queryExecution().executedPlan().toString()
    assert planned.count("Exchange hashpartitioning") == 1 and "FileScan text" in planned, planned
    assert sorted(map(tuple, df.collect())) == [("EXPORT", 7), ("IMPORT", 6), ("RE-EXPORT", 1), ("RE-IMPORT", 1), ('Y"', 1)]


def test_one_scan_reads_the_feed_once(spark, sf001):
    from tradelens.jobs import feed_records

    groups = one_scan.report_groups(feed_records(spark, sf001))
    plan = groups._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1 or plan.count("Scan parquet") == 1


def test_one_scan_lines_equal_each_report_alone(spark, sf001):
    from tradelens.jobs import feed_records
    from tradelens.operators.ordering import sort_by_key

    recs = feed_records(spark, sf001)
    together = one_scan.report_lines(one_scan.report_groups(recs)).collect()
    by_report = {}
    for r in together:
        by_report.setdefault(r.report, []).append((r.position, r.text))
    for name in R.REPORT_NAMES:
        layout = R.report_layout(name)
        alone = sort_by_key(R.run_report(recs, name).withColumn("text", layout.text), list(layout.keys))
        want = sorted((r.position, r.text) for r in alone.select("position", "text").collect())
        assert sorted(by_report.get(name, [])) == want, name


def test_reports_from_landed_text_files(spark, scratch_dir):
    from tradelens.jobs import reports_from_landing

    # Made-up landed files for the test: the edge lines split over a plain
    # file and a gzip file in a subfolder.
    root = os.path.join(scratch_dir, "landing-e2e")
    os.makedirs(os.path.join(root, "p1"))
    with open(os.path.join(root, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(EDGE_LINES[:11]) + "\n")
    with gzip.open(os.path.join(root, "p1", "b.csv.gz"), "wb") as fh:
        fh.write(("\n".join([EDGE_LINES[0]] + EDGE_LINES[11:]) + "\n").encode("utf-8"))
    out = os.path.join(scratch_dir, "landing-e2e-out")
    lines = reports_from_landing(spark, root, out)
    got = {(r.report, r.position): r.text for r in lines.collect()}
    assert got[("country_transaction_count", 1)] == "Brazil\t12"
    assert got[("transactions_per_year", 3)] == "2016\t13"
    assert got[("country_avg_value_per_year", 2)] == "2016\t106.25"
    with open(_data_files(os.path.join(out, "report=value_range_per_country_year"))[0], encoding="utf-8") as fh:
        assert fh.read().splitlines()[-1] == "CÔTE D'IVOIRE\t1995\tMin: 5000000000\t  Max: 5000000000"
    with pytest.raises(AnalysisException):
        reports_from_landing(spark, root, out)


def test_multi_file_report_text_is_in_key_order_by_part(spark):
    recs = split_records(drop_header_lines(lines_df(spark, EDGE_LINES)))
    ranges = render_min_max(R.value_range_per_country_year(recs)).repartition(3)
    path = new_run_dir(spark, "test-range-multi").replace("file:", "")
    write_report_text(ranges, path, ["country", "year"], single_file=False)
    text = ""
    for f in sorted(_data_files(path)):
        with open(f, encoding="utf-8") as fh:
            text += fh.read()
    want = sorted(r.text for r in ranges.collect())
    assert text.splitlines() == sorted(want, key=lambda t: t.split("\t")[0].encode() + b"\0" + t.split("\t")[1].encode())


def test_few_parts_are_written_at_once(spark):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, path = spark.conf.get(setting), f"{new_run_dir(spark, 'parts')}"
    write_parts(spark.range(0, 1000, 1, 1).selectExpr("id", "if(id % 2 = 0, 'even', 'odd') as kind"), path, "kind", most_values=2)
    assert spark.conf.get(setting) == before
    assert {r["kind"]: r["count"] for r in spark.read.parquet(path).groupBy("kind").count().collect()} == {"even": 500, "odd": 500}


def test_clean_records_are_written_without_sorting(spark):
    from datetime import datetime

    from tradelens import jobs

    folder = new_run_dir(spark, "tables")
    rows = [("a.csv", i, line, datetime(2020, 1, 1)) for i, line in enumerate(EDGE_LINES)]
    spark.createDataFrame(rows, "feed_file string, byte_offset bigint, line string, landed_at timestamp").write.parquet(f"{folder}/trade_feed.parquet")
    jobs.clean_trade_records(spark, folder)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(30_000)
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    written = [p for p in plans if "InsertIntoHadoopFsRelationCommand" in p and "clean_trade_records" in p]
    assert written and "Sort" not in written[-1]
