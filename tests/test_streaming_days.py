"""The landing monitor over several runs: right sums, and no reading of days that did not change."""

import datetime
import glob
import tempfile

from tradelens.streaming import feed


def land(spark, folder, name, day, lines):
    """Made-up lines of one file that lands on one day."""
    at = datetime.datetime(2020, 1, day, 12)
    rows = [(name, i, line, at) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, feed.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run(spark, base):
    stream = feed.read_landing(spark, f"{base}/landing", max_files_per_trigger=1)
    feed.run_until_caught_up(feed.lines_per_landing_day(stream, f"{base}/monitor", f"{base}/checkpoint"))
    return {r.day.day: (r.n_files, r.n_lines, r.n_old_year_lines) for r in feed.landing_days(spark, f"{base}/monitor").collect()}


def test_only_changed_days_are_read(spark):
    base = tempfile.mkdtemp(prefix="landing-days-")
    recent, old = "Chile;2015;1;x;Export;5;1;kg;1;01_a", "Chile;1990;1;x;Export;5;1;kg;1;01_a"
    land(spark, f"{base}/landing", "a", 1, [recent, old])
    land(spark, f"{base}/landing", "b", 2, [recent])
    assert run(spark, base) == {1: (1, 2, 1), 2: (1, 1, 0)}

    # Damaged on purpose: a job that read the first day again would fail.
    damaged = glob.glob(f"{base}/monitor/parts/day=2020-01-01/*/*.parquet")
    assert damaged
    for path in damaged:
        with open(path, "wb") as file:
            file.write(b"not a table")
    land(spark, f"{base}/landing", "c", 2, [old, old, recent])
    assert run(spark, base) == {1: (1, 2, 1), 2: (2, 4, 2)}


def test_a_batch_leaves_one_file_for_each_day(spark):
    base = tempfile.mkdtemp(prefix="landing-days-")
    at = [datetime.datetime(2020, 1, 1 + i % 2, 12) for i in range(12)]
    # Made-up lines of twelve files, landed together.
    rows = [(f"f{i}", 0, "Chile;2015;1;x;Export;5;1;kg;1;01_a", at[i]) for i in range(12)]
    spark.createDataFrame(rows, feed.FEED_SCHEMA).coalesce(1).write.parquet(f"{base}/landing")
    assert run(spark, base) == {1: (6, 6, 0), 2: (6, 6, 0)}
    assert len(glob.glob(f"{base}/monitor/parts/day=*/batch_id=0/*.parquet")) == 2
