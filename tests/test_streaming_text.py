"""The stream of landed text files takes up every file once, whatever its age."""

import gzip
import os
import tempfile

from tradelens.sources.feed import read_feed_lines, stream_feed_lines
from tradelens.streaming import feed as S


def test_files_that_land_while_the_job_is_down(spark):
    base = tempfile.mkdtemp(prefix="landing-")
    root, table = f"{base}/root", f"{base}/lines"
    os.makedirs(f"{root}/sub folder")

    def run():
        S.run_until_caught_up(S.landed_lines(stream_feed_lines(spark, root, 1), table, f"{base}/checkpoint"))
        return sorted(tuple(r) for r in spark.read.parquet(table).collect())

    with open(f"{root}/a.csv", "w") as f:
        f.write("header\n\nx;1\nx;1\n")
    first = [("a.csv", ""), ("a.csv", "header"), ("a.csv", "x;1"), ("a.csv", "x;1")]
    assert run() == first
    with gzip.open(f"{root}/sub folder/b+1.csv.gz", "wt") as f:
        f.write(" y \n")
    os.utime(f"{root}/sub folder/b+1.csv.gz", (1, 1))  # keeps the sender's old time stamp
    assert run() == [*first, ("sub folder/b+1.csv.gz", " y ")]
    assert run() == sorted(tuple(r) for r in read_feed_lines(spark, root).collect())
