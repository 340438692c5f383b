"""Pairs of landed files that repeat each other.

Two files can only overlap by a given share if one of the rarer lines of the
smaller file is also in the other: its commonest lines alone are too few. So
candidates are found through rare lines, and the lines that very many files
have in common never bring all of these files together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.operators.records import drop_header_lines
from tradelens.sources.sinks import checkpoint_dir


def overlapping_files(lines: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Pairs of files that share at least ``min_share`` of the distinct lines of the smaller one.

    Headers and empty lines don't count. The earlier file is the one that landed first.
    """
    checkpoint_dir(lines.sparkSession)
    data = drop_header_lines(lines).where(F.col("line") != F.lit(""))
    texts = data.groupBy("feed_file", F.unhex(F.md5("line")).alias("text")).agg(F.min("landed_at").alias("landed_at")).checkpoint()
    files = texts.groupBy("feed_file").agg(F.count(F.lit(1)).alias("size"), F.min("landed_at").alias("landed_at")).checkpoint()
    spread = texts.groupBy("text").agg(F.count(F.lit(1)).alias("n_files")).where(F.col("n_files") > 1)
    shared = texts.select("feed_file", "text").join(spread, "text").checkpoint()

    # Per file, how common a line may be for the rarer ones to be searched: fewer than the required share are commoner.
    by_rarity = Window.partitionBy("feed_file").orderBy(F.desc("n_files"))
    commoner = shared.groupBy("feed_file", "n_files").agg(F.count(F.lit(1)).alias("n")).withColumn("n", F.sum("n").over(by_rarity))
    limits = commoner.join(files, "feed_file").where(F.col("n") >= F.greatest(F.lit(1), min_share * F.col("size") - 1e-6))
    limits = limits.groupBy("feed_file", "size").agg(F.max("n_files").alias("limit"))

    rare = shared.join(limits, "feed_file").where(F.col("n_files") <= F.col("limit")).select("text", F.col("feed_file").alias("a"), F.col("size").alias("a_size"))
    others = shared.join(files.select("feed_file", "size"), "feed_file").select("text", F.col("feed_file").alias("b"), F.col("size").alias("b_size"))
    smaller = F.struct("a_size", "a") < F.struct("b_size", "b")
    pairs = rare.join(others, "text").where(smaller).select("a", "b").distinct()

    in_a = pairs.join(shared.select(F.col("feed_file").alias("a"), "text"), "a")
    in_both = in_a.join(shared.select(F.col("feed_file").alias("b"), "text"), ["b", "text"])
    counts = in_both.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_lines"))

    def side(name: str) -> DataFrame:
        return files.select(F.col("feed_file").alias(name), F.struct("landed_at", "feed_file", "size").alias(f"file_{name}"))

    found = counts.join(side("a"), "a").join(side("b"), "b").where(F.col("shared_lines") >= min_share * F.col("file_a.size"))
    ordered = found.select("shared_lines", F.least("file_a", "file_b").alias("earlier"), F.greatest("file_a", "file_b").alias("later"))
    return ordered.select(
        F.col("earlier.feed_file").alias("earlier_file"), F.col("later.feed_file").alias("later_file"), "shared_lines",
        (F.col("shared_lines") / F.col("earlier.size")).alias("earlier_share"), (F.col("shared_lines") / F.col("later.size")).alias("later_share"),
    )
