"""A repeatable audit sample in which a record's chance grows with its value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradelens.plans.totals import EXACT, exact_sum, is_detail
from tradelens.sources.sinks import checkpoint_dir

#: Bits of a record's random number by which a country's records are dealt out to tasks.
BUCKET_BITS = 16


def running_usd(window: WindowSpec, column: str = "trade_usd") -> Column:
    """Exact sum over a window, 0 where it has no rows."""
    return F.coalesce(F.sum(F.col(column).cast(EXACT)).over(window), F.lit(0)).cast(EXACT)


def value_weighted_audit_sample(records: DataFrame, n: int = 30, seed: int = 7) -> DataFrame:
    """Draw ``n`` records of each country (all, if it has no more), valuable ones likelier.

    Records worth at least an equal share of what remains are always drawn. The
    values of the others are laid end to end in random order, and evenly spaced
    points, the first at random, hit the records to draw: each with a
    probability in proportion to its value, and always exactly as many as there
    are points. All lengths are exact whole numbers. Random numbers come from
    the seed, the file and the offset, so order and partitions don't matter.
    ``records`` is read several times and should be a stored table.
    """
    checkpoint_dir(records.sparkSession)
    random = F.xxhash64(F.lit(seed), "feed_file", "byte_offset")
    rows = records.where((F.col("trade_usd") > 0) & is_detail()).select(
        "feed_file", "byte_offset", F.upper("country").alias("country"), "trade_usd", random.alias("random"),
        F.shiftrightunsigned(random, 64 - BUCKET_BITS).alias("bucket"),
    )
    line_id = ["random", "feed_file", "byte_offset"]

    # The most valuable records, one by one: is this one worth an equal share of itself and all below it?
    totals = rows.groupBy("country").agg(F.count(F.lit(1)).alias("size"), exact_sum("trade_usd").alias("total"))
    by_value = Window.partitionBy("country").orderBy(F.desc("trade_usd"), *line_id)
    top = rows.withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= n).join(totals, "country")
    below = F.col("total") - running_usd(by_value.rowsBetween(Window.unboundedPreceding, -1))
    worth = F.col("trade_usd").cast(EXACT) * (F.lit(n + 1) - F.col("place")) >= below
    certain = top.withColumn("worth", worth).where((F.col("size") <= n) | F.col("worth")).select("country", *line_id, "trade_usd").checkpoint()
    taken = certain.groupBy("country").agg(F.count(F.lit(1)).alias("n_certain"), exact_sum("trade_usd").alias("certain_usd"))
    drawn = totals.join(taken, "country", "left").select(
        "country", (F.lit(n) - F.coalesce("n_certain", F.lit(0))).alias("points"), (F.col("total") - F.coalesce("certain_usd", F.lit(0))).cast(EXACT).alias("rest")
    ).where((F.col("points") > 0) & (F.col("rest") > 0)).checkpoint()

    # Running totals in random order: of whole buckets, then within each.
    others = rows.join(drawn.select("country"), "country", "left_semi").join(certain.select("country", *line_id), ["country", *line_id], "left_anti")
    earlier = Window.partitionBy("country").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = others.groupBy("country", "bucket").agg(exact_sum("trade_usd").alias("usd")).select(
        "country", "bucket", running_usd(earlier, "usd").alias("start")
    )
    within = Window.partitionBy("country", "bucket").orderBy(*line_id)
    placed = others.withColumn("end", running_usd(within)).join(starts, ["country", "bucket"]).join(drawn, "country")
    # Points are ``rest / points`` apart. Lengths are multiplied by ``points`` to stay whole.
    share = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "country"), 11) / F.lit(2.0**53)
    offset = F.floor(share * F.col("rest").cast("double")).cast(EXACT)
    stop = ((F.col("start") + F.col("end")) * F.col("points") + offset).cast(EXACT)
    lengths = placed.withColumn("stop", stop).withColumn("begin", (F.col("stop") - F.col("trade_usd").cast(EXACT) * F.col("points")).cast(EXACT))
    hit = lengths.where("stop div rest > begin div rest")
    probability = F.col("trade_usd").cast("double") * F.col("points") / F.col("rest").cast("double")
    columns = ["feed_file", "byte_offset", "country", "trade_usd"]
    return certain.select(*columns, F.lit(1.0).alias("inclusion_probability")).unionByName(hit.select(*columns, probability.alias("inclusion_probability")))
