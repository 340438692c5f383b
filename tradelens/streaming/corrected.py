"""Corrected yearly totals, kept current from two streams: landed lines and corrections.

Each micro-batch is stored without the lines that came before. Its lines count
unless their record has been corrected. Only records that the batch corrects are
looked up among what came earlier, and pass on by how much they changed; so
either stream may run ahead, and repeats and old messages change nothing. The
changes are added to the yearly totals of the batch before.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelens.operators.records import drop_header_lines, split_records
from tradelens.plans.audit import classified_table, typed_part
from tradelens.plans.revisions import MATCH, match_key
from tradelens.plans.totals import EXACT, REPORTED_TOTAL, exact_sum
from tradelens.streaming.feed import ONCE

REVISIONS_SCHEMA = "revision_id bigint, country string, year int, comm_code string, flow string, trade_usd bigint, revised_at timestamp"

ARRIVALS_SCHEMA = (
    "_k_country string, _k_year int, _k_code string, _k_flow string, text binary, usd bigint, "
    "spelling string, revised_at bigint, revision_id bigint, is_correction boolean"
)


def read_revisions(spark: SparkSession, landing: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream of corrections from a folder of Parquet files."""
    return spark.readStream.schema(REVISIONS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)


def standing(record: dict) -> tuple[int, int]:
    """How many records one key stands for now, and their value.

    This and ``take_up`` are the rule for a single record; the job follows it with joins and sums.
    """
    if record["corrections"]:
        values = [usd for _, _, usd in record["corrections"].values() if usd is not None]
        return len(values), sum(values)
    return len(record["texts"]), record["usd"]


def take_up(record: dict, rows: pd.DataFrame) -> None:
    """Update what is known of one key with further lines and corrections."""
    texts = set(record["texts"])
    for text, usd, spelling, revised_at, revision_id in rows.itertuples(index=False):
        usd = None if usd is None else int(usd)
        if text is None:
            message = [int(revised_at), int(revision_id), usd]
            if message[:2] >= record["corrections"].get(spelling, message)[:2]:
                record["corrections"][spelling] = message
        elif text not in texts:
            texts.add(text)
            record["usd"] += usd
    record["texts"] = [] if record["corrections"] else sorted(texts)


def _changed_totals(now: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """By how much the arrivals ``now`` change the totals, as rows to be summed per year."""
    corrections = now.where("is_correction")
    corrected = corrections.select(*MATCH).distinct()
    known = corrected if earlier is None else corrected.union(earlier.where("is_correction").select(*MATCH)).distinct()
    lines = now.where("not is_correction").join(known, MATCH, "left_anti").groupBy(F.col("_k_year").alias("year")).agg(
        F.count(F.lit(1)).alias("n_records"), exact_sum("usd").alias("total_usd")
    )

    rows = corrections.withColumn("is_new", F.lit(True))
    if earlier is not None:
        same = [earlier[c].eqNullSafe(corrected[c]) for c in MATCH]
        rows = rows.unionByName(earlier.join(corrected, same, "left_semi").withColumn("is_new", F.lit(False)))
    message = F.when(F.col("is_correction"), F.struct("revised_at", "revision_id", "usd"))
    line_usd = F.when(~F.col("is_correction"), F.col("usd"))
    spellings = rows.withColumn("line_usd", line_usd).groupBy(*MATCH, "spelling").agg(
        F.max(message).alias("after"), F.max(F.when(~F.col("is_new"), message)).alias("before"),
        F.count("line_usd").alias("n_lines"), exact_sum("line_usd").alias("lines_usd"),
    )
    sums = spellings.groupBy(*MATCH).agg(
        F.count("after.usd").alias("n_after"), exact_sum("after.usd").alias("usd_after"),
        F.count("before.usd").alias("n_before"), exact_sum("before.usd").alias("usd_before"),
        F.sum("n_lines").alias("n_lines"), exact_sum("lines_usd").alias("lines_usd"), F.count("before").alias("n_known"),
    )
    # Before its first correction, a record stood for its lines.
    replaced = lambda corrections, lines: F.when(F.col("n_known") > 0, F.col(corrections)).otherwise(F.col(lines))
    usd = lambda c: F.coalesce(c, F.lit(0)).cast(EXACT)
    return lines.unionByName(sums.select(
        F.col("_k_year").alias("year"), (F.col("n_after") - replaced("n_before", "n_lines")).alias("n_records"),
        (usd(F.col("usd_after")) - usd(replaced("usd_before", "lines_usd"))).cast(EXACT).alias("total_usd"),
    ))


def corrected_totals(lines: DataFrame, revisions: DataFrame, codes: DataFrame, result: str, checkpoint: str, trigger: dict = ONCE) -> StreamingQuery:
    """Keep the corrected total of each year in ``result``; ``current_totals`` reads it.

    ``lines`` and ``revisions`` are streams, ``codes`` is the complete code list.
    The totals are those of the annual yearbook over all countries, categories
    and flows. ``result`` also keeps what has arrived, with a hash for each line's
    text. A batch that is repeated after a failure replaces its own folders.
    """
    hashed = drop_header_lines(lines).withColumn("text", F.unhex(F.md5("line")))
    records = typed_part(classified_table(split_records(hashed), ("text",)), ("text",))
    arrivals = records.select(*match_key(records), "text", F.col("trade_usd").alias("usd"))
    messages = revisions.select(
        *match_key(revisions), F.col("trade_usd").alias("usd"), F.to_json(F.struct("country", "flow")).alias("spelling"),
        F.unix_micros("revised_at").alias("revised_at"), "revision_id",
    )
    totals = codes.where(F.col("category") == REPORTED_TOTAL).select(F.col("comm_code").alias("_k_code"))
    both = arrivals.unionByName(messages, allowMissingColumns=True).join(totals, "_k_code", "left_anti")
    both = both.withColumn("is_correction", F.col("text").isNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, arrivals, earlier = batch.sparkSession, f"{result}/arrivals", None
        if batch_id:
            earlier = spark.read.schema(f"{ARRIVALS_SCHEMA}, batch_id int").parquet(arrivals).where(F.col("batch_id") < batch_id).drop("batch_id")
            batch = batch.join(earlier.where("not is_correction").select("text"), "text", "left_anti")
        batch.distinct().write.mode("overwrite").partitionBy("is_correction").parquet(f"{arrivals}/batch_id={batch_id}")
        now = spark.read.schema(ARRIVALS_SCHEMA).parquet(f"{arrivals}/batch_id={batch_id}")
        changed = _changed_totals(now, earlier)
        if batch_id:
            changed = changed.unionByName(spark.read.parquet(f"{result}/totals/batch_id={batch_id - 1}"))
        sums = changed.groupBy("year").agg(F.sum("n_records").alias("n_records"), exact_sum("total_usd").alias("total_usd"))
        sums.write.mode("overwrite").parquet(f"{result}/totals/batch_id={batch_id}")

    return (
        both.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint).queryName("corrected_totals").trigger(**trigger).start()
    )


def current_totals(spark: SparkSession, result: str) -> DataFrame:
    """The totals after the latest batch, one row per year with records."""
    rows = spark.read.parquet(f"{result}/totals")
    latest = rows.agg(F.max("batch_id")).scalar()
    return rows.where((F.col("batch_id") == latest) & (F.col("n_records") > 0)).select("year", "n_records", "total_usd")
