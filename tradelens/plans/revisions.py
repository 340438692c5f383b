"""Corrections to the typed trade table and incremental upkeep of the range report.

Revisions arrive as messages; a message sent twice appears as identical rows
with one ``revision_id``. The latest message per record key wins (ties go to
the larger id). Applying corrections is an upsert: revised records are
replaced, withdrawn ones deleted and records the feed lacked inserted.
Corrections grow with the feed, so Spark decides by their size at run time
whether their keys are broadcast or joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.sources.sinks import checkpoint_dir

RECORD_KEY = ["country", "year", "comm_code", "flow"]


def latest_revision_per_record(revisions: DataFrame) -> DataFrame:
    """The winning message per record key, with the number of distinct messages.

    ``max(struct(revised_at, revision_id, ...))`` picks the latest message and
    breaks ties by id in one aggregate; resent copies are equal rows and so
    never change the winner.
    """
    latest = F.max(F.struct("revised_at", "revision_id", "trade_usd"))
    agg = revisions.groupBy(*RECORD_KEY).agg(
        latest.alias("w"), F.countDistinct("revision_id").alias("n_revisions")
    )
    return agg.select(
        *RECORD_KEY,
        F.col("w.revision_id").alias("revision_id"),
        F.col("w.trade_usd").alias("trade_usd"),
        F.col("w.revised_at").alias("revised_at"),
        F.col("w.trade_usd").isNull().alias("withdrawn"),
        F.col("n_revisions"),
    )


def match_key(df: DataFrame) -> list:
    """The columns ``MATCH`` by which corrections and trade rows meet."""
    return [
        F.lower(F.col("country")).alias("_k_country"),
        F.col("year").cast("int").alias("_k_year"),
        F.col("comm_code").alias("_k_code"),
        F.upper(F.col("flow")).alias("_k_flow"),
    ]


MATCH = ["_k_country", "_k_year", "_k_code", "_k_flow"]

MERGED_COLUMNS = ["feed_file", "byte_offset", "country", "year", "comm_code", "flow", "trade_usd", "revision_id"]


def apply_trade_revisions(base: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert corrections into typed trade rows.

    A base row and a correction match on lower-cased country, year,
    comm_code and upper-cased flow. Unmatched base rows stay (repeats kept,
    ``revision_id`` null); every correction that is not withdrawn adds one
    row (``feed_file`` and ``byte_offset`` null). Applying the same
    corrections again changes nothing, because corrected rows match their own
    correction and are replaced by it.
    """
    if "revision_id" not in base.columns:
        base = base.withColumn("revision_id", F.lit(None).cast("bigint"))
    keyed_base = base.select(*MERGED_COLUMNS, *match_key(base))
    keys = corrections.select(*match_key(corrections)).distinct()
    kept = keyed_base.join(keys, MATCH, "left_anti").select(*MERGED_COLUMNS)
    inserted = corrections.where(~F.col("withdrawn")).select(
        F.lit(None).cast("string").alias("feed_file"),
        F.lit(None).cast("bigint").alias("byte_offset"),
        "country",
        F.col("year").cast("int").alias("year"),
        "comm_code",
        F.upper("flow").alias("flow"),
        F.col("trade_usd").cast("bigint").alias("trade_usd"),
        F.col("revision_id").cast("bigint").alias("revision_id"),
    )
    return kept.unionByName(inserted)


def correction_in_force_at_landing(records: DataFrame, revisions: DataFrame, files: DataFrame) -> DataFrame:
    """For each typed row (with ``landed_at``), the latest correction issued by the time it landed.

    Rows without one are left out. Corrections and landing times of a record are
    sorted together once, and each landing takes the last correction before it.
    Only distinct landing times take part, so repeated rows cost nothing there.
    """
    checkpoint_dir(records.sparkSession)
    messages = revisions.select(*match_key(revisions), F.struct("revised_at", "revision_id", "trade_usd").alias("message"))
    columns = ["feed_file", "byte_offset", "trade_usd", "landed_at"]
    keyed = records.select(*columns, *match_key(records))
    rows = keyed.join(messages.select(*MATCH).distinct(), MATCH, "left_semi").checkpoint()

    landings = rows.select(*MATCH, "landed_at").distinct()
    times = landings.unionByName(messages.withColumn("landed_at", F.col("message.revised_at")), allowMissingColumns=True)
    in_order = Window.partitionBy(*MATCH).orderBy("landed_at", F.col("message").isNull(), "message.revision_id")
    known = times.withColumn("known", F.last("message", ignorenulls=True).over(in_order)).where("message is null and known is not null")

    senders = files.groupBy("feed_file").agg(F.max("sender").alias("sender"))
    found = rows.join(known.drop("message"), [*MATCH, "landed_at"]).join(senders, "feed_file", "left")
    revised = F.col("known.trade_usd")
    status = F.when(revised.isNull(), "withdrawn").when(revised == F.col("trade_usd"), "agrees").otherwise("differs")
    return found.select(
        "feed_file", "byte_offset", "sender", "trade_usd", "known.revision_id", "known.revised_at", revised.alias("revised_usd"), status.alias("status")
    )


def merge_value_ranges(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new per-country-year ranges into stored ones.

    Keys only in the store stay untouched, keys only in the new ranges are
    inserted, and shared keys take the smaller minimum and larger maximum.
    Merging the same new ranges twice changes nothing.
    """
    s = stored.select("country", "year", F.col("min_value").alias("s_min"), F.col("max_value").alias("s_max"))
    n = new.select("country", "year", F.col("min_value").alias("n_min"), F.col("max_value").alias("n_max"))
    j = s.join(n, ["country", "year"], "full_outer")
    return j.select(
        "country",
        "year",
        F.least("s_min", "n_min").alias("min_value"),
        F.greatest("s_max", "n_max").alias("max_value"),
    )


def revision_impact_per_country_year(base: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per upper-cased country and year: total value before and after the corrections.

    Both sides are aggregated to one row per country-year before they are
    joined, so the join is small whatever the size of the trade table.
    """
    merged = apply_trade_revisions(base, corrections)

    def totals(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(F.upper("country").alias("country"), F.col("year").cast("int").alias("year")).agg(
            F.sum(F.col("trade_usd").cast("decimal(38,0)")).alias(f"{prefix}_value"),
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
        )

    j = totals(base, "before").join(totals(merged, "after"), ["country", "year"], "full_outer")
    zero_value = F.lit(0).cast("decimal(38,0)")
    before = F.coalesce("before_value", zero_value)
    after = F.coalesce("after_value", zero_value)
    return j.select(
        "country", "year",
        before.alias("value_before"), after.alias("value_after"), (after - before).alias("change"),
        F.coalesce("before_rows", F.lit(0).cast("bigint")).alias("rows_before"),
        F.coalesce("after_rows", F.lit(0).cast("bigint")).alias("rows_after"),
    ).where((F.col("change") != 0) | (F.col("rows_before") != F.col("rows_after")))
