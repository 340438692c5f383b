"""Structured Streaming jobs over landed feed files.

Landed files hold feed rows (``feed_file``, ``byte_offset``, ``line``,
``landed_at``) as Parquet, one landing file per sender file, in landing
order. Every job reads them with the file source, applies the batch
report's own rules (the very same column expressions) and keeps its
progress in a checkpoint, so a stopped job resumes where it left off and
picks up files that landed meanwhile.

* Count, mean and range reports keep their groups in Spark's state store
  and write the keys that a micro-batch changed; ``latest_rows`` reads the
  current table.
* Row outputs (typed table, quarantine, rejected values) and the landing
  monitor write each micro-batch into its own ``batch_id=N`` folder with
  overwrite, so a batch replayed after a failure replaces its own output
  and no line is ever written twice.

By default a job takes all files present at its start and stops; with a
``trigger`` such as ``{"processingTime": "1 minute"}`` it keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelens.functions.text import strip
from tradelens.operators.records import drop_header_lines, split_records, width_at_least
from tradelens.plans import audit as Q
from tradelens.plans import reports as R

#: Process what has landed, then stop.
ONCE = {"availableNow": True}

FEED_SCHEMA = "feed_file string, byte_offset bigint, line string, landed_at timestamp"

#: Most state partitions of a report. Its groups are few, and each partition writes files in every micro-batch.
STATE_PARTITIONS = 2


#: Least number of tasks for a batch whose lines are validated; each writes a file of the typed table.
INGEST_TASKS = 4


def read_landing(spark: SparkSession, landing: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream of feed rows from a landing folder, oldest files first.

    ``max_files_per_trigger`` bounds a micro-batch (landing files are about
    40,000 lines each), which bounds the memory of one batch's work.
    """
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )


def run_until_caught_up(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start_changed(agg: DataFrame, result: str, checkpoint: str, name: str, trigger: dict) -> StreamingQuery:
    """Start a keyed aggregation that writes the changed keys of each micro-batch.

    The groups live in Spark's state store. Lines are combined before the
    shuffle, so ``STATE_PARTITIONS`` partitions hold them, whatever number the
    session shuffles into. A query that was started before keeps its number.
    """
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_per_batch_folders(result, lambda b: b))
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**trigger)
    )
    # A query copies the session's settings when it starts.
    conf, setting = agg.sparkSession.conf, "spark.sql.shuffle.partitions"
    partitions = conf.get(setting)
    conf.set(setting, str(min(int(partitions), STATE_PARTITIONS)))
    try:
        return writer.start()
    finally:
        conf.set(setting, partitions)


def latest_rows(spark: SparkSession, result: str, keys: list[str]) -> DataFrame:
    """The current table of a report that writes changed keys: each key's row of its latest batch."""
    rows = spark.read.parquet(result)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.select(*keys, "latest.*")


def _records(stream: DataFrame) -> DataFrame:
    return split_records(drop_header_lines(stream))


def transactions_per_flow(stream: DataFrame, result: str, checkpoint: str, trigger: dict = ONCE) -> StreamingQuery:
    """Per-flow line counts, whose changed keys are written after each micro-batch."""
    agg = R.transactions_per_flow(_records(stream))
    return _start_changed(agg, result, checkpoint, "transactions_per_flow", trigger)


def transactions_per_year(stream: DataFrame, result: str, checkpoint: str, trigger: dict = ONCE) -> StreamingQuery:
    """Per-year line counts, whose changed keys are written after each micro-batch."""
    agg = R.transactions_per_year(_records(stream))
    return _start_changed(agg, result, checkpoint, "transactions_per_year", trigger)


def country_avg_value_per_year(stream: DataFrame, result: str, checkpoint: str,
                               country: str = R.DEFAULT_COUNTRY, trigger: dict = ONCE) -> StreamingQuery:
    """One country's mean per year, from running sums and counts.

    The state holds (sum, count) per year, so a late file holding an old
    year corrects that year's mean exactly; never a mean of batch means.
    """
    from tradelens.functions.numbers import real_value

    kept = _records(stream).where(R.accepts_country_mean(country)).select(
        strip("year").alias("year"), real_value("value_text").alias("trade_value")
    )
    agg = kept.groupBy("year").agg(
        F.sum("trade_value").alias("total"), F.count(F.lit(1)).alias("n_values")
    ).select("year", (F.col("total") / F.col("n_values")).alias("avg_value"), "n_values")
    return _start_changed(agg, result, checkpoint, "country_avg_value_per_year", trigger)


def value_range_per_country_year(stream: DataFrame, result: str, checkpoint: str, trigger: dict = ONCE) -> StreamingQuery:
    """Exact per-country-year integer ranges, whose changed keys are written after each micro-batch."""
    agg = R.value_range_per_country_year(_records(stream))
    return _start_changed(agg, result, checkpoint, "value_range_per_country_year", trigger)


def _per_batch_folders(path: str, build):
    """foreachBatch writer: ``build(batch)`` goes to ``path/batch_id=N``, overwritten on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def landed_lines(stream: DataFrame, table: str, checkpoint: str, trigger: dict = ONCE) -> StreamingQuery:
    """Append the lines of landed text files (see ``stream_feed_lines``) to a stored table, once each.

    The table keeps a log of complete batches, so Spark jobs can read or follow it at any time.
    """
    return (
        stream.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .queryName("landed_lines")
        .trigger(**trigger)
        .start()
    )


def rejected_values(stream: DataFrame, rejects: str, checkpoint: str, trigger: dict = ONCE) -> StreamingQuery:
    """Lines the range report rejects for their value, appended once each."""
    from tradelens.operators.records import rejected_value_rows

    rows = rejected_value_rows(_records(stream)).select("feed_file", "byte_offset", "line", "value_text")
    return (
        rows.writeStream.foreachBatch(_per_batch_folders(rejects, lambda b: b))
        .option("checkpointLocation", checkpoint)
        .queryName("rejected_values")
        .trigger(**trigger)
        .start()
    )


def _dealt_out(batch: DataFrame) -> DataFrame:
    """The lines of a batch in at least ``INGEST_TASKS`` partitions: a landed file is read by one task."""
    if batch.rdd.getNumPartitions() >= INGEST_TASKS:
        return batch
    return batch.repartition(INGEST_TASKS, "feed_file", "byte_offset")


def clean_ingest(stream: DataFrame, typed: str, quarantine: str, checkpoint: str,
                 trigger: dict = ONCE) -> StreamingQuery:
    """Validate landed lines into the typed table and the quarantine, exactly once per line.

    Each micro-batch is classified once, by several tasks even if it is a single
    file (the lines are kept in memory for the two writes), and written to ``batch_id=N`` folders of both tables; a replayed batch
    overwrites its own folders.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = Q.classified_table(_records(_dealt_out(batch))).persist()
        try:
            Q.typed_part(classified).write.mode("overwrite").parquet(f"{typed}/batch_id={batch_id}")
            Q.quarantine_part(classified).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        finally:
            classified.unpersist()

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .queryName("clean_ingest")
        .trigger(**trigger)
        .start()
    )


def lines_per_landing_day(stream: DataFrame, result: str, checkpoint: str, old_before: str = "2000",
                          trigger: dict = ONCE) -> StreamingQuery:
    """Landing monitor: the rows of the days that each micro-batch changed, in ``result/days``.

    Each batch first stores its lines and old-year lines per day and file in
    ``result/parts``, one folder for each day. Only the days of the batch are
    read and summed again, however long the job has run. Late files count on the
    day they landed.
    """

    def build(batch: DataFrame) -> DataFrame:
        recs = split_records(batch)
        old = (
            ~F.col("line").startswith("country_or_area")
            & width_at_least(2)
            & R.accepts_year_count()
            & (strip("year") < F.lit(old_before))
        )
        utc_day = F.to_date(F.to_utc_timestamp(F.col("landed_at"), F.current_timezone()))
        return recs.groupBy(utc_day.alias("day"), "feed_file").agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(F.when(F.coalesce(old, F.lit(False)), 1).otherwise(0)).cast("bigint").alias("n_old_year_lines"),
        )

    def write(batch: DataFrame, batch_id: int) -> None:
        # One partition: a batch leaves a row for each of its files and days, too few to be dealt out at every step.
        parts, part = f"{result}/parts", build(batch).where("day is not null").coalesce(1).persist()
        try:
            # A replayed batch has the same days, so it replaces its own folders.
            part.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("day", "batch_id").parquet(parts)
            days = [r["day"] for r in part.select("day").distinct().collect()]  # at most one for each file of the batch
            stored = part
            if days:
                reader = batch.sparkSession.read.schema(part.schema).option("basePath", parts)
                stored = reader.parquet(*(f"{parts}/day={day}" for day in days)).coalesce(1)
            _sum_days(stored).write.mode("overwrite").parquet(f"{result}/days/batch_id={batch_id}")
        finally:
            part.unpersist()

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .queryName("lines_per_landing_day")
        .trigger(**trigger)
        .start()
    )


def _sum_days(parts: DataFrame) -> DataFrame:
    per_file = parts.groupBy("day", "feed_file").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("n_old_year_lines").alias("n_old_year_lines")
    )
    return per_file.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("n_old_year_lines").cast("bigint").alias("n_old_year_lines"),
    )


def landing_days(spark: SparkSession, result: str) -> DataFrame:
    """Files, lines and old-year lines per landing day, as last written by the landing monitor."""
    return latest_rows(spark, f"{result}/days", ["day"])


def read_batches(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All rows written so far by a per-batch-folder sink, without the batch column."""
    return spark.read.parquet(path).select(*columns)
