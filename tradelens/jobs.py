"""Runnable jobs: one function per report or step, over a folder of tables.

Every job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (``trade_feed``, ``feed_files``, ``commodity_codes``,
``trade_revisions`` as Parquet) and returns its result as a DataFrame.
Jobs that also write files (report text, typed tables, quarantine) write
them under a new folder inside the session's shared checkpoint folder.
``reports_from_landing`` instead reads a landing folder of text files and
writes the eight report folders where it is told.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.text import normalize, strip
from tradelens.operators import aggregates as A
from tradelens.operators import ordering as O
from tradelens.operators import records as P
from tradelens.plans import audit as Q
from tradelens.plans import estimates as E
from tradelens.plans import models as M
from tradelens.plans import audit_sample, breaks, complexity, one_scan, overlaps, prices
from tradelens.plans import reports as R
from tradelens.plans import revisions as V
from tradelens.plans import totals
from tradelens.plans.store import (
    merge_corrections_into_store,
    merge_ranges_into_store,
    read_ranges,
    write_ranges,
    write_store,
)
from tradelens.sources.feed import load_table
from tradelens.sources import sinks
from tradelens.sources.sinks import new_run_dir, read_report_text, write_parts

LINE_ID = ["feed_file", "byte_offset"]


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "trade_feed")


def feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-header lines of the feed, split into raw positional fields."""
    return P.split_records(P.drop_header_lines(feed_lines(spark, tables_dir)))


# ------------------------------------------------------------ record steps


def drop_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.drop_header_lines(feed_lines(spark, tables_dir)).select(*LINE_ID, "line")


def split_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_records(spark, tables_dir).select(*LINE_ID, "n_fields", *P.FIELD_NAMES)


def filter_field_count(spark: SparkSession, tables_dir: str, at_least: int | None = 6, exactly: int | None = None) -> DataFrame:
    recs = P.filter_field_count(feed_records(spark, tables_dir), at_least=at_least, exactly=exactly)
    return recs.select(*LINE_ID, "n_fields")


def normalize_key(spark: SparkSession, tables_dir: str, field: str = "country", case: str = "upper") -> DataFrame:
    recs = P.normalize_key(feed_records(spark, tables_dir), field=field, case=case)
    return recs.select(*LINE_ID, F.col(field).alias("raw"), "key")


def filter_matching(spark: SparkSession, tables_dir: str, country: str | None = R.DEFAULT_COUNTRY,
                    flow: str | None = R.DEFAULT_FLOW, year: str | None = None) -> DataFrame:
    recs = P.filter_field_count(feed_records(spark, tables_dir), at_least=6)
    return P.filter_matching(recs, country=country, flow=flow, year=year).select(*LINE_ID)


def filter_valid_year(spark: SparkSession, tables_dir: str, trim: bool = True) -> DataFrame:
    recs = P.filter_valid_year(feed_records(spark, tables_dir), trim=trim, output="tested_year")
    return recs.select(*LINE_ID, F.col("tested_year").alias("year"))


def filter_non_blank(spark: SparkSession, tables_dir: str, field: str = "category") -> DataFrame:
    return P.filter_non_blank(feed_records(spark, tables_dir), field=field, output="value").select(*LINE_ID, "value")


def parse_real_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = P.filter_field_count(feed_records(spark, tables_dir), at_least=6)
    return P.parse_real_values(recs).select(*LINE_ID, "trade_value")


def parse_integer_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = P.filter_field_count(feed_records(spark, tables_dir), at_least=6)
    return P.parse_integer_values(recs).select(*LINE_ID, "trade_value")


def rejected_value_rows(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the lines that the range report rejects for their value as a table; return it as stored."""
    path = path or new_run_dir(spark, "rejected_values")
    sinks.write_table(_rejected_values(spark, tables_dir), path)
    return spark.read.parquet(path)


def _rejected_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.rejected_value_rows(feed_records(spark, tables_dir)).select(*LINE_ID, "line", "value_text")


# ------------------------------------------------------- aggregation steps


def _valued_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = feed_records(spark, tables_dir)
    kept = recs.where(P.width_at_least(6) & P.valid_year(trim=True))
    return P.parse_real_values(kept).select(
        normalize("country", "upper").alias("country"), strip("year").alias("year"), "trade_value"
    )


def count_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = feed_records(spark, tables_dir)
    kept = recs.where(P.width_at_least(6) & P.valid_year(trim=True) & P.non_blank("flow"))
    keys = [normalize("country", "upper").alias("country"), strip("year").alias("year"), normalize("flow", "upper").alias("flow")]
    return A.count_by(kept, keys)


def mean_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.mean_by(_valued_by_country_year(spark, tables_dir), ["country", "year"])


def min_max_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.min_max_by(_valued_by_country_year(spark, tables_dir), ["country", "year"])


def unpivot_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.unpivot_extremes(min_max_by(spark, tables_dir), keys=["country", "year"])


# ------------------------------------------------------------ the reports


def _report(spark: SparkSession, tables_dir: str, name: str, path: str | None, **options: str) -> DataFrame:
    """Run one report on the lines that have landed by now; write its text file; return its rows.

    ``path`` is the report's folder and must not exist; by default it is a new one.
    """
    path = path or new_run_dir(spark, name)
    sinks.refuse_existing(spark, path)
    result = R.run_report(feed_records(spark, tables_dir), name, **options).checkpoint()
    _write_report(result, name, path)
    return result


def _write_report(result: DataFrame, name: str, path: str) -> None:
    layout = R.report_layout(name)
    sinks.write_report_text(result.withColumn("text", layout.text), path, layout.keys)


def country_transaction_count(spark: SparkSession, tables_dir: str, path: str | None = None,
                              country: str = R.DEFAULT_COUNTRY) -> DataFrame:
    return _report(spark, tables_dir, "country_transaction_count", path, country=country)


def transactions_per_year(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    return _report(spark, tables_dir, "transactions_per_year", path)


def transactions_per_category(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    return _report(spark, tables_dir, "transactions_per_category", path)


def transactions_per_flow(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    return _report(spark, tables_dir, "transactions_per_flow", path)


def country_avg_value_per_year(spark: SparkSession, tables_dir: str, path: str | None = None,
                               country: str = R.DEFAULT_COUNTRY) -> DataFrame:
    return _report(spark, tables_dir, "country_avg_value_per_year", path, country=country)


def country_year_value_extremes(spark: SparkSession, tables_dir: str, path: str | None = None,
                                country: str = R.DEFAULT_COUNTRY, year: str = R.DEFAULT_YEAR) -> DataFrame:
    return _report(spark, tables_dir, "country_year_value_extremes", path, country=country, year=year)


def country_flow_avg_value_per_year(spark: SparkSession, tables_dir: str, path: str | None = None,
                                    country: str = R.DEFAULT_COUNTRY, flow: str = R.DEFAULT_FLOW) -> DataFrame:
    return _report(spark, tables_dir, "country_flow_avg_value_per_year", path, country=country, flow=flow)


def value_range_per_country_year(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The range report; the lines it rejects for their value go to the table ``<path>-rejects``."""
    path = path or new_run_dir(spark, "value_range_per_country_year")
    sinks.refuse_existing(spark, path, f"{path}-rejects")
    found = R.value_ranges_with_rejects(feed_records(spark, tables_dir)).checkpoint()
    result = found.where("rejected is null").drop("rejected")
    rejects = found.where("rejected is not null").select(*(f"rejected.{c}" for c in (*LINE_ID, "line", "value_text")))
    sinks.write_table(rejects, f"{path}-rejects")
    _write_report(result, "value_range_per_country_year", path)
    return result


def all_reports_one_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eight report files from one scan; returns (report, position, text)."""
    groups = one_scan.report_groups(feed_records(spark, tables_dir))
    out = new_run_dir(spark, "all_reports")
    lines = one_scan.report_lines(groups).checkpoint()
    one_scan.write_report_folders(lines, out)
    return lines


# ------------------------------------------------------ ordering and text


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranges = R.value_range_per_country_year(feed_records(spark, tables_dir))
    return O.sort_by_key(ranges, ["country", "year"])


def render_key_value(spark: SparkSession, tables_dir: str, single: bool = False) -> DataFrame:
    means = R.country_avg_value_per_year(feed_records(spark, tables_dir))
    return O.render_key_value(means, "year", "avg_value", single=single).select("year", "text")


def render_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranges = R.value_range_per_country_year(feed_records(spark, tables_dir))
    return O.render_min_max(ranges).select("country", "year", "text")


def write_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the range report as one sorted text file, then read it back."""
    ranges = R.value_range_per_country_year(feed_records(spark, tables_dir))
    path = new_run_dir(spark, "value_range_per_country_year")
    sinks.write_report_text(O.render_min_max(ranges), path, ["country", "year"])
    return read_report_text(spark, path)


def report_acceptance_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.acceptance_flags(feed_lines(spark, tables_dir))


def transactions_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.transactions_per_country(feed_records(spark, tables_dir))


def flow_avg_value_per_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.flow_avg_value_per_country_year(feed_records(spark, tables_dir))


# ------------------------------------------------------------------ audits



def clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the clean feed lines, not stored."""
    return Q.clean_trade_records(feed_records(spark, tables_dir))


def clean_trade_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed table and the quarantine in one pass; return the typed table as stored.

    The classified lines are written once, partitioned by outcome:
    ``outcome=clean`` is the typed table and ``outcome=quarantine`` the
    quarantine (see ``stored_quarantine``), so each line lands in exactly one.
    """
    base = new_run_dir(spark, "clean_trade_records")
    classified = Q.classified_table(feed_records(spark, tables_dir))
    write_parts(classified, base, "outcome", most_values=2)
    return Q.typed_part(spark.read.parquet(base))


def stored_quarantine(spark: SparkSession, classified_path: str) -> DataFrame:
    """The quarantine part of a table written by ``clean_trade_records``."""
    return Q.quarantine_part(spark.read.parquet(classified_path))


def line_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.line_quality_summary(feed_lines(spark, tables_dir))


def sender_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.sender_quality_summary(feed_lines(spark, tables_dir), load_table(spark, tables_dir, "feed_files"))


def feed_manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.feed_manifest_check(feed_lines(spark, tables_dir), load_table(spark, tables_dir, "feed_files"))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_lines(feed_lines(spark, tables_dir))


def report_totals_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.report_totals_reconciliation(feed_lines(spark, tables_dir))


def mean_within_range_check(spark: SparkSession, tables_dir: str, country: str = R.DEFAULT_COUNTRY) -> DataFrame:
    return Q.mean_within_range_check(feed_records(spark, tables_dir), country)


def unknown_commodity_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.unknown_commodity_codes(feed_records(spark, tables_dir), load_table(spark, tables_dir, "commodity_codes"))


def repaired_commodity_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.repaired_commodity_codes(clean_records(spark, tables_dir), load_table(spark, tables_dir, "commodity_codes"))


def country_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.country_spelling_variants(feed_records(spark, tables_dir))


def code_year_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.code_year_validity(clean_records(spark, tables_dir), load_table(spark, tables_dir, "commodity_codes"))


def persist_split_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the split records once as Parquet and return the stored table.

    Reports can then run from the stored table (``reports_from_stored``)
    instead of splitting the text again.
    """
    path = new_run_dir(spark, "split_records")
    recs = feed_records(spark, tables_dir).select(
        *LINE_ID, "line", "landed_at", "n_fields", *P.FIELD_NAMES
    )
    sinks.write_table(recs, path)
    return spark.read.parquet(path)


def report_from_stored(spark: SparkSession, stored_path: str, name: str) -> DataFrame:
    """Run one of the eight reports from a stored split-records table."""
    return R.run_report(spark.read.parquet(stored_path), name)


# ------------------------------------------------------------- corrections


def latest_revision_per_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.latest_revision_per_record(load_table(spark, tables_dir, "trade_revisions"))


def apply_trade_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the typed table by year, merge the latest corrections into it in place, return it.

    Only the years that corrections touch are rewritten (dynamic partition
    overwrite); the merge is staged first because a table cannot be read and
    overwritten by the same job.
    """
    base = new_run_dir(spark, "typed_store")
    store = f"{base}/typed"
    typed = Q.clean_trade_records(feed_records(spark, tables_dir)).withColumn(
        "revision_id", F.lit(None).cast("bigint")
    )
    write_store(typed, store)
    corrections = V.latest_revision_per_record(load_table(spark, tables_dir, "trade_revisions"))
    merge_corrections_into_store(spark, store, corrections, f"{base}/staging-1")
    return spark.read.parquet(store).select(*V.MERGED_COLUMNS)


DEFAULT_CUTOFF = "2018-07-01 00:00:00"


def _ranges_of_lines(lines: DataFrame) -> DataFrame:
    return R.value_range_per_country_year(P.split_records(P.drop_header_lines(lines)))


def incremental_value_range_merge(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Store the range report of lines landed before ``cutoff``, then merge in only the newer lines."""
    lines = feed_lines(spark, tables_dir)
    before = F.col("landed_at") < F.to_timestamp(F.lit(cutoff))
    base = new_run_dir(spark, "value_ranges")
    write_ranges(_ranges_of_lines(lines.where(before)), f"{base}/ranges")
    return merge_landed_ranges(spark, tables_dir, f"{base}/ranges", cutoff)


def merge_landed_ranges(spark: SparkSession, tables_dir: str, store: str, since: str) -> DataFrame:
    """Merge the lines landed at or after ``since`` into the stored ranges at ``store``; return the store.

    Only the years of these lines are read and rewritten; merging them again changes nothing.
    """
    landed = feed_lines(spark, tables_dir).where(F.col("landed_at") >= F.to_timestamp(F.lit(since)))
    merge_ranges_into_store(spark, store, _ranges_of_lines(landed), new_run_dir(spark, "ranges-staging"))
    return read_ranges(spark, store)


# ------------------------------------------------- totals without repeats


def _stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    path = path or new_run_dir(df.sparkSession, name)
    sinks.write_table(df, path)
    return df.sparkSession.read.parquet(path)


def records_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the clean feed lines, each distinct line once, not stored."""
    return totals.records_without_repeats(feed_lines(spark, tables_dir))


def trade_records_without_repeats(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the typed table with every delivered line once; return it as stored."""
    return _stored(records_once(spark, tables_dir), "trade_records_without_repeats", path)


def annual_trade_yearbook(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the corrected annual totals with all subtotals; return them as stored."""
    yearbook = totals.annual_trade_yearbook(
        records_once(spark, tables_dir), load_table(spark, tables_dir, "trade_revisions"), load_table(spark, tables_dir, "commodity_codes")
    )
    return _stored(yearbook, "annual_trade_yearbook", path)


def trade_totals_by_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.trade_totals_by_vintage(
        feed_lines(spark, tables_dir), load_table(spark, tables_dir, "trade_revisions"), load_table(spark, tables_dir, "commodity_codes")
    )


def trade_record_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write every past state of each trade record; return the history as stored."""
    history = totals.trade_record_history(
        feed_lines(spark, tables_dir), load_table(spark, tables_dir, "trade_revisions"), load_table(spark, tables_dir, "commodity_codes")
    )
    return _stored(history, "trade_record_history", path)


def reported_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.reported_totals_check(records_once(spark, tables_dir))


def export_specialisation_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.export_specialisation_index(records_once(spark, tables_dir))


def top_commodities_per_country_year(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return totals.top_commodities_per_country_year(records_once(spark, tables_dir), load_table(spark, tables_dir, "commodity_codes"), k)


def unit_value_outliers(spark: SparkSession, tables_dir: str, factor: float = 10.0) -> DataFrame:
    """Records with an unusual price per kilogram; the priced records are stored, since finding medians reads them repeatedly."""
    return totals.unit_value_outliers(_stored(totals.priced_records(records_once(spark, tables_dir)), "priced_records"), factor)


def _stored_records_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(records_once(spark, tables_dir), "records_once")


def export_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.export_price_index(totals.records_without_repeats(prices.possible_exports(feed_lines(spark, tables_dir))))


def estimated_net_weights(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write every record with a net weight, reported or estimated; return the table as stored."""
    return _stored(prices.estimated_net_weights(_stored_records_once(spark, tables_dir)), "estimated_net_weights", path)


def economic_complexity_ranking(spark: SparkSession, tables_dir: str, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    sinks.checkpoint_dir(spark)
    return complexity.economic_complexity_ranking(records_once(spark, tables_dir), first_year, last_year)


def reporting_breaks(spark: SparkSession, tables_dir: str, penalty: float = 1.0) -> DataFrame:
    return breaks.reporting_breaks(annual_trade_yearbook(spark, tables_dir), penalty)


def value_weighted_audit_sample(spark: SparkSession, tables_dir: str, n: int = 30, seed: int = 7) -> DataFrame:
    return audit_sample.value_weighted_audit_sample(_stored_records_once(spark, tables_dir), n, seed)


def overlapping_files(spark: SparkSession, tables_dir: str, min_share: float = 0.5) -> DataFrame:
    return overlaps.overlapping_files(feed_lines(spark, tables_dir), min_share)


def correction_in_force_at_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = Q.typed_part(Q.classified_table(feed_records(spark, tables_dir), ("landed_at",)), ("landed_at",))
    return V.correction_in_force_at_landing(landed, load_table(spark, tables_dir, "trade_revisions"), load_table(spark, tables_dir, "feed_files"))


# --------------------------------------------------------------- estimates


def approx_distinct_commodities_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.approx_distinct_commodities_per_country(clean_records(spark, tables_dir))


def approx_distinct_countries_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.approx_distinct_countries_per_year(clean_records(spark, tables_dir))


def approx_value_quantiles_per_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.approx_value_quantiles_per_flow(clean_records(spark, tables_dir))


def approx_top_countries(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return E.approx_top_countries(clean_records(spark, tables_dir), k)


def sampled_transactions_per_year(spark: SparkSession, tables_dir: str, fraction: float = 0.01) -> DataFrame:
    return E.sampled_transactions_per_year(feed_lines(spark, tables_dir), fraction)


# ------------------------------------------------------------------ models



def country_trade_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.country_trade_profile_clusters(clean_records(spark, tables_dir), load_table(spark, tables_dir, "commodity_codes"))


def category_from_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the category of every clean line and of the lines that lack just that field.

    Training and prediction read these lines several times, so they are stored once, parsed.
    """
    records = feed_records(spark, tables_dir)
    without = records.where(P.width_exactly(9)).select(
        *LINE_ID, strip("commodity").alias("commodity"), strip("comm_code").alias("comm_code"),
        F.lit(None).cast("string").alias("category"),
    )
    lines = clean_records(spark, tables_dir).select(without.columns).unionByName(without)
    return M.category_from_description(_stored(lines, "described_lines"), load_table(spark, tables_dir, "commodity_codes"))


def trade_value_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.trade_value_forecast(clean_records(spark, tables_dir))


def trade_balance_per_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.trade_balance_per_country_year(clean_records(spark, tables_dir))


def revision_impact_per_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    sinks.checkpoint_dir(spark)
    corrections = V.latest_revision_per_record(load_table(spark, tables_dir, "trade_revisions")).checkpoint()
    return V.revision_impact_per_country_year(clean_records(spark, tables_dir), corrections)


def late_year_share_per_landing_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_year_share_per_landing_month(feed_lines(spark, tables_dir))


def reports_from_landing(spark: SparkSession, landing_root: str, output_base: str) -> DataFrame:
    """From a landing folder of text files (plain or gzip) to the eight report files.

    Every line is read once, headers are dropped before parsing, and each
    report's sorted text file goes to ``output_base/report=<name>``; an
    existing ``output_base`` is refused. Returns (report, position, text).
    """
    from tradelens.sources.feed import read_feed_lines

    records = P.split_records(P.drop_header_lines(read_feed_lines(spark, landing_root)))
    sinks.checkpoint_dir(spark)
    lines = one_scan.report_lines(one_scan.report_groups(records)).checkpoint()
    one_scan.write_report_folders(lines, output_base)
    return lines
