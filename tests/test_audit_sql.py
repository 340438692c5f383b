"""Audit, correction and stored-table jobs against their reference SQL."""

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tradelens import jobs
from tradelens.plans import audit_sql as Q

CASES = {
    "clean_trade_records": (jobs.clean_trade_records, Q.CLEAN_TRADE_RECORDS_SQL),
    "line_quality_summary": (jobs.line_quality_summary, Q.LINE_QUALITY_SUMMARY_SQL),
    "feed_manifest_check": (jobs.feed_manifest_check, Q.FEED_MANIFEST_CHECK_SQL),
    "duplicate_lines": (jobs.duplicate_lines, Q.DUPLICATE_LINES_SQL),
    "report_totals_reconciliation": (jobs.report_totals_reconciliation, Q.REPORT_TOTALS_RECONCILIATION_SQL),
    "mean_within_range_check": (jobs.mean_within_range_check, Q.MEAN_WITHIN_RANGE_CHECK_SQL),
    "unknown_commodity_codes": (jobs.unknown_commodity_codes, Q.UNKNOWN_COMMODITY_CODES_SQL),
    "country_spelling_variants": (jobs.country_spelling_variants, Q.COUNTRY_SPELLING_VARIANTS_SQL),
    "code_year_validity": (jobs.code_year_validity, Q.CODE_YEAR_VALIDITY_SQL),
    "latest_revision_per_record": (jobs.latest_revision_per_record, Q.LATEST_REVISION_PER_RECORD_SQL),
    "apply_trade_revisions": (jobs.apply_trade_revisions, Q.APPLY_TRADE_REVISIONS_SQL),
    "incremental_value_range_merge": (jobs.incremental_value_range_merge, Q.INCREMENTAL_VALUE_RANGE_MERGE_SQL),
    "persist_split_records": (jobs.persist_split_records, Q.PERSIST_SPLIT_RECORDS_SQL),
    "trade_balance_per_country_year": (jobs.trade_balance_per_country_year, Q.TRADE_BALANCE_PER_COUNTRY_YEAR_SQL),
    "revision_impact_per_country_year": (jobs.revision_impact_per_country_year, Q.REVISION_IMPACT_PER_COUNTRY_YEAR_SQL),
    "late_year_share_per_landing_month": (jobs.late_year_share_per_landing_month, Q.LATE_YEAR_SHARE_PER_LANDING_MONTH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_audit_job_matches_reference_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    job, sql = CASES[name]
    df = job(spark, tables_dir)
    cols = df.columns
    assert_same_rows([tuple(r) for r in df.collect()], duckdb_rows(tables_dir, sql, cols), f"{name}@{tables}")
