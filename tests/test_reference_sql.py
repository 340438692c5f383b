"""Each job against its reference SQL, on the scale-0.01 tables and on the
small tables full of nulls, repeats and repeated keys."""

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tradelens import jobs
from tradelens.operators import aggregates_sql as A
from tradelens.operators import records_sql as P
from tradelens.plans import reports_sql as R

CASES = {
    "drop_header_lines": (jobs.drop_header_lines, P.DROP_HEADER_LINES_SQL),
    "split_records": (jobs.split_records, P.SPLIT_RECORDS_SQL),
    "filter_field_count": (jobs.filter_field_count, P.FILTER_FIELD_COUNT_SQL),
    "normalize_key": (jobs.normalize_key, P.NORMALIZE_KEY_SQL),
    "filter_matching": (jobs.filter_matching, P.FILTER_MATCHING_SQL),
    "filter_valid_year": (jobs.filter_valid_year, P.FILTER_VALID_YEAR_SQL),
    "filter_non_blank": (jobs.filter_non_blank, P.FILTER_NON_BLANK_SQL),
    "parse_real_values": (jobs.parse_real_values, P.PARSE_REAL_VALUES_SQL),
    "parse_integer_values": (jobs.parse_integer_values, P.PARSE_INTEGER_VALUES_SQL),
    "rejected_value_rows": (jobs.rejected_value_rows, P.REJECTED_VALUE_ROWS_SQL),
    "count_by": (jobs.count_by, A.COUNT_BY_SQL),
    "mean_by": (jobs.mean_by, A.MEAN_BY_SQL),
    "min_max_by": (jobs.min_max_by, A.MIN_MAX_BY_SQL),
    "unpivot_extremes": (jobs.unpivot_extremes, A.UNPIVOT_EXTREMES_SQL),
    "sort_by_key": (jobs.sort_by_key, A.SORT_BY_KEY_SQL),
    "render_min_max": (jobs.render_min_max, A.RENDER_MIN_MAX_SQL),
    "write_report_text": (jobs.write_report_text, A.WRITE_REPORT_TEXT_SQL),
    "country_transaction_count": (jobs.country_transaction_count, R.COUNTRY_TRANSACTION_COUNT_SQL),
    "transactions_per_year": (jobs.transactions_per_year, R.TRANSACTIONS_PER_YEAR_SQL),
    "transactions_per_category": (jobs.transactions_per_category, R.TRANSACTIONS_PER_CATEGORY_SQL),
    "transactions_per_flow": (jobs.transactions_per_flow, R.TRANSACTIONS_PER_FLOW_SQL),
    "country_avg_value_per_year": (jobs.country_avg_value_per_year, R.COUNTRY_AVG_VALUE_PER_YEAR_SQL),
    "country_year_value_extremes": (jobs.country_year_value_extremes, R.COUNTRY_YEAR_VALUE_EXTREMES_SQL),
    "country_flow_avg_value_per_year": (jobs.country_flow_avg_value_per_year, R.COUNTRY_FLOW_AVG_VALUE_PER_YEAR_SQL),
    "value_range_per_country_year": (jobs.value_range_per_country_year, R.VALUE_RANGE_PER_COUNTRY_YEAR_SQL),
    "report_acceptance_flags": (jobs.report_acceptance_flags, R.REPORT_ACCEPTANCE_FLAGS_SQL),
    "transactions_per_country": (jobs.transactions_per_country, R.TRANSACTIONS_PER_COUNTRY_SQL),
    "flow_avg_value_per_country_year": (jobs.flow_avg_value_per_country_year, R.FLOW_AVG_VALUE_PER_COUNTRY_YEAR_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    job, sql = CASES[name]
    df = job(spark, tables_dir)
    cols = df.columns
    assert_same_rows([tuple(r) for r in df.collect()], duckdb_rows(tables_dir, sql, cols), f"{name}@{tables}")
