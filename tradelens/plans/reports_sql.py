"""Reference SQL (DuckDB dialect) for the eight reports, each with its own
row acceptance, over a view named ``trade_feed``."""

from tradelens.operators.records_sql import FEED_RECORDS_SQL

COUNTRY_TRANSACTION_COUNT_SQL = FEED_RECORDS_SQL + """SELECT 'Brazil' AS country, count(*) AS n_transactions
FROM recs WHERE n_fields >= 1 AND lower(country_s) = 'brazil'
GROUP BY 1"""

TRANSACTIONS_PER_YEAR_SQL = FEED_RECORDS_SQL + """SELECT year_s AS year, count(*) AS n_transactions
FROM vals WHERE n_fields >= 2 AND year_ok GROUP BY 1"""

TRANSACTIONS_PER_CATEGORY_SQL = FEED_RECORDS_SQL + """SELECT lower(category_s) AS category, count(*) AS n_transactions
FROM recs WHERE n_fields = 10 AND category_s <> '' GROUP BY 1"""

TRANSACTIONS_PER_FLOW_SQL = FEED_RECORDS_SQL + """SELECT upper(flow_s) AS flow, count(*) AS n_transactions
FROM recs WHERE n_fields >= 6 AND flow_s <> '' GROUP BY 1"""

COUNTRY_AVG_VALUE_PER_YEAR_SQL = FEED_RECORDS_SQL + """SELECT year_s AS year, sum(real_value) / count(*) AS avg_value
FROM vals WHERE n_fields >= 6 AND lower(country_s) = 'brazil' AND year_ok AND real_value IS NOT NULL
GROUP BY 1"""

COUNTRY_YEAR_VALUE_EXTREMES_SQL = FEED_RECORDS_SQL + """, kept AS (
  SELECT real_value FROM vals
  WHERE n_fields >= 6 AND lower(country_s) = 'brazil' AND year_s = '2016'
    AND real_value IS NOT NULL AND NOT isnan(real_value)
), mm AS (SELECT max(real_value) AS hi, min(real_value) AS lo FROM kept HAVING count(*) > 0)
SELECT 'Maior valor' AS label, hi AS trade_value FROM mm
UNION ALL
SELECT 'Menor valor' AS label, lo AS trade_value FROM mm"""

COUNTRY_FLOW_AVG_VALUE_PER_YEAR_SQL = FEED_RECORDS_SQL + """SELECT year_s AS year, sum(real_value) / count(*) AS avg_value
FROM vals WHERE n_fields >= 6 AND lower(country_s) = 'brazil' AND lower(flow_s) = 'export'
  AND year_ok AND real_value IS NOT NULL
GROUP BY 1"""

VALUE_RANGE_PER_COUNTRY_YEAR_SQL = FEED_RECORDS_SQL + """SELECT upper(country_s) AS country, year,
  min(integer_value) AS min_value, max(integer_value) AS max_value
FROM vals WHERE n_fields >= 6 AND raw_year_ok AND integer_value IS NOT NULL
GROUP BY ALL"""

REPORT_ACCEPTANCE_FLAGS_SQL = FEED_RECORDS_SQL + """, flags AS (
  SELECT feed_file, byte_offset,
    coalesce(n_fields >= 1 AND lower(country_s) = 'brazil', false) AS q1,
    coalesce(n_fields >= 2 AND year_ok, false) AS q2,
    coalesce(n_fields = 10 AND category_s <> '', false) AS q3,
    coalesce(n_fields >= 6 AND flow_s <> '', false) AS q4,
    coalesce(n_fields >= 6 AND lower(country_s) = 'brazil' AND year_ok AND real_value IS NOT NULL, false) AS q5,
    coalesce(n_fields >= 6 AND lower(country_s) = 'brazil' AND year_s = '2016' AND real_value IS NOT NULL
             AND NOT isnan(real_value), false) AS q6,
    coalesce(n_fields >= 6 AND lower(country_s) = 'brazil' AND lower(flow_s) = 'export' AND year_ok
             AND real_value IS NOT NULL, false) AS q7,
    coalesce(n_fields >= 6 AND raw_year_ok AND integer_value IS NOT NULL, false) AS q8,
    coalesce(n_fields >= 6 AND raw_year_ok AND integer_value IS NULL, false) AS rejected
  FROM vals
)
SELECT * FROM flags
UNION ALL
SELECT feed_file, byte_offset, false, false, false, false, false, false, false, false, false
FROM trade_feed WHERE starts_with(line, 'country_or_area')"""

TRANSACTIONS_PER_COUNTRY_SQL = FEED_RECORDS_SQL + """SELECT lower(country_s) AS country, count(*) AS n_transactions
FROM recs WHERE n_fields >= 1 AND country_s <> '' GROUP BY 1"""

FLOW_AVG_VALUE_PER_COUNTRY_YEAR_SQL = FEED_RECORDS_SQL + """SELECT lower(country_s) AS country, lower(flow_s) AS flow,
  year_s AS year, sum(real_value) / count(*) AS avg_value, count(*) AS n_values
FROM vals WHERE n_fields >= 6 AND year_ok AND real_value IS NOT NULL AND flow_s <> '' AND country_s <> ''
GROUP BY ALL"""

COUNTRY_AVG_VALUE_PER_YEAR_WITH_COUNT_SQL = FEED_RECORDS_SQL + """SELECT year_s AS year,
  sum(real_value) / count(*) AS avg_value, count(*) AS n_values
FROM vals WHERE n_fields >= 6 AND lower(country_s) = 'brazil' AND year_ok AND real_value IS NOT NULL
GROUP BY 1"""
