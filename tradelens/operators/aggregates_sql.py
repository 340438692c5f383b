"""Reference SQL (DuckDB dialect) for the aggregation and ordering steps."""

from tradelens.operators.records_sql import FEED_RECORDS_SQL

COUNT_BY_SQL = FEED_RECORDS_SQL + """SELECT upper(country_s) AS country, year_s AS year, upper(flow_s) AS flow,
  count(*) AS n_transactions
FROM vals WHERE n_fields >= 6 AND year_ok AND flow_s <> ''
GROUP BY ALL"""

MEAN_BY_SQL = FEED_RECORDS_SQL + """SELECT upper(country_s) AS country, year_s AS year,
  sum(real_value) / count(*) AS avg_value, count(*) AS n_values
FROM vals WHERE n_fields >= 6 AND year_ok AND real_value IS NOT NULL
GROUP BY ALL"""

MIN_MAX_BY_SQL = FEED_RECORDS_SQL + """SELECT upper(country_s) AS country, year_s AS year,
  min(real_value) AS min_value, max(real_value) AS max_value
FROM vals WHERE n_fields >= 6 AND year_ok AND real_value IS NOT NULL AND NOT isnan(real_value)
GROUP BY ALL"""

UNPIVOT_EXTREMES_SQL = FEED_RECORDS_SQL + """, mm AS (
  SELECT upper(country_s) AS country, year_s AS year, min(real_value) AS lo, max(real_value) AS hi
  FROM vals WHERE n_fields >= 6 AND year_ok AND real_value IS NOT NULL AND NOT isnan(real_value)
  GROUP BY ALL
)
SELECT country, year, 'Maior valor' AS label, 1 AS rank, hi AS trade_value FROM mm
UNION ALL
SELECT country, year, 'Menor valor' AS label, 2 AS rank, lo AS trade_value FROM mm"""

VALUE_RANGES_SQL = FEED_RECORDS_SQL + """, ranges AS (
  SELECT upper(country_s) AS country, year, min(integer_value) AS min_value, max(integer_value) AS max_value
  FROM vals WHERE n_fields >= 6 AND raw_year_ok AND integer_value IS NOT NULL
  GROUP BY ALL
)
"""

SORT_BY_KEY_SQL = VALUE_RANGES_SQL + """SELECT row_number() OVER (ORDER BY country, year) AS position,
  country, year, min_value, max_value FROM ranges"""

RENDER_MIN_MAX_SQL = VALUE_RANGES_SQL + """SELECT country, year,
  country || chr(9) || year || chr(9) || 'Min: ' || min_value::VARCHAR || chr(9) || '  Max: ' || max_value::VARCHAR AS text
FROM ranges"""

WRITE_REPORT_TEXT_SQL = VALUE_RANGES_SQL + """SELECT row_number() OVER (ORDER BY country, year) AS position,
  country || chr(9) || year || chr(9) || 'Min: ' || min_value::VARCHAR || chr(9) || '  Max: ' || max_value::VARCHAR AS text
FROM ranges"""
