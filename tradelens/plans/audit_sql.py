"""Reference SQL (DuckDB dialect) for the audit, correction and stored-table
jobs, over views named after the tables."""

from tradelens.operators.records_sql import FEED_RECORDS_SQL, INTEGER_SQL, STRIP

_DECIMAL = (
    r"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
    r"THEN TRY_CAST({s} AS DOUBLE) END"
)

CLASSIFIED_SQL = FEED_RECORDS_SQL + """, classified AS (
  SELECT *,
    CASE WHEN n_fields <> 10 THEN 'width'
         WHEN NOT year_ok THEN 'year'
         WHEN (""" + INTEGER_SQL.format(c="value_s") + """) IS NULL THEN 'value'
         WHEN country_s = '' THEN 'country'
         WHEN flow_s = '' THEN 'flow' END AS reason
  FROM vals
), clean AS (
  SELECT feed_file, byte_offset, country_s AS country, CAST(year_s AS INTEGER) AS year,
    """ + STRIP.format(c="comm_code") + """ AS comm_code,
    """ + STRIP.format(c="commodity") + """ AS commodity,
    upper(flow_s) AS flow,
    """ + INTEGER_SQL.format(c="value_s") + """ AS trade_usd,
    """ + _DECIMAL.format(s=STRIP.format(c="weight_text")) + """ AS weight_kg,
    """ + STRIP.format(c="quantity_name") + """ AS quantity_name,
    """ + _DECIMAL.format(s=STRIP.format(c="quantity_text")) + """ AS quantity,
    CASE WHEN category_s = '' THEN NULL ELSE lower(category_s) END AS category
  FROM classified WHERE reason IS NULL
)
"""

CLEAN_TRADE_RECORDS_SQL = CLASSIFIED_SQL + "SELECT * FROM clean"

LINE_QUALITY_SUMMARY_SQL = CLASSIFIED_SQL + """, per_line AS (
  SELECT t.feed_file,
    starts_with(t.line, 'country_or_area') AS is_header,
    NOT starts_with(t.line, 'country_or_area') AND t.line = '' AS is_empty,
    c.reason
  FROM trade_feed t LEFT JOIN classified c ON t.feed_file = c.feed_file AND t.byte_offset = c.byte_offset
)
SELECT feed_file, count(*) AS n_lines,
  count(*) FILTER (WHERE is_header) AS n_header,
  count(*) FILTER (WHERE is_empty) AS n_empty,
  count(*) FILTER (WHERE NOT is_header AND NOT is_empty AND reason IS NULL) AS n_clean,
  count(*) FILTER (WHERE NOT is_header AND NOT is_empty AND reason = 'width') AS n_bad_width,
  count(*) FILTER (WHERE NOT is_header AND NOT is_empty AND reason = 'year') AS n_bad_year,
  count(*) FILTER (WHERE NOT is_header AND NOT is_empty AND reason = 'value') AS n_bad_value,
  count(*) FILTER (WHERE NOT is_header AND NOT is_empty AND reason IN ('country', 'flow')) AS n_bad_other
FROM per_line GROUP BY feed_file"""

SENDER_QUALITY_SUMMARY_SQL = CLASSIFIED_SQL + """, landed AS (
  SELECT t.feed_file, CASE
    WHEN starts_with(t.line, 'country_or_area') THEN 'header'
    WHEN t.line = '' THEN 'empty'
    ELSE coalesce(c.reason, 'clean') END AS outcome
  FROM trade_feed t LEFT JOIN classified c ON t.feed_file = c.feed_file AND t.byte_offset = c.byte_offset
), by_sender AS (
  SELECT m.sender, count(DISTINCT l.feed_file) AS n_files, count(l.feed_file) AS n_lines,
    count(*) FILTER (WHERE outcome = 'header') AS n_header,
    count(*) FILTER (WHERE outcome = 'empty') AS n_empty,
    count(*) FILTER (WHERE outcome = 'clean') AS n_clean,
    count(*) FILTER (WHERE outcome = 'width') AS n_bad_width,
    count(*) FILTER (WHERE outcome = 'year') AS n_bad_year,
    count(*) FILTER (WHERE outcome = 'value') AS n_bad_value,
    count(*) FILTER (WHERE outcome = 'country') AS n_bad_country,
    count(*) FILTER (WHERE outcome = 'flow') AS n_bad_flow
  FROM landed l FULL OUTER JOIN feed_files m ON l.feed_file = m.feed_file
  GROUP BY m.sender
)
SELECT *, (n_lines - n_header - n_empty - n_clean) / nullif(n_lines - n_header - n_empty, 0)::DOUBLE AS dirty_share
FROM by_sender"""

FEED_MANIFEST_CHECK_SQL = """
WITH arrived AS (
  SELECT feed_file, count(*) AS arrived_lines, sum(octet_length(encode(line)) + 1) AS arrived_bytes
  FROM trade_feed GROUP BY feed_file
), j AS (
  SELECT coalesce(m.feed_file, a.feed_file) AS feed_file, m.declared_lines, m.declared_bytes,
    m.feed_file IS NOT NULL AS announced, a.feed_file IS NOT NULL AS has_lines,
    coalesce(a.arrived_lines, 0) AS arrived_lines, coalesce(a.arrived_bytes, 0) AS arrived_bytes
  FROM feed_files m FULL OUTER JOIN arrived a ON m.feed_file = a.feed_file
)
SELECT feed_file, declared_lines, declared_bytes, arrived_lines, CAST(arrived_bytes AS BIGINT) AS arrived_bytes,
  CASE WHEN announced AND NOT has_lines THEN 'missing'
       WHEN NOT announced THEN 'unannounced'
       WHEN declared_lines IS NOT NULL AND declared_lines <> arrived_lines THEN 'line_mismatch'
       WHEN declared_bytes IS NOT NULL AND declared_bytes <> arrived_bytes THEN 'byte_mismatch'
       WHEN declared_lines IS NULL OR declared_bytes IS NULL THEN 'undeclared'
       ELSE 'ok' END AS status
FROM j"""

DUPLICATE_LINES_SQL = """
SELECT line, count(*) AS n_copies, count(DISTINCT feed_file) AS n_files, min(landed_at) AS first_landed_at
FROM trade_feed WHERE line <> '' AND NOT starts_with(line, 'country_or_area')
GROUP BY line HAVING count(*) >= 2"""

REPORT_TOTALS_RECONCILIATION_SQL = FEED_RECORDS_SQL + """, t AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE n_fields >= 2 AND year_ok) AS y,
    count(*) FILTER (WHERE n_fields = 10 AND category_s <> '') AS c,
    count(*) FILTER (WHERE n_fields >= 6 AND flow_s <> '') AS f,
    count(*) FILTER (WHERE n_fields >= 6 AND raw_year_ok AND integer_value IS NOT NULL) AS r,
    count(*) FILTER (WHERE n_fields >= 6 AND raw_year_ok AND integer_value IS NULL) AS x
  FROM vals
)
SELECT 'transactions_per_year' AS report, y AS total, n - y AS n_dropped FROM t
UNION ALL SELECT 'transactions_per_category', c, n - c FROM t
UNION ALL SELECT 'transactions_per_flow', f, n - f FROM t
UNION ALL SELECT 'value_range_per_country_year', r, n - r FROM t
UNION ALL SELECT 'rejected_value_rows', x, n - x FROM t"""

MEAN_WITHIN_RANGE_CHECK_SQL = FEED_RECORDS_SQL + """, m AS (
  SELECT year_s AS year, sum(real_value) / count(*) AS avg_value FROM vals
  WHERE n_fields >= 6 AND lower(country_s) = 'brazil' AND year_ok AND real_value IS NOT NULL GROUP BY 1
), r AS (
  SELECT year, min(integer_value) AS min_value, max(integer_value) AS max_value FROM vals
  WHERE n_fields >= 6 AND raw_year_ok AND integer_value IS NOT NULL AND upper(country_s) = 'BRAZIL' GROUP BY 1
)
SELECT coalesce(m.year, r.year) AS year, m.avg_value, r.min_value, r.max_value,
  CASE WHEN m.avg_value IS NULL OR r.min_value IS NULL THEN NULL
       WHEN isnan(m.avg_value) THEN false
       ELSE r.min_value <= m.avg_value AND m.avg_value <= r.max_value END AS within
FROM m FULL OUTER JOIN r ON m.year = r.year"""

UNKNOWN_COMMODITY_CODES_SQL = FEED_RECORDS_SQL + """, codes AS (
  SELECT """ + STRIP.format(c="comm_code") + """ AS code FROM recs WHERE n_fields = 10
)
SELECT code AS comm_code, count(*) AS n_lines,
  coalesce(regexp_full_match(code, '[0-9]{1,5}') AND lpad(code, 6, '0') IN (SELECT comm_code FROM commodity_codes), false)
    AS zero_padded_match
FROM codes WHERE code NOT IN (SELECT comm_code FROM commodity_codes)
GROUP BY code"""

COUNTRY_SPELLING_VARIANTS_SQL = FEED_RECORDS_SQL + """SELECT upper(country_s) AS country_key, country AS raw,
  count(*) AS n_lines
FROM recs WHERE n_fields >= 1 AND country_s <> '' GROUP BY ALL"""

CODE_YEAR_VALIDITY_SQL = CLASSIFIED_SQL + """SELECT c.comm_code, c.year, count(*) AS n_lines, k.first_year, k.last_year
FROM clean c JOIN commodity_codes k ON c.comm_code = k.comm_code
WHERE c.year < k.first_year OR (k.last_year IS NOT NULL AND c.year > k.last_year)
GROUP BY ALL"""

LATEST_REVISION_PER_RECORD_SQL = """
WITH msgs AS (SELECT DISTINCT * FROM trade_revisions), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, year, comm_code, flow
                               ORDER BY revised_at DESC, revision_id DESC) AS rn,
         count(DISTINCT revision_id) OVER (PARTITION BY country, year, comm_code, flow) AS n_revisions
  FROM msgs
)
SELECT country, year, comm_code, flow, revision_id, trade_usd, revised_at, trade_usd IS NULL AS withdrawn, n_revisions
FROM ranked WHERE rn = 1"""

APPLY_TRADE_REVISIONS_SQL = CLASSIFIED_SQL + """, msgs AS (SELECT DISTINCT * FROM trade_revisions), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, year, comm_code, flow
                               ORDER BY revised_at DESC, revision_id DESC) AS rn
  FROM msgs
), latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT c.feed_file, c.byte_offset, c.country, c.year, c.comm_code, c.flow, c.trade_usd, CAST(NULL AS BIGINT) AS revision_id
FROM clean c
WHERE NOT EXISTS (
  SELECT 1 FROM latest l WHERE lower(l.country) = lower(c.country) AND l.year = c.year
    AND l.comm_code = c.comm_code AND upper(l.flow) = c.flow)
UNION ALL
SELECT NULL, NULL, country, year, comm_code, upper(flow), trade_usd, revision_id
FROM latest WHERE trade_usd IS NOT NULL"""

INCREMENTAL_VALUE_RANGE_MERGE_SQL = FEED_RECORDS_SQL + """SELECT upper(country_s) AS country, year,
  min(integer_value) AS min_value, max(integer_value) AS max_value
FROM vals WHERE n_fields >= 6 AND raw_year_ok AND integer_value IS NOT NULL
GROUP BY ALL"""

PERSIST_SPLIT_RECORDS_SQL = FEED_RECORDS_SQL + """SELECT feed_file, byte_offset, line, landed_at, n_fields, country,
  year, comm_code, commodity, flow, value_text, weight_text, quantity_name, quantity_text, category FROM rec"""

LINES_PER_LANDING_DAY_SQL = """
WITH l AS (
  SELECT feed_file, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day, line,
    CASE WHEN line = '' THEN [''] WHEN rtrim(line, ';') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ';'), ';') END AS f
  FROM trade_feed
), y AS (
  SELECT *, regexp_replace(f[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS year_s FROM l
)
SELECT day, count(DISTINCT feed_file) AS n_files, count(*) AS n_lines,
  count(*) FILTER (WHERE NOT starts_with(line, 'country_or_area') AND len(f) >= 2
                   AND regexp_full_match(year_s, '[0-9]{4}') AND year_s < '2000') AS n_old_year_lines
FROM y GROUP BY day"""

TRADE_BALANCE_PER_COUNTRY_YEAR_SQL = CLASSIFIED_SQL + """SELECT upper(country) AS country, year,
  CAST(sum(CASE WHEN flow = 'EXPORT' THEN trade_usd ELSE 0 END) AS DECIMAL(38,0)) AS export_value,
  CAST(sum(CASE WHEN flow = 'IMPORT' THEN trade_usd ELSE 0 END) AS DECIMAL(38,0)) AS import_value,
  CAST(sum(CASE WHEN flow = 'EXPORT' THEN trade_usd ELSE 0 END) - sum(CASE WHEN flow = 'IMPORT' THEN trade_usd ELSE 0 END)
       AS DECIMAL(38,0)) AS balance,
  count(*) FILTER (WHERE flow = 'EXPORT') AS n_export,
  count(*) FILTER (WHERE flow = 'IMPORT') AS n_import
FROM clean WHERE flow IN ('EXPORT', 'IMPORT')
GROUP BY ALL"""

REVISION_IMPACT_PER_COUNTRY_YEAR_SQL = CLASSIFIED_SQL + """, msgs AS (SELECT DISTINCT * FROM trade_revisions), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, year, comm_code, flow
                               ORDER BY revised_at DESC, revision_id DESC) AS rn
  FROM msgs
), latest AS (SELECT * FROM ranked WHERE rn = 1), merged AS (
  SELECT c.country, c.year, c.trade_usd FROM clean c
  WHERE NOT EXISTS (
    SELECT 1 FROM latest l WHERE lower(l.country) = lower(c.country) AND l.year = c.year
      AND l.comm_code = c.comm_code AND upper(l.flow) = c.flow)
  UNION ALL
  SELECT country, year, trade_usd FROM latest WHERE trade_usd IS NOT NULL
), b AS (
  SELECT upper(country) AS country, year, CAST(sum(trade_usd) AS DECIMAL(38,0)) AS v, count(*) AS n FROM clean GROUP BY ALL
), a AS (
  SELECT upper(country) AS country, year, CAST(sum(trade_usd) AS DECIMAL(38,0)) AS v, count(*) AS n FROM merged GROUP BY ALL
)
SELECT coalesce(b.country, a.country) AS country, coalesce(b.year, a.year) AS year,
  coalesce(b.v, 0) AS value_before, coalesce(a.v, 0) AS value_after,
  CAST(coalesce(a.v, 0) - coalesce(b.v, 0) AS DECIMAL(38,0)) AS change,
  coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after
FROM b FULL OUTER JOIN a ON b.country = a.country AND b.year = a.year
WHERE coalesce(a.v, 0) - coalesce(b.v, 0) <> 0 OR coalesce(b.n, 0) <> coalesce(a.n, 0)"""

LATE_YEAR_SHARE_PER_LANDING_MONTH_SQL = FEED_RECORDS_SQL + """, kept AS (
  SELECT CAST(date_trunc('month', landed_at AT TIME ZONE 'UTC') AS DATE) AS month,
    year(landed_at AT TIME ZONE 'UTC') - CAST(year_s AS INTEGER) AS behind
  FROM vals WHERE n_fields >= 2 AND year_ok
)
SELECT month, count(*) AS n_lines, count(*) FILTER (WHERE behind > 5) AS n_late_year_lines,
  count(*) FILTER (WHERE behind > 5) / count(*) AS late_share
FROM kept GROUP BY month"""
