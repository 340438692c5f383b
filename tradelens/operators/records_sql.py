"""Reference SQL (DuckDB dialect) for the record steps, over a view named
``trade_feed``. Tests run these beside the Spark steps and compare rows.

``FEED_RECORDS_SQL`` is the shared start: non-header lines split on every
``;`` with trailing empty fields removed, the raw fields by position, and
each field stripped of U+0000-U+0020 (``*_s`` columns). It ends inside a
WITH clause, so each query appends ``SELECT ...``.
"""

STRIP = r"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

# Exactly the JVM decimal floating-point grammar plus NaN/Infinity; the
# trailing f/F/d/D suffix is removed before the cast.
REAL_SQL = (
    r"CASE WHEN regexp_full_match({c}, '[+-]?(NaN|Infinity|((([0-9]+\.?[0-9]*)|(\.[0-9]+))([eE][+-]?[0-9]+)?[fFdD]?))') "
    r"THEN TRY_CAST(regexp_replace({c}, '[fFdD]$', '') AS DOUBLE) END"
)

INTEGER_SQL = r"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"

FEED_RECORDS_SQL = (
    """
WITH lines AS (
  SELECT feed_file, byte_offset, line, landed_at FROM trade_feed
  WHERE NOT starts_with(line, 'country_or_area')
), split AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ';') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ';'), ';') END AS f
  FROM lines
), rec AS (
  SELECT feed_file, byte_offset, line, landed_at, CAST(len(f) AS INTEGER) AS n_fields,
         f[1] AS country, f[2] AS year, f[3] AS comm_code, f[4] AS commodity, f[5] AS flow,
         f[6] AS value_text, f[7] AS weight_text, f[8] AS quantity_name, f[9] AS quantity_text,
         f[10] AS category
  FROM split
), recs AS (
  SELECT *, """
    + STRIP.format(c="country") + " AS country_s, "
    + STRIP.format(c="year") + " AS year_s, "
    + STRIP.format(c="flow") + " AS flow_s, "
    + STRIP.format(c="value_text") + " AS value_s, "
    + STRIP.format(c="category") + """ AS category_s
  FROM rec
), vals AS (
  SELECT *, """
    + REAL_SQL.format(c="value_s") + " AS real_value, "
    + INTEGER_SQL.format(c="value_text") + """ AS integer_value,
         regexp_full_match(year_s, '[0-9]{4}') AS year_ok,
         regexp_full_match(year, '[0-9]{4}') AS raw_year_ok
  FROM recs
)
"""
)

DROP_HEADER_LINES_SQL = FEED_RECORDS_SQL + "SELECT feed_file, byte_offset, line FROM lines"

SPLIT_RECORDS_SQL = FEED_RECORDS_SQL + """SELECT feed_file, byte_offset, n_fields, country, year, comm_code,
  commodity, flow, value_text, weight_text, quantity_name, quantity_text, category FROM rec"""

FILTER_FIELD_COUNT_SQL = FEED_RECORDS_SQL + "SELECT feed_file, byte_offset, n_fields FROM rec WHERE n_fields >= 6"

NORMALIZE_KEY_SQL = FEED_RECORDS_SQL + """SELECT feed_file, byte_offset, country AS raw, upper(country_s) AS key
FROM recs WHERE n_fields >= 1"""

FILTER_MATCHING_SQL = FEED_RECORDS_SQL + """SELECT feed_file, byte_offset FROM recs
WHERE n_fields >= 6 AND lower(country_s) = 'brazil' AND lower(flow_s) = 'export'"""

FILTER_VALID_YEAR_SQL = FEED_RECORDS_SQL + """SELECT feed_file, byte_offset, year_s AS year FROM vals
WHERE n_fields >= 2 AND year_ok"""

FILTER_NON_BLANK_SQL = FEED_RECORDS_SQL + """SELECT feed_file, byte_offset, category_s AS value FROM recs
WHERE n_fields >= 10 AND category_s <> ''"""

PARSE_REAL_VALUES_SQL = FEED_RECORDS_SQL + """SELECT feed_file, byte_offset, real_value AS trade_value FROM vals
WHERE n_fields >= 6 AND real_value IS NOT NULL"""

PARSE_INTEGER_VALUES_SQL = FEED_RECORDS_SQL + """SELECT feed_file, byte_offset, integer_value AS trade_value FROM vals
WHERE n_fields >= 6 AND integer_value IS NOT NULL"""

REJECTED_VALUE_ROWS_SQL = FEED_RECORDS_SQL + """SELECT feed_file, byte_offset, line, value_text FROM vals
WHERE n_fields >= 6 AND raw_year_ok AND integer_value IS NULL"""

FEED_FILE_LINES_SQL = "SELECT feed_file, line FROM trade_feed"
