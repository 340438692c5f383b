"""Reference SQL (DuckDB dialect) for the totals without repeats, over views
named after the tables."""

from tradelens.operators.records_sql import STRIP
from tradelens.plans.audit_sql import CLASSIFIED_SQL

ONCE_SQL = CLASSIFIED_SQL + """, delivered AS (
  SELECT c.*, t.line, t.landed_at,
    row_number() OVER (PARTITION BY t.line ORDER BY t.landed_at, t.feed_file, t.byte_offset) AS delivery,
    count(*) OVER (PARTITION BY t.line) AS n_copies
  FROM clean c JOIN trade_feed t ON t.feed_file = c.feed_file AND t.byte_offset = c.byte_offset
), once AS (SELECT * FROM delivered WHERE delivery = 1)
"""

TRADE_RECORDS_WITHOUT_REPEATS_SQL = ONCE_SQL + "SELECT * EXCLUDE (line, landed_at, delivery) FROM once"

ANNUAL_TRADE_YEARBOOK_SQL = ONCE_SQL + """, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, year, comm_code, flow ORDER BY revised_at DESC, revision_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM trade_revisions)
), latest AS (SELECT * FROM ranked WHERE rn = 1), corrected AS (
  SELECT country, year, comm_code, flow, trade_usd FROM once o WHERE NOT EXISTS (
    SELECT 1 FROM latest l WHERE lower(l.country) = lower(o.country) AND l.year = o.year
      AND l.comm_code = o.comm_code AND upper(l.flow) = o.flow)
  UNION ALL SELECT country, year, comm_code, upper(flow), trade_usd FROM latest WHERE trade_usd IS NOT NULL
), listed AS (
  SELECT c.year, upper(c.country) AS country, coalesce(k.category, '') AS category, c.flow, c.trade_usd
  FROM corrected c LEFT JOIN commodity_codes k ON k.comm_code = c.comm_code
)
SELECT year, country, category, flow, count(*) AS n_records, CAST(sum(trade_usd) AS DECIMAL(38,0)) AS total_usd
FROM listed WHERE category <> 'all_commodities'
GROUP BY GROUPING SETS ((year), (year, country), (year, category), (year, flow), (year, country, category),
  (year, country, flow), (year, category, flow), (year, country, category, flow))"""

CORRECTED_TOTALS_PER_YEAR_SQL = f"""SELECT year, n_records, total_usd FROM ({ANNUAL_TRADE_YEARBOOK_SQL})
WHERE country IS NULL AND category IS NULL AND flow IS NULL"""

TRADE_TOTALS_BY_VINTAGE_SQL = ONCE_SQL + """, times AS (
  SELECT landed_at AT TIME ZONE 'UTC' AS t FROM trade_feed UNION ALL SELECT revised_at AT TIME ZONE 'UTC' FROM trade_revisions
), vintages AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(t)), date_trunc('month', max(t)), INTERVAL 1 MONTH)) AS DATE) AS vintage
  FROM times
), ranked AS (
  SELECT v.vintage, r.*, row_number() OVER (
    PARTITION BY v.vintage, country, year, comm_code, flow ORDER BY revised_at DESC, revision_id DESC) AS rn
  FROM vintages v JOIN (SELECT DISTINCT * FROM trade_revisions) r
    ON r.revised_at AT TIME ZONE 'UTC' < v.vintage + INTERVAL 1 MONTH
), latest AS (SELECT * FROM ranked WHERE rn = 1), corrected AS (
  SELECT v.vintage, o.year, o.comm_code, o.trade_usd
  FROM vintages v JOIN once o ON o.landed_at AT TIME ZONE 'UTC' < v.vintage + INTERVAL 1 MONTH
  WHERE NOT EXISTS (
    SELECT 1 FROM latest l WHERE l.vintage = v.vintage AND lower(l.country) = lower(o.country) AND l.year = o.year
      AND l.comm_code = o.comm_code AND upper(l.flow) = o.flow)
  UNION ALL SELECT vintage, year, comm_code, trade_usd FROM latest WHERE trade_usd IS NOT NULL
)
SELECT vintage, year, count(*) AS n_records, CAST(sum(trade_usd) AS DECIMAL(38,0)) AS total_usd
FROM corrected c LEFT JOIN commodity_codes k ON k.comm_code = c.comm_code
WHERE coalesce(k.category, '') <> 'all_commodities'
GROUP BY vintage, year"""

REPORTED_TOTALS_CHECK_SQL = ONCE_SQL + """, sums AS (
  SELECT upper(country) AS country, year, flow,
    count(*) FILTER (WHERE category = 'all_commodities') AS n_totals,
    count(*) FILTER (WHERE category IS DISTINCT FROM 'all_commodities') AS n_details,
    min(trade_usd) FILTER (WHERE category = 'all_commodities') AS lowest_total,
    max(trade_usd) FILTER (WHERE category = 'all_commodities') AS highest_total,
    CAST(sum(trade_usd) FILTER (WHERE category IS DISTINCT FROM 'all_commodities') AS DECIMAL(38,0)) AS details_usd
  FROM once GROUP BY ALL
)
SELECT *, CASE WHEN n_totals = 0 THEN 'no_total' WHEN n_details = 0 THEN 'no_details'
  WHEN details_usd < lowest_total THEN 'below' WHEN details_usd > highest_total THEN 'above' ELSE 'within' END AS status
FROM sums"""

EXPORT_SPECIALISATION_INDEX_SQL = ONCE_SQL + """, sums AS (
  SELECT year, upper(country) AS country, category, CAST(sum(trade_usd) AS DECIMAL(38,0)) AS export_usd
  FROM once WHERE flow = 'EXPORT' AND trade_usd > 0 AND category <> 'all_commodities' GROUP BY ALL
), shares AS (
  SELECT *, export_usd::DOUBLE / (sum(export_usd) OVER (PARTITION BY year, country))::DOUBLE AS country_share,
    (sum(export_usd) OVER (PARTITION BY year, category))::DOUBLE / (sum(export_usd) OVER (PARTITION BY year))::DOUBLE AS world_share
  FROM sums
)
SELECT *, country_share / world_share AS specialisation FROM shares"""

TOP_COMMODITIES_PER_COUNTRY_YEAR_SQL = ONCE_SQL + """, sums AS (
  SELECT upper(country) AS country, year, flow, comm_code, CAST(sum(trade_usd) AS DECIMAL(38,0)) AS total_usd
  FROM once WHERE category IS DISTINCT FROM 'all_commodities' GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY country, year, flow ORDER BY total_usd DESC, comm_code) AS position FROM sums
)
SELECT p.*, k.commodity FROM placed p LEFT JOIN commodity_codes k ON k.comm_code = p.comm_code WHERE position <= 10"""

UNIT_VALUE_OUTLIERS_SQL = ONCE_SQL + """, priced AS (
  SELECT feed_file, byte_offset, comm_code, trade_usd, weight_kg, trade_usd / weight_kg AS unit_value FROM once
  WHERE trade_usd > 0 AND weight_kg > 0 AND isfinite(weight_kg) AND category IS DISTINCT FROM 'all_commodities'
), medians AS (SELECT comm_code, median(unit_value) AS median_unit_value FROM priced GROUP BY comm_code)
SELECT p.*, median_unit_value FROM priced p JOIN medians m ON m.comm_code = p.comm_code
WHERE unit_value > 10 * median_unit_value OR unit_value < median_unit_value / 10"""

REPAIRED_COMMODITY_CODES_SQL = CLASSIFIED_SQL + """, described AS (
  SELECT lower(""" + STRIP.format(c="commodity") + """) AS commodity, lower(""" + STRIP.format(c="category") + """) AS category,
    min(comm_code) AS code
  FROM commodity_codes GROUP BY 1, 2 HAVING count(*) = 1
), unknown AS (
  SELECT c.*, k.comm_code AS by_padding, d.code AS by_description
  FROM clean c
  LEFT JOIN commodity_codes k ON regexp_full_match(c.comm_code, '[0-9]{1,5}') AND k.comm_code = lpad(c.comm_code, 6, '0')
  LEFT JOIN described d ON c.commodity <> '' AND d.commodity = lower(c.commodity) AND d.category = c.category
  WHERE c.comm_code NOT IN (SELECT comm_code FROM commodity_codes)
)
SELECT feed_file, byte_offset, comm_code, coalesce(by_padding, by_description) AS repaired_code,
  CASE WHEN by_padding IS NOT NULL THEN 'zero_padded' WHEN by_description IS NOT NULL THEN 'description' ELSE 'none' END AS method
FROM unknown"""
