"""Reference SQL (DuckDB dialect) for price, weight, overlap and landing analyses,
over views named after the tables."""

from tradelens.plans.audit_sql import CLASSIFIED_SQL
from tradelens.plans.totals_sql import ONCE_SQL

EXPORT_PRICE_INDEX_SQL = ONCE_SQL + """, exports AS (
  SELECT upper(country) AS country, year, comm_code, trade_usd, weight_kg FROM once
  WHERE flow = 'EXPORT' AND trade_usd > 0 AND weight_kg > 0 AND isfinite(weight_kg) AND category IS DISTINCT FROM 'all_commodities'
), sums AS (
  SELECT country, year, comm_code, sum(trade_usd)::DOUBLE AS v, sum(weight_kg) AS w
  FROM (SELECT * FROM exports UNION ALL SELECT NULL, year, comm_code, trade_usd, weight_kg FROM exports) GROUP BY ALL
), changes AS (
  SELECT a.country, a.year, count(b.v) AS n_matched,
    sqrt(sum(a.v / a.w * b.w) / sum(b.v) * (sum(a.v) FILTER (WHERE b.v IS NOT NULL) / sum(b.v / b.w * a.w))) AS price_change
  FROM sums a LEFT JOIN sums b ON a.country IS NOT DISTINCT FROM b.country AND a.comm_code = b.comm_code AND a.year = b.year + 1
  GROUP BY a.country, a.year
), based AS (
  SELECT *, max(year) FILTER (WHERE price_change IS NULL) OVER (PARTITION BY country ORDER BY year) AS base_year FROM changes
)
SELECT *, 100 * exp(sum(coalesce(ln(price_change), 0)) OVER (PARTITION BY country, base_year ORDER BY year)) AS price_index FROM based"""

ESTIMATED_NET_WEIGHTS_SQL = ONCE_SQL + """, input AS (
  SELECT *, weight_kg > 0 AND isfinite(weight_kg) AS usable FROM once WHERE category IS DISTINCT FROM 'all_commodities'
), donors AS (SELECT comm_code, year, trade_usd / weight_kg AS price FROM input WHERE usable AND trade_usd > 0
), yearly AS (SELECT comm_code, year, median(price) AS price FROM donors GROUP BY ALL
), overall AS (SELECT comm_code, median(price) AS price FROM donors GROUP BY ALL
), based AS (
  SELECT i.*, y.price AS year_price, o.price AS any_price,
    CASE WHEN usable THEN 'reported' WHEN trade_usd <= 0 THEN 'none' WHEN y.price IS NOT NULL THEN 'year'
      WHEN o.price IS NOT NULL THEN 'commodity' ELSE 'none' END AS basis
  FROM input i LEFT JOIN yearly y ON y.comm_code = i.comm_code AND y.year = i.year LEFT JOIN overall o ON o.comm_code = i.comm_code
)
SELECT feed_file, byte_offset, comm_code, year, trade_usd, basis,
  CASE basis WHEN 'reported' THEN weight_kg WHEN 'year' THEN trade_usd / year_price WHEN 'commodity' THEN trade_usd / any_price END AS net_weight_kg
FROM based"""

OVERLAPPING_FILES_SQL = """
WITH texts AS (SELECT DISTINCT feed_file, line FROM trade_feed WHERE line <> '' AND NOT starts_with(line, 'country_or_area')
), sizes AS (SELECT feed_file, count(*) AS n FROM texts GROUP BY ALL
), landings AS (
  SELECT feed_file, row_number() OVER (ORDER BY min(landed_at), feed_file) AS place FROM trade_feed
  WHERE line <> '' AND NOT starts_with(line, 'country_or_area') GROUP BY feed_file
), files AS (SELECT * FROM sizes JOIN landings USING (feed_file)
), pairs AS (SELECT a.feed_file AS a, b.feed_file AS b, count(*) AS shared_lines FROM texts a JOIN texts b USING (line) GROUP BY ALL)
SELECT a AS earlier_file, b AS later_file, shared_lines, shared_lines / f.n AS earlier_share, shared_lines / g.n AS later_share
FROM pairs JOIN files f ON f.feed_file = a JOIN files g ON g.feed_file = b
WHERE f.place < g.place AND shared_lines >= 0.5 * least(f.n, g.n)"""

CORRECTION_IN_FORCE_AT_LANDING_SQL = CLASSIFIED_SQL + """, known AS (
  SELECT c.feed_file, c.byte_offset, c.trade_usd, r.revision_id, r.revised_at, r.trade_usd AS revised_usd,
    row_number() OVER (PARTITION BY c.feed_file, c.byte_offset ORDER BY r.revised_at DESC, r.revision_id DESC) AS place
  FROM clean c JOIN (SELECT DISTINCT feed_file, byte_offset, landed_at FROM trade_feed) t USING (feed_file, byte_offset)
  JOIN trade_revisions r ON lower(r.country) = lower(c.country) AND r.year = c.year AND r.comm_code = c.comm_code
    AND upper(r.flow) = c.flow AND r.revised_at <= t.landed_at
)
SELECT k.*, f.sender, CASE WHEN revised_usd IS NULL THEN 'withdrawn' WHEN revised_usd = trade_usd THEN 'agrees' ELSE 'differs' END AS status
FROM known k LEFT JOIN (SELECT feed_file, max(sender) AS sender FROM feed_files GROUP BY ALL) f USING (feed_file) WHERE place = 1"""
