-- Per local date and ticker, snapshots with the price at the ceiling or at the floor.
WITH q AS (
  SELECT captured_at, date_trunc('second', captured_at + INTERVAL 7 HOUR) AS quote_time, regexp_replace(stock_code, '^\s+|\s+$', '', 'g') AS ticker,
         CASE WHEN isnan(match_px) THEN NULL ELSE match_px END AS m, CASE WHEN isnan(ceil_px) THEN NULL ELSE ceil_px END AS c, CASE WHEN isnan(floor_px) THEN NULL ELSE floor_px END AS f
  FROM board_snapshots
),
s AS (
  SELECT captured_at, ticker, min(quote_time) AS quote_time,
         bool_or(coalesce(m >= c, false)) AS at_ceiling, bool_or(coalesce(m <= f, false)) AS at_floor
  FROM q GROUP BY captured_at, ticker
)
SELECT CAST(quote_time AS DATE) AS trade_date, ticker,
       count(*) FILTER (WHERE at_ceiling) AS ceiling_snapshots, count(*) FILTER (WHERE at_floor) AS floor_snapshots
FROM s WHERE at_ceiling OR at_floor GROUP BY CAST(quote_time AS DATE), ticker
