-- The watched rows of each monitored hour's first snapshot, exact repeats once, with the board's own numbers.
WITH hours AS (
  SELECT min(captured_at) AS captured_at FROM board_snapshots
  WHERE hour(captured_at + INTERVAL 7 HOURS) BETWEEN 8 AND 16
  GROUP BY date_trunc('hour', captured_at + INTERVAL 7 HOURS)
),
rows_sent AS (
  SELECT DISTINCT b.* FROM board_snapshots b JOIN hours USING (captured_at)
  WHERE trim(stock_code) IN (SELECT upper(trim(ticker)) FROM watchlist)
)
SELECT date_trunc('second', captured_at + INTERVAL 7 HOURS) AS quote_time, trim(stock_code) AS ticker,
       CASE WHEN NOT isnan(ref_px) THEN ref_px END AS ref_price, CASE WHEN NOT isnan(ceil_px) THEN ceil_px END AS ceiling_price,
       CASE WHEN NOT isnan(floor_px) THEN floor_px END AS floor_price, CASE WHEN NOT isnan(match_px) THEN match_px END AS matched_price,
       CASE WHEN NOT isnan(total_vol) THEN total_vol END AS volume
FROM rows_sent
