-- Board quotes paired with every watch of exactly their ticker.
WITH q AS (
  SELECT date_trunc('second', captured_at + INTERVAL 7 HOUR) AS quote_time, regexp_replace(stock_code, '^\s+|\s+$', '', 'g') AS ticker, CASE WHEN isnan(match_px) THEN NULL ELSE match_px END AS matched_price,
         CASE WHEN isnan(ref_px) THEN NULL ELSE ref_px END AS ref_price, CASE WHEN isnan(total_vol) THEN NULL ELSE total_vol END AS volume
  FROM board_snapshots
),
w AS (SELECT CAST(watch_id AS BIGINT) AS watch_id, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker, expected_price FROM watchlist)
SELECT q.quote_time, q.ticker, q.matched_price, q.ref_price, q.volume, w.watch_id, w.expected_price
FROM q JOIN w ON q.ticker = w.ticker
