-- Per local date and ticker, session snapshots repeating the previous snapshot's price and volume.
WITH s AS (
  SELECT captured_at, regexp_replace(stock_code, '^\s+|\s+$', '', 'g') AS ticker, min(date_trunc('second', captured_at + INTERVAL 7 HOUR)) AS quote_time,
         max(CASE WHEN isnan(match_px) THEN NULL ELSE match_px END) AS price, max(CASE WHEN isnan(total_vol) THEN NULL ELSE total_vol END) AS volume
  FROM board_snapshots GROUP BY captured_at, regexp_replace(stock_code, '^\s+|\s+$', '', 'g')
),
k AS (
  SELECT *, CAST(quote_time AS DATE) AS trade_date FROM s
  WHERE hour(quote_time) * 60 + minute(quote_time) BETWEEN 540 AND 690
     OR hour(quote_time) * 60 + minute(quote_time) BETWEEN 780 AND 885
),
f AS (
  SELECT *, coalesce(price = lag(price) OVER w AND volume = lag(volume) OVER w, false) AS stale
  FROM k WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY captured_at)
)
SELECT trade_date, ticker, count(*) AS session_snapshots, count(*) FILTER (WHERE stale) AS stale_snapshots,
       min(quote_time) FILTER (WHERE stale) AS first_stale_time
FROM f GROUP BY trade_date, ticker
