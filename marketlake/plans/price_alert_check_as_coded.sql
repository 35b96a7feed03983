-- Every watched ticker with a positive price alerts against 110% of its own price.
WITH p AS (
  SELECT captured_at, regexp_replace(stock_code, '^\s+|\s+$', '', 'g') AS ticker, max(CASE WHEN isnan(match_px) THEN NULL ELSE match_px END) AS price, date_trunc('second', captured_at + INTERVAL 7 HOUR) AS quote_time
  FROM board_snapshots GROUP BY captured_at, regexp_replace(stock_code, '^\s+|\s+$', '', 'g')
),
w AS (SELECT CAST(watch_id AS BIGINT) AS watch_id, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker, expected_price FROM watchlist),
sizes AS (
  SELECT captured_at, count(*) AS snapshot_size FROM p
  WHERE ticker IN (SELECT ticker FROM w) GROUP BY captured_at
)
,
a AS (
  SELECT captured_at, quote_time, ticker, price AS matched_price, price * 0.1 + price AS limit_price
  FROM p WHERE price > 0 AND price < 'infinity'::DOUBLE AND ticker IN (SELECT ticker FROM w)
),
n AS (
  SELECT a.*, s.snapshot_size,
         row_number() OVER (PARTITION BY a.captured_at ORDER BY a.ticker) AS alert_no
  FROM a JOIN sizes s ON a.captured_at = s.captured_at
)
SELECT quote_time, ticker, matched_price, limit_price, alert_no, snapshot_size, printf('Alert %d of %d: %s traded at %s at %s, at or under the limit of %s', alert_no, snapshot_size, ticker, CAST(matched_price AS VARCHAR), strftime(quote_time, '%Y-%m-%d %H:%M:%S'), CAST(limit_price AS VARCHAR)) AS message FROM n
