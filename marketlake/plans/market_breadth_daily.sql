-- Rising, falling and unchanged stocks and the value traded, each level counted from the stocks themselves.
WITH day AS (
  SELECT ticker, CAST(time AS DATE) AS trade_date, arg_max(close, time) AS close, arg_max({'v': volume}, time).v AS volume
  FROM (SELECT * FROM (SELECT DISTINCT * FROM daily_bars) QUALIFY count(*) OVER (PARTITION BY ticker, time) = 1)
  WHERE close > 0 AND isfinite(close) GROUP BY ALL
),
closes AS (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close FROM day),
home AS (SELECT DISTINCT ON (ticker) ticker, exchange, industry FROM listing ORDER BY ticker, listing_no),
stocks AS (SELECT * FROM closes JOIN home USING (ticker)),
levels AS (
  SELECT trade_date, 'industry' AS level, exchange, industry, close, prev_close, volume FROM stocks
  UNION ALL SELECT trade_date, 'exchange', exchange, NULL, close, prev_close, volume FROM stocks
  UNION ALL SELECT trade_date, 'market', NULL, NULL, close, prev_close, volume FROM stocks
)
SELECT trade_date, level, exchange, industry, count(*) AS stocks, count(*) FILTER (close > prev_close) AS advancers,
       count(*) FILTER (close < prev_close) AS decliners, count(*) FILTER (close = prev_close) AS unchanged, sum(close * volume) AS traded_value
FROM levels GROUP BY ALL
