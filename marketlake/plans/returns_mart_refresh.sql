-- Every daily bar with its percent change from the ticker's previous bar (ties by prices, then type).
SELECT time, ticker, type, close, open, high, low, volume,
       CAST(ROUND(CAST(CAST((close - prev_close) * 100 / NULLIF(prev_close, 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS pct_change
FROM (
  SELECT *, lag(close) OVER (PARTITION BY ticker
                             ORDER BY time, close NULLS FIRST, open NULLS FIRST, high NULLS FIRST,
                                      low NULLS FIRST, volume NULLS FIRST, type NULLS FIRST) AS prev_close
  FROM daily_bars
) t
