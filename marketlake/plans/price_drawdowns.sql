-- Falls from a peak: the day closes between one highest close so far and the next.
WITH day AS (
  SELECT ticker, CAST(time AS DATE) AS trade_date, arg_max(close, time) AS close
  FROM (SELECT * FROM (SELECT DISTINCT * FROM daily_bars) QUALIFY count(*) OVER (PARTITION BY ticker, time) = 1)
  WHERE close > 0 AND isfinite(close) GROUP BY ALL
),
peaks AS (
  SELECT ticker, trade_date AS peak_date, close AS peak_close, lead(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS recovery_date
  FROM (SELECT * FROM day QUALIFY close = max(close) OVER (PARTITION BY ticker ORDER BY trade_date))
)
SELECT p.ticker, peak_date, peak_close, min({'c': d.close, 'd': d.trade_date}).d AS trough_date, min(d.close) AS trough_close,
       (peak_close - min(d.close)) * 100 / peak_close AS depth_pct, count(*) AS days, recovery_date
FROM peaks p JOIN day d ON d.ticker IS NOT DISTINCT FROM p.ticker AND d.trade_date > peak_date AND (recovery_date IS NULL OR d.trade_date < recovery_date)
GROUP BY p.ticker, peak_date, peak_close, recovery_date
