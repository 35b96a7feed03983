-- Sum of closes and row count per ticker and timestamp, with the trade date.
SELECT ticker, time, CAST(time AS DATE) AS trade_date, sum(close) AS close, count(*) AS n_rows
FROM daily_bars GROUP BY ticker, time
