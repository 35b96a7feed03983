-- One row per ticker and time where every row of that key is identical.
WITH g AS (SELECT DISTINCT time, open, high, low, close, volume, ticker, type FROM daily_bars)
SELECT * FROM g
WHERE (ticker, time) IN (SELECT (ticker, time) FROM g GROUP BY ticker, time HAVING count(*) = 1)
