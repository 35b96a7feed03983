-- Per ticker: rows, exact repeats, conflicting keys, null prices, zero closes, OHLC violations, time span.
WITH g AS (
  SELECT time, open, high, low, close, volume, ticker, type, count(*) AS copies
  FROM daily_bars GROUP BY ALL
),
k AS (
  SELECT ticker, time, count(*) AS variants FROM g GROUP BY ticker, time
)
SELECT b.ticker,
       count(*) AS rows,
       count(*) - (SELECT count(*) FROM g WHERE g.ticker = b.ticker) AS exact_repeats,
       (SELECT count(*) FROM k WHERE k.ticker = b.ticker AND k.variants >= 2) AS conflicting_keys,
       count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) AS null_price_rows,
       count(*) FILTER (WHERE close = 0) AS zero_close_rows,
       count(*) FILTER (WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
                          AND (high < open OR high < close OR high < low OR low > open OR low > close OR low > high)) AS ohlc_violations,
       min(time) AS first_time, max(time) AS last_time
FROM daily_bars b GROUP BY b.ticker
