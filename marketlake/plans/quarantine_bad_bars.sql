-- Every bar with the first validation rule it breaks; one copy of each identical clean group stays clean.
WITH codes AS (SELECT ticker FROM listing UNION SELECT index_code FROM index_list),
g AS (
  SELECT time, open, high, low, close, volume, ticker, type, count(*) AS copies
  FROM daily_bars GROUP BY ALL
),
k AS (SELECT ticker, time, count(*) AS variants FROM g GROUP BY ticker, time),
r AS (
  SELECT g.*,
    CASE WHEN g.ticker NOT IN (SELECT ticker FROM codes WHERE ticker IS NOT NULL) THEN 'unknown_ticker'
         WHEN k.variants >= 2 THEN 'conflicting_key'
         WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price'
         WHEN volume IS NULL THEN 'null_volume'
         WHEN volume < 0 OR open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive'
         WHEN high < open OR high < close OR high < low OR low > open OR low > close OR low > high THEN 'ohlc_inconsistent'
    END AS rule
  FROM g JOIN k ON g.ticker = k.ticker AND g.time = k.time
)
SELECT time, open, high, low, close, volume, ticker, type,
       coalesce(rule, CASE WHEN n > 1 THEN 'repeat' END) AS reason
FROM r, range(1, copies + 1) t(n)
