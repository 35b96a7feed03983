-- (ticker, date) pairs of listed stocks with no bar on an index trading day while listed.
WITH days AS (SELECT DISTINCT CAST(time AS DATE) AS d FROM daily_bars WHERE type = 'index'),
b AS (SELECT min(d) AS first, max(d) AS last FROM days),
spans AS (
  SELECT l.ticker,
         greatest(coalesce(l.listed_on, b.first), b.first) AS s,
         least(coalesce(l.delisted_on - 1, b.last), b.last) AS e
  FROM listing l, b
)
SELECT DISTINCT spans.ticker, days.d AS trade_date
FROM spans JOIN days ON days.d BETWEEN spans.s AND spans.e
WHERE NOT EXISTS (SELECT 1 FROM daily_bars x WHERE x.ticker = spans.ticker AND CAST(x.time AS DATE) = days.d)
