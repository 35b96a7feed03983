-- Universe bars dated 2023-12-31 to 2024-12-31 with type set to the universe tag.
WITH tags AS (
  SELECT ticker, max(type) AS type FROM (
    SELECT ticker, 'stock' AS type FROM listing UNION ALL SELECT index_code, 'index' FROM index_list
  ) u GROUP BY ticker
)
SELECT b.time, b.open, b.high, b.low, b.close, b.volume, b.ticker, t.type
FROM daily_bars b JOIN tags t ON b.ticker = t.ticker
WHERE CAST(b.time AS DATE) BETWEEN DATE '2024-12-31' - 365 AND DATE '2024-12-31'
