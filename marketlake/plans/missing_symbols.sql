-- Universe (ticker, type) pairs with no daily bar dated 2023-12-31 to 2024-12-31.
SELECT DISTINCT u.ticker, u.type
FROM (SELECT ticker, 'stock' AS type FROM listing UNION ALL SELECT index_code, 'index' FROM index_list) u
WHERE NOT EXISTS (
  SELECT 1 FROM daily_bars b
  WHERE b.ticker = u.ticker AND CAST(b.time AS DATE) BETWEEN DATE '2024-12-31' - 365 AND DATE '2024-12-31'
)
