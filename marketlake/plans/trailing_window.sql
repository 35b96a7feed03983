-- Daily bars dated within 90 days before the table's latest date, that date included.
SELECT b.* FROM daily_bars b, (SELECT CAST(max(time) AS DATE) AS a FROM daily_bars) x
WHERE CAST(b.time AS DATE) BETWEEN x.a - 90 AND x.a
