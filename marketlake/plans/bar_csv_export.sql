-- The daily history as exported and read back: every row unchanged.
SELECT * FROM daily_bars
