-- The latest bar time over every ticker, and its date.
SELECT max(time) AS latest_time, CAST(max(time) AS DATE) AS anchor_date FROM daily_bars
