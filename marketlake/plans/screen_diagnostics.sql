-- Per ticker in the 91-date window: bars, peak deviation, total change past the warm-up and the outcome.
WITH anchor AS (SELECT CAST(max(time) AS DATE) AS a FROM daily_bars),
win AS (
  SELECT ticker, time, close FROM daily_bars, anchor
  WHERE CAST(time AS DATE) BETWEEN a - 90 AND a
),
daily AS (SELECT ticker, time, sum(close) AS close FROM win GROUP BY ticker, time),
ind AS (
  SELECT ticker, time, close,
         row_number() OVER w AS bar_no,
         lag(close) OVER w AS prev_close,
         CASE WHEN row_number() OVER w > 10
              THEN CAST(ROUND(CAST(CAST(avg(close) OVER (PARTITION BY ticker ORDER BY time ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)
         END AS moving_avg
  FROM daily WINDOW w AS (PARTITION BY ticker ORDER BY time)
),
dev AS (
  SELECT *,
         CAST(ROUND(CAST(CAST((close - moving_avg) * 100 / NULLIF(moving_avg, 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS ma_deviation,
         CAST(ROUND(CAST(CAST((close - prev_close) * 100 / NULLIF(prev_close, 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS pct_change
  FROM ind
),
per AS (
  SELECT ticker, count(*) AS bars, max(ma_deviation) AS peak_deviation,
         sum(CASE WHEN bar_no > 10 THEN pct_change END) AS s
  FROM dev GROUP BY ticker
),
tot AS (
  SELECT ticker, bars, peak_deviation,
         CASE WHEN peak_deviation BETWEEN 8 AND 10
              THEN CAST(ROUND(CAST(CAST(s AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS total_pct_change
  FROM per
)
SELECT ticker, bars, peak_deviation, total_pct_change,
       CASE WHEN bars <= 10 THEN 'warming_up'
            WHEN peak_deviation IS NULL OR peak_deviation < 8 THEN 'below_band'
            WHEN peak_deviation > 10 THEN 'above_band'
            WHEN total_pct_change IS NULL OR total_pct_change <= 0 THEN 'not_growing'
            ELSE 'selected' END AS outcome
FROM tot
