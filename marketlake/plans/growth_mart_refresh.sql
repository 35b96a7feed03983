-- The steady-growth mart: screen candidates whose total percent change is positive.
SELECT * FROM (
WITH anchor AS (SELECT CAST(max(time) AS DATE) AS a FROM daily_bars),
win AS (
  SELECT ticker, time, close FROM daily_bars, anchor
  WHERE CAST(time AS DATE) BETWEEN a - 90 AND a
),
daily AS (
  SELECT ticker, time, CAST(time AS DATE) AS trade_date, sum(close) AS close FROM win GROUP BY ticker, time
),
ind AS (
  SELECT ticker, time, trade_date, close,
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
peaked AS (SELECT *, max(ma_deviation) OVER (PARTITION BY ticker) AS peak FROM dev),
kept AS (SELECT * FROM peaked WHERE bar_no > 10 AND peak BETWEEN 8 AND 10)
SELECT trade_date, ticker, close, prev_close, pct_change, moving_avg, ma_deviation,
       CAST(ROUND(CAST(CAST(sum(pct_change) OVER (PARTITION BY ticker) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS total_pct_change,
       CAST(ROUND(CAST(CAST(sum(ma_deviation) OVER (PARTITION BY ticker) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS total_ma_deviation
FROM kept
) c
WHERE total_pct_change > 0
