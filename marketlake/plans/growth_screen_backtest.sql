-- For each of the 60 latest dates, the tickers the steady-growth screen selects on rows up to that date.
WITH anchors AS (
  SELECT DISTINCT CAST(time AS DATE) AS anchor_date FROM daily_bars ORDER BY anchor_date DESC LIMIT 60
),
daily AS (
  SELECT ticker, time, CAST(time AS DATE) AS trade_date, sum(close) AS close FROM daily_bars GROUP BY ticker, time
),
win AS (
  SELECT a.anchor_date, d.* FROM anchors a JOIN daily d
    ON d.trade_date BETWEEN a.anchor_date - 90 AND a.anchor_date
),
ind AS (
  SELECT anchor_date, ticker, time, close,
         row_number() OVER w AS bar_no,
         lag(close) OVER w AS prev_close,
         CASE WHEN row_number() OVER w > 10
              THEN CAST(ROUND(CAST(CAST(avg(close) OVER (PARTITION BY anchor_date, ticker ORDER BY time ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)
         END AS moving_avg
  FROM win WINDOW w AS (PARTITION BY anchor_date, ticker ORDER BY time)
),
dev AS (
  SELECT *,
         CAST(ROUND(CAST(CAST((close - moving_avg) * 100 / NULLIF(moving_avg, 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS ma_deviation,
         CAST(ROUND(CAST(CAST((close - prev_close) * 100 / NULLIF(prev_close, 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS pct_change
  FROM ind
),
peaked AS (SELECT *, max(ma_deviation) OVER (PARTITION BY anchor_date, ticker) AS peak FROM dev),
kept AS (SELECT * FROM peaked WHERE bar_no > 10 AND peak BETWEEN 8 AND 10),
tot AS (
  SELECT anchor_date, ticker, count(*) AS kept_rows,
         CAST(ROUND(CAST(CAST(sum(pct_change) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS total_pct_change,
         CAST(ROUND(CAST(CAST(sum(ma_deviation) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS total_ma_deviation
  FROM kept GROUP BY anchor_date, ticker
)
SELECT anchor_date, ticker, total_pct_change, total_ma_deviation, kept_rows FROM tot WHERE total_pct_change > 0
