-- For every date with twenty later trading dates: what the screen's picks of that date gained by then, beside all stocks.
WITH anchors AS (
  SELECT DISTINCT CAST(time AS DATE) AS anchor_date FROM daily_bars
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
),
exits AS (SELECT anchor_date, lead(anchor_date, 20) OVER (ORDER BY anchor_date) AS exit_date FROM anchors),
valid AS (SELECT * FROM daily_bars WHERE close > 0 AND isfinite(close)),
stocks AS (SELECT DISTINCT ticker FROM daily_bars WHERE ticker NOT IN (SELECT index_code FROM index_list)),
priced AS (
  SELECT e.anchor_date, e.exit_date, s.ticker,
         (SELECT max({'t': v.time, 'c': v.close}) FROM valid v WHERE v.ticker = s.ticker AND CAST(v.time AS DATE) <= e.anchor_date).c AS p0,
         (SELECT max({'t': v.time, 'c': v.close}) FROM valid v WHERE v.ticker = s.ticker AND CAST(v.time AS DATE) <= e.exit_date).c AS p1
  FROM exits e CROSS JOIN stocks s WHERE e.exit_date IS NOT NULL
),
changes AS (SELECT anchor_date, exit_date, ticker, (p1 - p0) * 100 / p0 AS change FROM priced WHERE p0 IS NOT NULL),
market AS (
  SELECT anchor_date, avg(change) AS market_pct_change FROM changes
  WHERE (ticker, anchor_date) IN (SELECT (ticker, CAST(time AS DATE)) FROM daily_bars) GROUP BY anchor_date
)
SELECT c.anchor_date, c.exit_date, count(*) AS picks, count(*) FILTER (c.change > 0) AS gainers,
       avg(c.change) AS mean_pct_change, any_value(m.market_pct_change) AS market_pct_change
FROM changes c JOIN tot t ON t.anchor_date = c.anchor_date AND t.ticker = c.ticker AND t.total_pct_change > 0
LEFT JOIN market m ON m.anchor_date = c.anchor_date
GROUP BY c.anchor_date, c.exit_date
