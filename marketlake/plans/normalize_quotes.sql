-- Board rows as typed quotes with the local snapshot time, trimmed ticker and NaN as null.
SELECT date_trunc('second', captured_at + INTERVAL 7 HOUR) AS quote_time, regexp_replace(stock_code, '^\s+|\s+$', '', 'g') AS ticker,
       CASE WHEN isnan(ref_px) THEN NULL ELSE ref_px END AS ref_price, CASE WHEN isnan(ceil_px) THEN NULL ELSE ceil_px END AS ceiling_price, CASE WHEN isnan(floor_px) THEN NULL ELSE floor_px END AS floor_price,
       CASE WHEN isnan(match_px) THEN NULL ELSE match_px END AS matched_price, CASE WHEN isnan(total_vol) THEN NULL ELSE total_vol END AS volume
FROM board_snapshots
