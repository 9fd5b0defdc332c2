-- Rows loaded per symbol in each run.
WITH v AS (
    SELECT DISTINCT delivery_id, row_num, symbol, bar_ts,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS o,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS h,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS l,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS c
    FROM feed_bars
), loaded AS (
    SELECT d.run_id, v.*
    FROM v JOIN deliveries d USING (delivery_id)
    WHERE d.status = 'ok'
)
SELECT run_id, symbol, count(*) AS rows FROM loaded GROUP BY run_id, symbol
