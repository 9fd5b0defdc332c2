-- Symbols the previous loading run of a target had and the next one did not.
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
), rs AS (
    SELECT DISTINCT run_id, symbol FROM loaded
), runs AS (
    SELECT r.run_id,
           lag(r.run_id) OVER (PARTITION BY r.target ORDER BY r.started_at, r.run_id) AS previous_run_id
    FROM load_runs r WHERE r.run_id IN (SELECT run_id FROM rs)
)
SELECT runs.run_id, runs.previous_run_id, p.symbol
FROM runs JOIN rs AS p ON p.run_id = runs.previous_run_id
WHERE NOT EXISTS (SELECT 1 FROM rs AS c WHERE c.run_id = runs.run_id AND c.symbol = p.symbol)
