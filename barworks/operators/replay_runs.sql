-- Each target's final raw table: the rows of its last run (by start, then id) that loaded rows,
-- stamped with that run's start.
WITH v AS (
    SELECT DISTINCT delivery_id, row_num, symbol, bar_ts,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
           volume
    FROM feed_bars
), loaded AS (
    SELECT d.run_id, v.* FROM v JOIN deliveries d USING (delivery_id) WHERE d.status = 'ok'
), last_run AS (
    SELECT target, run_id, started_at FROM (
        SELECT r.target, r.run_id, r.started_at,
               row_number() OVER (PARTITION BY r.target ORDER BY r.started_at DESC, r.run_id DESC) AS pos
        FROM load_runs r WHERE r.run_id IN (SELECT run_id FROM loaded)
    ) WHERE pos = 1
)
SELECT lr.target, lr.run_id,
       CAST(timezone(s.tz, l.bar_ts) AS DATE) AS date,
       l.symbol, l.open, l.high, l.low, l.close, l.adj_close, l.volume,
       lr.started_at AS load_timestamp,
       CAST(timezone('UTC', lr.started_at) AS DATE) AS load_date
FROM loaded l
JOIN last_run lr USING (run_id)
LEFT JOIN (SELECT DISTINCT ON (symbol) symbol, tz FROM symbols) s USING (symbol)
