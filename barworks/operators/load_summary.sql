-- One load report per run.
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
), a AS (
    SELECT run_id, count(*) AS n, list_sort(list_distinct(list(symbol))) AS syms
    FROM loaded GROUP BY run_id
)
SELECT r.run_id, r.started_at AS load_time,
       coalesce(a.n, 0) AS rows_loaded,
       coalesce(array_to_string(a.syms, ','), '') AS symbols_loaded,
       CAST(coalesce(len(a.syms), 0) AS BIGINT) AS symbol_count,
       round(coalesce(a.n, 0) / NULLIF(coalesce(len(a.syms), 0), 0) * 10) / 10 AS mean_rows_per_symbol,
       coalesce(a.n, 0) = 0 AS failed,
       r.target
FROM load_runs r LEFT JOIN a USING (run_id)
