-- (symbol, date) keys delivered with at least two distinct value tuples.
WITH v AS (
    SELECT DISTINCT * FROM feed_bars
), conformed AS (
    SELECT v.delivery_id, v.row_num,
           CAST(timezone(s.tz, v.bar_ts) AS DATE) AS date,
           v.symbol,
           CASE WHEN isnan(v.open) THEN NULL ELSE v.open END AS open,
           CASE WHEN isnan(v.high) THEN NULL ELSE v.high END AS high,
           CASE WHEN isnan(v.low) THEN NULL ELSE v.low END AS low,
           CASE WHEN isnan(v.close) THEN NULL ELSE v.close END AS close,
           CASE WHEN isnan(v.adj_close) THEN NULL ELSE v.adj_close END AS adj_close,
           v.volume
    FROM v LEFT JOIN (SELECT DISTINCT ON (symbol) symbol, tz FROM symbols) s USING (symbol)
), x AS (
    SELECT c.*, d.delivered_at FROM conformed c LEFT JOIN deliveries d USING (delivery_id)
    WHERE c.symbol IS NOT NULL AND c.date IS NOT NULL
)
SELECT symbol, date,
       count(DISTINCT delivery_id) AS deliveries,
       count(DISTINCT (open, high, low, close, volume)) AS versions,
       min(delivered_at) AS first_delivered_at,
       max(delivered_at) AS last_delivered_at
FROM x GROUP BY symbol, date
HAVING count(DISTINCT (open, high, low, close, volume)) >= 2
