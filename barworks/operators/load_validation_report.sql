-- Warn-only validation counts per run that loaded rows; NaN counts as missing.
WITH v AS (
    SELECT DISTINCT delivery_id, row_num, symbol, bar_ts, open, high, low, close FROM feed_bars
), loaded AS (
    SELECT d.run_id, v.*
    FROM v JOIN deliveries d USING (delivery_id)
    WHERE d.status = 'ok'
)
SELECT run_id,
       count(*) FILTER (WHERE open < 0 OR high < 0 OR low < 0 OR close < 0) AS negative_prices,
       count(*) FILTER (WHERE high < low AND NOT isnan(high) AND NOT isnan(low)) AS inconsistent_hl,
       count(*) FILTER (WHERE bar_ts IS NULL) + count(*) FILTER (WHERE symbol IS NULL)
           + count(*) FILTER (WHERE open IS NULL OR isnan(open))
           + count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS missing_values
FROM loaded GROUP BY run_id
