-- Daily metrics per raw bar; NaN prices count as NULL; rounding scales then rounds.
WITH b AS (
    SELECT date, symbol,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           volume
    FROM raw_bars
), w AS (
    SELECT *,
           lag(close) OVER (PARTITION BY symbol ORDER BY date NULLS FIRST) AS prev_close,
           avg(close) OVER (PARTITION BY symbol ORDER BY date NULLS FIRST
                            ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma
    FROM b
)
SELECT date, symbol, open, high, low, close, volume,
       round((close - prev_close) / NULLIF(prev_close, 0) * 100 * 100) / 100 + 0.0 AS daily_return,
       round((high - low) / NULLIF(open, 0) * 100 * 100) / 100 + 0.0 AS daily_volatility,
       round(ma * 100) / 100 + 0.0 AS moving_avg_5d,
       CAST(dayofweek(date) + 1 AS BIGINT) AS day_of_week,
       CASE WHEN close > open THEN 'Up' WHEN close < open THEN 'Down' ELSE 'Flat' END AS day_direction
FROM w
