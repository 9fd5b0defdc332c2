-- Holdout rows of the previous-close predictor with their symbol's MAE, RMSE and R squared.
WITH h AS (
    SELECT symbol, date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume
    FROM raw_bars WHERE date >= (SELECT max(date) FROM raw_bars) - 365
), l AS (
    SELECT symbol, date, close,
           lag(close, 1) OVER w AS prev_close_1,
           lag(close, 2) OVER w AS prev_close_2,
           lag(close, 3) OVER w AS prev_close_3,
           lag(close, 4) OVER w AS prev_close_4,
           lag(close, 5) OVER w AS prev_close_5,
           volume,
           lag(volume, 1) OVER w AS prev_volume_1,
           lead(close, 1) OVER w AS next_close
    FROM h
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
), f AS (
    SELECT symbol, date, close, prev_close_1, prev_close_2, prev_close_3, prev_close_4, prev_close_5,
       volume, prev_volume_1,
       close - prev_close_1 AS price_change,
       (close - prev_close_1) / NULLIF(prev_close_1, 0) AS price_change_pct,
       (volume - prev_volume_1) / NULLIF(prev_volume_1, 0) AS volume_change_pct
    FROM l WHERE symbol IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
  AND prev_close_1 IS NOT NULL AND prev_close_2 IS NOT NULL AND prev_close_3 IS NOT NULL
  AND prev_close_4 IS NOT NULL AND prev_close_5 IS NOT NULL
  AND volume IS NOT NULL AND prev_volume_1 IS NOT NULL
), r AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS n,
           row_number() OVER (PARTITION BY symbol
                              ORDER BY md5('42|' || symbol || '|' || strftime(date, '%Y-%m-%d')), date) AS rk
    FROM f
), s AS (
    SELECT *, rk <= ceil(n * 0.2) AS is_test FROM r WHERE n >= 2
), holdout AS (
    SELECT symbol, date, close AS actual, prev_close_1 AS predicted, prev_close_1 - close AS error
    FROM s WHERE is_test
), metrics AS (
    SELECT symbol, count(*) AS count, avg(abs(error)) AS mae, avg(error * error) AS mse,
           sqrt(avg(error * error)) AS rmse, avg(error) AS mean_error,
           CASE WHEN count(*) < 2 THEN NULL
                WHEN var_pop(actual) * count(*) = 0 THEN CASE WHEN sum(error * error) = 0 THEN 1.0 ELSE 0.0 END
                ELSE 1 - sum(error * error) / (var_pop(actual) * count(*)) END AS r2
    FROM holdout GROUP BY symbol
)
SELECT h.symbol, h.date, h.actual, h.predicted, h.error, m.mae, m.rmse, m.r2
FROM holdout h LEFT JOIN metrics m USING (symbol)
