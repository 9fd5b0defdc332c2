-- Trailing-window bars with the previous bar's close and volume.
WITH h AS (
    SELECT symbol, date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume
    FROM raw_bars WHERE date >= (SELECT max(date) FROM raw_bars) - 365
)
SELECT symbol, date, close,
       lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close_1,
       volume,
       lag(volume) OVER (PARTITION BY symbol ORDER BY date) AS prev_volume_1
FROM h
