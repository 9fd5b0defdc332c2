-- Trailing-window bars with the five previous closes and the previous volume.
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
)
SELECT symbol, date, close, prev_close_1, prev_close_2, prev_close_3, prev_close_4, prev_close_5,
       volume, prev_volume_1
FROM l
