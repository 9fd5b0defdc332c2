-- Raw bars dated on or after (latest bar date - 365 days).
SELECT date, symbol, open, high, low, close, adj_close, volume, load_timestamp, load_date
FROM raw_bars
WHERE date >= (SELECT max(date) FROM raw_bars) - 365
