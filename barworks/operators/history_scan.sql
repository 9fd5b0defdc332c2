-- Bars of the listed symbols within [latest bar date - 365, latest bar date].
SELECT date, symbol, open, high, low, close, adj_close, volume, load_timestamp, load_date
FROM raw_bars
WHERE symbol IN (SELECT symbol FROM symbols)
  AND date BETWEEN (SELECT max(date) FROM raw_bars) - 365 AND (SELECT max(date) FROM raw_bars)
