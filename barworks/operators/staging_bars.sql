-- Staging view: the seven bar columns of the raw table, unchanged.
SELECT date, symbol, open, high, low, close, volume FROM raw_bars
