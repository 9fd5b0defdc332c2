-- Rows per symbol in the raw table, NULL symbol as its own group.
SELECT symbol, count(*) AS rows FROM raw_bars GROUP BY symbol
