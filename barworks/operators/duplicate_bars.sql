-- (symbol, date) keys held by more than one raw row.
SELECT symbol, date, count(*) AS rows FROM raw_bars
WHERE symbol IS NOT NULL AND date IS NOT NULL
GROUP BY symbol, date HAVING count(*) > 1
