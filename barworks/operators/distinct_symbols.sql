-- Distinct non-NULL symbols of the raw table.
SELECT DISTINCT symbol FROM raw_bars WHERE symbol IS NOT NULL
