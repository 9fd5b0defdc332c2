-- Each run's request list split on ',' into trimmed items, numbered from 1.
WITH s AS (
    SELECT run_id, string_split(symbols_requested, ',') AS parts
    FROM load_runs WHERE symbols_requested IS NOT NULL AND symbols_requested <> ''
), e AS (
    SELECT run_id, parts, unnest(generate_series(1, len(parts))) AS position FROM s
)
SELECT run_id, CAST(position AS INTEGER) AS position,
       trim(parts[position], chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS symbol
FROM e
