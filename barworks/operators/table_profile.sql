-- Per column of the raw table: position, name, type, non-missing cells, total rows.
SELECT * FROM (
    SELECT 1 AS position, 'date' AS column_name, 'date' AS data_type, count(date) AS non_missing, count(*) AS total_rows FROM raw_bars
    UNION ALL SELECT 2, 'symbol', 'string', count(symbol), count(*) FROM raw_bars
    UNION ALL SELECT 3, 'open', 'double', count(*) FILTER (WHERE open IS NOT NULL AND NOT isnan(open)), count(*) FROM raw_bars
    UNION ALL SELECT 4, 'high', 'double', count(*) FILTER (WHERE high IS NOT NULL AND NOT isnan(high)), count(*) FROM raw_bars
    UNION ALL SELECT 5, 'low', 'double', count(*) FILTER (WHERE low IS NOT NULL AND NOT isnan(low)), count(*) FROM raw_bars
    UNION ALL SELECT 6, 'close', 'double', count(*) FILTER (WHERE close IS NOT NULL AND NOT isnan(close)), count(*) FROM raw_bars
    UNION ALL SELECT 7, 'adj_close', 'double', count(*) FILTER (WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)), count(*) FROM raw_bars
    UNION ALL SELECT 8, 'volume', 'bigint', count(volume), count(*) FROM raw_bars
    UNION ALL SELECT 9, 'load_timestamp', 'timestamp', count(load_timestamp), count(*) FROM raw_bars
    UNION ALL SELECT 10, 'load_date', 'date', count(load_date), count(*) FROM raw_bars
)
