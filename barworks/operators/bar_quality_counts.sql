-- Validation counts over the raw table; NaN counts as missing.
WITH b AS (
    SELECT date, symbol,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS o,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS h,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS l,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS c
    FROM raw_bars
)
SELECT count(*) AS rows_checked,
       count(*) FILTER (WHERE least(o, h, l, c) < 0) AS negative_prices,
       count(*) FILTER (WHERE h < l) AS inconsistent_hl,
       CAST(coalesce(sum(CAST(date IS NULL AS INTEGER) + CAST(symbol IS NULL AS INTEGER)
                + CAST(o IS NULL AS INTEGER) + CAST(c IS NULL AS INTEGER)), 0) AS BIGINT) AS missing_values
FROM b
