-- Kept header columns of each 'ok' delivery and the raw column each becomes.
WITH e AS (
    SELECT delivery_id, header, unnest(generate_series(1, len(header))) AS position
    FROM deliveries WHERE status = 'ok'
), n AS (
    SELECT delivery_id, header, position, header[position] AS source_name FROM e
), m(source_name, target_name) AS (
    VALUES ('Date', 'date'), ('Open', 'open'), ('High', 'high'), ('Low', 'low'),
           ('Close', 'close'), ('Volume', 'volume'), ('Adj Close', 'adj_close')
)
SELECT n.delivery_id, n.source_name, m.target_name, CAST(n.position AS INTEGER) AS position
FROM n JOIN m USING (source_name)
WHERE list_position(n.header, n.source_name) = n.position
