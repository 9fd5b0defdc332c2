-- Requested items that loaded nothing.
SELECT run_id, delivery_id, symbol, status FROM deliveries WHERE status <> 'ok'
