SELECT seq, batch_id, is_corrupt, operation_id, person_name, symbol, timestamp, exchange,
       currency, price, operation
FROM decoded
