SELECT b.operation_id, b.person_name, b.symbol, b.timestamp, b.exchange, b.currency, b.price,
       b.operation, r.region, r.country_code, r.time_zone
FROM bronze b
LEFT JOIN exchange_regions r ON b.exchange = r.exchange
