SELECT * EXCLUDE (raw)
FROM read_supplier_prices
