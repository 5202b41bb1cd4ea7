-- However the nights are grouped into batches, the stream ends where the nightly job does.
SELECT * FROM silver_orders
