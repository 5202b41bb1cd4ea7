SELECT unnest([1, 2]) AS run_number, *
FROM lake_fingerprint
