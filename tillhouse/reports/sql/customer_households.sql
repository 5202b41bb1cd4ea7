WITH RECURSIVE sign_ins AS (
    SELECT DISTINCT session_id, customer_id FROM silver_web_events WHERE customer_id IS NOT NULL
),
anchored AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY session_id) FROM sign_ins),
links(one, other) AS (FROM anchored UNION SELECT #2, #1 FROM anchored),
-- A household's smallest id reaches all the others by way of greater ids alone.
reach(origin, customer_id) AS (
    SELECT customer_id, customer_id FROM sign_ins
    UNION
    SELECT origin, other FROM reach JOIN links ON one = customer_id WHERE other > origin
)
SELECT *, count(*) OVER (PARTITION BY household_id) AS household_size
FROM (SELECT customer_id, min(origin) AS household_id FROM reach GROUP BY customer_id)
