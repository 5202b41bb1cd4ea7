WITH members AS (
    SELECT *, strftime(signup_date, '%Y-%m') AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dim_customer
),
months AS (
    SELECT
        cohort_month, date_diff('month', signup_date, order_date)::INT AS months_since, cohort_size,
        count(DISTINCT customer_id) AS active_customers, sum(gross_revenue) AS gross_revenue
    FROM billable_sales
    JOIN members USING (customer_id)
    WHERE months_since >= 0
    GROUP BY ALL
)
SELECT
    * EXCLUDE (gross_revenue), active_customers / cohort_size AS retention, gross_revenue,
    sum(gross_revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_revenue
FROM months
