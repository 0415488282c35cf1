WITH o AS (SELECT DISTINCT * FROM shop_orders),
     f AS (SELECT customer_id, MIN(ordered_at) AS t FROM o WHERE status = 'completed' GROUP BY 1)
SELECT customer_id, t AS first_ordered_at,
       CAST(t AT TIME ZONE 'UTC' AS DATE) AS first_order_date,
       date_trunc('month', t AT TIME ZONE 'UTC')::DATE AS cohort_month
FROM f
