WITH o AS (SELECT DISTINCT * FROM shop_orders),
     m AS (SELECT DISTINCT customer_id, date_trunc('month', ordered_at AT TIME ZONE 'UTC')::DATE AS month
           FROM o WHERE status = 'completed'),
     f AS (SELECT customer_id, MIN(month) AS cohort_month FROM m GROUP BY 1)
SELECT m.customer_id, f.cohort_month,
       ((year(m.month) - year(f.cohort_month)) * 12 + month(m.month) - month(f.cohort_month))::INTEGER
         AS month_number
FROM m JOIN f USING (customer_id)
