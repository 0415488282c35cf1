WITH o AS (SELECT DISTINCT * FROM shop_orders),
     f AS (SELECT customer_id, date_trunc('month', MIN(ordered_at AT TIME ZONE 'UTC'))::DATE AS cohort_month,
                  COUNT(DISTINCT order_id) AS n
           FROM o WHERE status = 'completed' GROUP BY 1),
     a AS (SELECT cohort_month, COUNT(*)::HUGEINT AS buyers, (COUNT(*) FILTER (WHERE n >= 2))::HUGEINT AS rep
           FROM f GROUP BY 1)
SELECT cohort_month, buyers::BIGINT AS buyers, rep::BIGINT AS repeat_buyers,
       CAST(CAST((2000 * rep + buyers) // (2 * buyers) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(38, 1))
         AS repeat_rate_pct
FROM a
ORDER BY 1
