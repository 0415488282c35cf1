WITH o AS (SELECT DISTINCT * FROM shop_orders),
     m AS (SELECT DISTINCT customer_id, date_trunc('month', ordered_at AT TIME ZONE 'UTC')::DATE AS month
           FROM o WHERE status = 'completed'),
     f AS (SELECT customer_id, MIN(month) AS fm FROM m GROUP BY 1),
     cal AS (SELECT unnest(generate_series((SELECT MIN(month) FROM m), (SELECT MAX(month) FROM m),
                                           INTERVAL 1 MONTH))::DATE AS month),
     act AS (SELECT month, COUNT(*) AS active FROM m GROUP BY 1),
     nw AS (SELECT fm AS month, COUNT(*) AS new FROM f GROUP BY 1)
SELECT cal.month, COALESCE(act.active, 0)::BIGINT AS active_buyers, COALESCE(nw.new, 0)::BIGINT AS new_buyers,
       (SUM(COALESCE(nw.new, 0)) OVER (ORDER BY cal.month))::BIGINT AS cumulative_buyers
FROM cal LEFT JOIN act ON act.month = cal.month LEFT JOIN nw ON nw.month = cal.month
ORDER BY 1
