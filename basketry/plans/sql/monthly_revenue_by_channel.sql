WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM shop_order_lines),
     lc AS (
       SELECT * FROM (
         SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
                                      ORDER BY registered_at DESC NULLS LAST, city ASC NULLS FIRST,
                                               acquisition_channel ASC NULLS FIRST) AS rn
         FROM (SELECT DISTINCT * FROM shop_customers)) WHERE rn = 1)
SELECT date_trunc('month', o.ordered_at AT TIME ZONE 'UTC')::DATE AS month, lc.acquisition_channel AS channel,
       COUNT(DISTINCT o.customer_id)::BIGINT AS buyers, COUNT(DISTINCT o.order_id)::BIGINT AS orders,
       CAST(ROUND(SUM(l.quantity * l.unit_price * (1 - l.discount_pct)), 2) AS DECIMAL(38, 2)) AS revenue
FROM o JOIN l USING (order_id) LEFT JOIN lc ON lc.customer_id = o.customer_id
WHERE o.status = 'completed'
GROUP BY 1, 2
ORDER BY 1, 2
