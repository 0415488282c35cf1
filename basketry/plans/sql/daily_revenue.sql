WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM shop_order_lines)
SELECT CAST(o.ordered_at AT TIME ZONE 'UTC' AS DATE) AS order_date,
       COUNT(DISTINCT o.order_id)::BIGINT AS orders,
       COUNT(DISTINCT o.customer_id)::BIGINT AS buyers,
       SUM(l.quantity)::BIGINT AS units,
       CAST(ROUND(SUM(l.quantity * l.unit_price * (1 - l.discount_pct)), 2) AS DECIMAL(38, 2)) AS revenue
FROM o JOIN l USING (order_id)
WHERE o.status = 'completed'
GROUP BY 1
ORDER BY 1
