WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM shop_order_lines)
SELECT o.order_id, o.status, COUNT(*)::BIGINT AS line_count,
       CAST(SUM(l.quantity * l.unit_price * (1 - l.discount_pct)) AS DECIMAL(38, 6)) AS line_revenue
FROM o JOIN l ON l.order_id = o.order_id
WHERE o.status IS NULL OR o.status <> 'completed'
GROUP BY 1, 2
