WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM shop_order_lines)
SELECT o.order_id, o.customer_id, o.ordered_at, COUNT(*)::BIGINT AS line_count,
       CAST(SUM(l.quantity * l.unit_price * (1 - l.discount_pct)) AS DECIMAL(38, 6)) AS order_revenue
FROM l JOIN o ON l.order_id = o.order_id
WHERE o.status = 'completed'
GROUP BY 1, 2, 3
