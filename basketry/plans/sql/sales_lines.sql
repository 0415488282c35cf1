WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM shop_order_lines)
SELECT l.order_item_id, l.order_id, o.customer_id, o.ordered_at, l.product_id, l.quantity,
       CAST(l.quantity * l.unit_price * (1 - l.discount_pct) AS DECIMAL(38, 6)) AS line_revenue
FROM l JOIN o ON l.order_id = o.order_id
WHERE o.status = 'completed'
