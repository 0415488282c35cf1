SELECT DISTINCT o.order_id, o.customer_id, o.ordered_at
FROM shop_orders o
WHERE o.status = 'completed'
  AND NOT EXISTS (SELECT 1 FROM shop_order_lines l WHERE l.order_id = o.order_id)
