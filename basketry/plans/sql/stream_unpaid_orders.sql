-- Completed orders with lines but without a payment within an hour; a payment of unknown time counts as in time.
SELECT DISTINCT o.order_id, o.customer_id, o.ordered_at, o.ordered_at + INTERVAL 60 MINUTE AS due_at
FROM shop_orders o
WHERE o.status = 'completed'
  AND EXISTS (SELECT 1 FROM shop_order_lines l WHERE l.order_id = o.order_id)
  AND NOT EXISTS (
    SELECT 1 FROM shop_payments p
    WHERE p.order_id = o.order_id AND (p.paid_at IS NULL OR p.paid_at <= o.ordered_at + INTERVAL 60 MINUTE))
