WITH n AS (
  SELECT 'customers' AS table_name, c AS column_name, customer_id AS id
  FROM shop_customers,
       unnest([CASE WHEN customer_id IS NULL THEN 'customer_id' END,
               CASE WHEN registered_at IS NULL THEN 'registered_at' END,
               CASE WHEN city IS NULL THEN 'city' END,
               CASE WHEN acquisition_channel IS NULL THEN 'acquisition_channel' END]) AS u(c)
  UNION ALL
  SELECT 'products', c, product_id
  FROM shop_products,
       unnest([CASE WHEN product_id IS NULL THEN 'product_id' END,
               CASE WHEN product_name IS NULL THEN 'product_name' END,
               CASE WHEN category IS NULL THEN 'category' END,
               CASE WHEN unit_price IS NULL THEN 'unit_price' END,
               CASE WHEN unit_cost IS NULL THEN 'unit_cost' END]) AS u(c)
  UNION ALL
  SELECT 'orders', c, order_id
  FROM shop_orders,
       unnest([CASE WHEN order_id IS NULL THEN 'order_id' END,
               CASE WHEN customer_id IS NULL THEN 'customer_id' END,
               CASE WHEN ordered_at IS NULL THEN 'ordered_at' END,
               CASE WHEN status IS NULL THEN 'status' END]) AS u(c)
  UNION ALL
  SELECT 'order_items', c, order_item_id
  FROM shop_order_lines,
       unnest([CASE WHEN order_item_id IS NULL THEN 'order_item_id' END,
               CASE WHEN order_id IS NULL THEN 'order_id' END,
               CASE WHEN product_id IS NULL THEN 'product_id' END,
               CASE WHEN quantity IS NULL THEN 'quantity' END,
               CASE WHEN unit_price IS NULL THEN 'unit_price' END,
               CASE WHEN discount_pct IS NULL THEN 'discount_pct' END]) AS u(c)
  UNION ALL
  SELECT 'payments', c, payment_id
  FROM shop_payments,
       unnest([CASE WHEN payment_id IS NULL THEN 'payment_id' END,
               CASE WHEN order_id IS NULL THEN 'order_id' END,
               CASE WHEN paid_at IS NULL THEN 'paid_at' END,
               CASE WHEN payment_method IS NULL THEN 'payment_method' END,
               CASE WHEN amount IS NULL THEN 'amount' END]) AS u(c)
  UNION ALL
  SELECT 'returns', c, return_id
  FROM shop_refunds,
       unnest([CASE WHEN return_id IS NULL THEN 'return_id' END,
               CASE WHEN order_item_id IS NULL THEN 'order_item_id' END,
               CASE WHEN returned_at IS NULL THEN 'returned_at' END,
               CASE WHEN reason IS NULL THEN 'reason' END,
               CASE WHEN refunded_amount IS NULL THEN 'refunded_amount' END]) AS u(c))
SELECT table_name, column_name, id, COUNT(*)::BIGINT AS null_rows
FROM n WHERE column_name IS NOT NULL
GROUP BY 1, 2, 3
