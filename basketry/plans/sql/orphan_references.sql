SELECT 'orders' AS table_name, 'customer_id' AS column_name, customer_id AS key_value, COUNT(*)::BIGINT AS child_rows
FROM shop_orders WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'order_items', 'order_id', order_id, COUNT(*)::BIGINT
FROM shop_order_lines WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'order_items', 'product_id', product_id, COUNT(*)::BIGINT
FROM shop_order_lines WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'payments', 'order_id', order_id, COUNT(*)::BIGINT
FROM shop_payments WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'returns', 'order_item_id', order_item_id, COUNT(*)::BIGINT
FROM shop_refunds WHERE order_item_id IS NOT NULL
  AND order_item_id NOT IN (SELECT order_item_id FROM shop_order_lines WHERE order_item_id IS NOT NULL)
GROUP BY 3
