SELECT 'products' AS table_name, 'unit_price' AS column_name, product_id AS id,
       CAST(unit_price AS VARCHAR) AS value, COUNT(*)::BIGINT AS rows
FROM shop_products WHERE unit_price <= 0 GROUP BY 3, 4
UNION ALL
SELECT 'products', 'unit_cost', product_id, CAST(unit_cost AS VARCHAR), COUNT(*)::BIGINT
FROM shop_products WHERE unit_cost < 0 GROUP BY 3, 4
UNION ALL
SELECT 'orders', 'delivery_days', order_id, CAST(delivery_days AS VARCHAR), COUNT(*)::BIGINT
FROM shop_orders WHERE delivery_days NOT BETWEEN 0 AND 60 GROUP BY 3, 4
UNION ALL
SELECT 'order_items', 'quantity', order_item_id, CAST(quantity AS VARCHAR), COUNT(*)::BIGINT
FROM shop_order_lines WHERE quantity <= 0 GROUP BY 3, 4
UNION ALL
SELECT 'order_items', 'unit_price', order_item_id, CAST(unit_price AS VARCHAR), COUNT(*)::BIGINT
FROM shop_order_lines WHERE unit_price <= 0 GROUP BY 3, 4
UNION ALL
SELECT 'order_items', 'discount_pct', order_item_id, CAST(discount_pct AS VARCHAR), COUNT(*)::BIGINT
FROM shop_order_lines WHERE discount_pct NOT BETWEEN 0 AND 1 GROUP BY 3, 4
UNION ALL
SELECT 'payments', 'amount', payment_id, CAST(amount AS VARCHAR), COUNT(*)::BIGINT
FROM shop_payments WHERE amount < 0 GROUP BY 3, 4
UNION ALL
SELECT 'returns', 'refunded_amount', return_id, CAST(refunded_amount AS VARCHAR), COUNT(*)::BIGINT
FROM shop_refunds WHERE refunded_amount < 0 GROUP BY 3, 4
