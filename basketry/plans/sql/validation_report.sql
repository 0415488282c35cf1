SELECT 'customers' AS table_name, 'unique:customer_id' AS rule,
       COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM shop_customers GROUP BY customer_id HAVING COUNT(*) > 1)), 0)::BIGINT AS violations
UNION ALL
SELECT 'customers', 'not_null:customer_id', (SELECT COUNT(*) FROM shop_customers WHERE customer_id IS NULL)::BIGINT
UNION ALL
SELECT 'customers', 'not_null:registered_at', (SELECT COUNT(*) FROM shop_customers WHERE registered_at IS NULL)::BIGINT
UNION ALL
SELECT 'customers', 'not_null:city', (SELECT COUNT(*) FROM shop_customers WHERE city IS NULL)::BIGINT
UNION ALL
SELECT 'customers', 'not_null:acquisition_channel', (SELECT COUNT(*) FROM shop_customers WHERE acquisition_channel IS NULL)::BIGINT
UNION ALL
SELECT 'customers', 'allowed:acquisition_channel',
       (SELECT COUNT(*) FROM shop_customers WHERE acquisition_channel IS NOT NULL AND acquisition_channel NOT IN ('organic', 'paid_search', 'social', 'email', 'referral'))::BIGINT
UNION ALL
SELECT 'products' AS table_name, 'unique:product_id' AS rule,
       COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM shop_products GROUP BY product_id HAVING COUNT(*) > 1)), 0)::BIGINT AS violations
UNION ALL
SELECT 'products', 'not_null:product_id', (SELECT COUNT(*) FROM shop_products WHERE product_id IS NULL)::BIGINT
UNION ALL
SELECT 'products', 'not_null:product_name', (SELECT COUNT(*) FROM shop_products WHERE product_name IS NULL)::BIGINT
UNION ALL
SELECT 'products', 'not_null:category', (SELECT COUNT(*) FROM shop_products WHERE category IS NULL)::BIGINT
UNION ALL
SELECT 'products', 'not_null:unit_price', (SELECT COUNT(*) FROM shop_products WHERE unit_price IS NULL)::BIGINT
UNION ALL
SELECT 'products', 'not_null:unit_cost', (SELECT COUNT(*) FROM shop_products WHERE unit_cost IS NULL)::BIGINT
UNION ALL
SELECT 'products', 'range:unit_price', (SELECT COUNT(*) FROM shop_products WHERE unit_price <= 0)::BIGINT
UNION ALL
SELECT 'products', 'range:unit_cost', (SELECT COUNT(*) FROM shop_products WHERE unit_cost < 0)::BIGINT
UNION ALL
SELECT 'orders' AS table_name, 'unique:order_id' AS rule,
       COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM shop_orders GROUP BY order_id HAVING COUNT(*) > 1)), 0)::BIGINT AS violations
UNION ALL
SELECT 'orders', 'foreign_key:customer_id',
       (SELECT COUNT(*) FROM shop_orders c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers p WHERE p.customer_id = c.customer_id))::BIGINT
UNION ALL
SELECT 'orders', 'not_null:order_id', (SELECT COUNT(*) FROM shop_orders WHERE order_id IS NULL)::BIGINT
UNION ALL
SELECT 'orders', 'not_null:customer_id', (SELECT COUNT(*) FROM shop_orders WHERE customer_id IS NULL)::BIGINT
UNION ALL
SELECT 'orders', 'not_null:ordered_at', (SELECT COUNT(*) FROM shop_orders WHERE ordered_at IS NULL)::BIGINT
UNION ALL
SELECT 'orders', 'not_null:status', (SELECT COUNT(*) FROM shop_orders WHERE status IS NULL)::BIGINT
UNION ALL
SELECT 'orders', 'allowed:status',
       (SELECT COUNT(*) FROM shop_orders WHERE status IS NOT NULL AND status NOT IN ('completed', 'cancelled'))::BIGINT
UNION ALL
SELECT 'orders', 'range:delivery_days', (SELECT COUNT(*) FROM shop_orders WHERE delivery_days < 0 OR delivery_days > 60)::BIGINT
UNION ALL
SELECT 'order_items' AS table_name, 'unique:order_item_id' AS rule,
       COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM shop_order_lines GROUP BY order_item_id HAVING COUNT(*) > 1)), 0)::BIGINT AS violations
UNION ALL
SELECT 'order_items', 'foreign_key:order_id',
       (SELECT COUNT(*) FROM shop_order_lines c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id))::BIGINT
UNION ALL
SELECT 'order_items', 'foreign_key:product_id',
       (SELECT COUNT(*) FROM shop_order_lines c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = c.product_id))::BIGINT
UNION ALL
SELECT 'order_items', 'not_null:order_item_id', (SELECT COUNT(*) FROM shop_order_lines WHERE order_item_id IS NULL)::BIGINT
UNION ALL
SELECT 'order_items', 'not_null:order_id', (SELECT COUNT(*) FROM shop_order_lines WHERE order_id IS NULL)::BIGINT
UNION ALL
SELECT 'order_items', 'not_null:product_id', (SELECT COUNT(*) FROM shop_order_lines WHERE product_id IS NULL)::BIGINT
UNION ALL
SELECT 'order_items', 'not_null:quantity', (SELECT COUNT(*) FROM shop_order_lines WHERE quantity IS NULL)::BIGINT
UNION ALL
SELECT 'order_items', 'not_null:unit_price', (SELECT COUNT(*) FROM shop_order_lines WHERE unit_price IS NULL)::BIGINT
UNION ALL
SELECT 'order_items', 'not_null:discount_pct', (SELECT COUNT(*) FROM shop_order_lines WHERE discount_pct IS NULL)::BIGINT
UNION ALL
SELECT 'order_items', 'range:quantity', (SELECT COUNT(*) FROM shop_order_lines WHERE quantity <= 0)::BIGINT
UNION ALL
SELECT 'order_items', 'range:unit_price', (SELECT COUNT(*) FROM shop_order_lines WHERE unit_price <= 0)::BIGINT
UNION ALL
SELECT 'order_items', 'range:discount_pct', (SELECT COUNT(*) FROM shop_order_lines WHERE discount_pct < 0 OR discount_pct > 1)::BIGINT
UNION ALL
SELECT 'payments' AS table_name, 'unique:payment_id' AS rule,
       COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM shop_payments GROUP BY payment_id HAVING COUNT(*) > 1)), 0)::BIGINT AS violations
UNION ALL
SELECT 'payments', 'foreign_key:order_id',
       (SELECT COUNT(*) FROM shop_payments c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id))::BIGINT
UNION ALL
SELECT 'payments', 'not_null:payment_id', (SELECT COUNT(*) FROM shop_payments WHERE payment_id IS NULL)::BIGINT
UNION ALL
SELECT 'payments', 'not_null:order_id', (SELECT COUNT(*) FROM shop_payments WHERE order_id IS NULL)::BIGINT
UNION ALL
SELECT 'payments', 'not_null:paid_at', (SELECT COUNT(*) FROM shop_payments WHERE paid_at IS NULL)::BIGINT
UNION ALL
SELECT 'payments', 'not_null:payment_method', (SELECT COUNT(*) FROM shop_payments WHERE payment_method IS NULL)::BIGINT
UNION ALL
SELECT 'payments', 'not_null:amount', (SELECT COUNT(*) FROM shop_payments WHERE amount IS NULL)::BIGINT
UNION ALL
SELECT 'payments', 'allowed:payment_method',
       (SELECT COUNT(*) FROM shop_payments WHERE payment_method IS NOT NULL AND payment_method NOT IN ('card', 'sbp', 'wallet', 'cash'))::BIGINT
UNION ALL
SELECT 'payments', 'range:amount', (SELECT COUNT(*) FROM shop_payments WHERE amount < 0)::BIGINT
UNION ALL
SELECT 'returns' AS table_name, 'unique:return_id' AS rule,
       COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM shop_refunds GROUP BY return_id HAVING COUNT(*) > 1)), 0)::BIGINT AS violations
UNION ALL
SELECT 'returns', 'foreign_key:order_item_id',
       (SELECT COUNT(*) FROM shop_refunds c WHERE c.order_item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_order_lines p WHERE p.order_item_id = c.order_item_id))::BIGINT
UNION ALL
SELECT 'returns', 'not_null:return_id', (SELECT COUNT(*) FROM shop_refunds WHERE return_id IS NULL)::BIGINT
UNION ALL
SELECT 'returns', 'not_null:order_item_id', (SELECT COUNT(*) FROM shop_refunds WHERE order_item_id IS NULL)::BIGINT
UNION ALL
SELECT 'returns', 'not_null:returned_at', (SELECT COUNT(*) FROM shop_refunds WHERE returned_at IS NULL)::BIGINT
UNION ALL
SELECT 'returns', 'not_null:reason', (SELECT COUNT(*) FROM shop_refunds WHERE reason IS NULL)::BIGINT
UNION ALL
SELECT 'returns', 'not_null:refunded_amount', (SELECT COUNT(*) FROM shop_refunds WHERE refunded_amount IS NULL)::BIGINT
UNION ALL
SELECT 'returns', 'allowed:reason',
       (SELECT COUNT(*) FROM shop_refunds WHERE reason IS NOT NULL AND reason NOT IN ('damaged', 'wrong_item', 'quality', 'changed_mind'))::BIGINT
UNION ALL
SELECT 'returns', 'range:refunded_amount', (SELECT COUNT(*) FROM shop_refunds WHERE refunded_amount < 0)::BIGINT
