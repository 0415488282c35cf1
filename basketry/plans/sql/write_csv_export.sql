SELECT 'customers.csv' AS file_name, COUNT(*)::BIGINT AS records FROM shop_customers
UNION ALL SELECT 'products.csv', COUNT(*)::BIGINT FROM shop_products
UNION ALL SELECT 'orders.csv', COUNT(*)::BIGINT FROM shop_orders
UNION ALL SELECT 'order_items.csv', COUNT(*)::BIGINT FROM shop_order_lines
UNION ALL SELECT 'payments.csv', COUNT(*)::BIGINT FROM shop_payments
UNION ALL SELECT 'returns.csv', COUNT(*)::BIGINT FROM shop_refunds
