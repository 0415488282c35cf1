SELECT 'shop_customers' AS table_name, (SELECT COUNT(*) FROM shop_customers)::BIGINT AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_customers))::BIGINT AS distinct_rows,
       ((SELECT COUNT(*) FROM shop_customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_customers)))::BIGINT AS removed
UNION ALL
SELECT 'shop_products', (SELECT COUNT(*) FROM shop_products)::BIGINT,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_products))::BIGINT,
       ((SELECT COUNT(*) FROM shop_products) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_products)))::BIGINT
UNION ALL
SELECT 'shop_orders', (SELECT COUNT(*) FROM shop_orders)::BIGINT,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders))::BIGINT,
       ((SELECT COUNT(*) FROM shop_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)))::BIGINT
UNION ALL
SELECT 'shop_order_lines', (SELECT COUNT(*) FROM shop_order_lines)::BIGINT,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_order_lines))::BIGINT,
       ((SELECT COUNT(*) FROM shop_order_lines) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_order_lines)))::BIGINT
UNION ALL
SELECT 'shop_payments', (SELECT COUNT(*) FROM shop_payments)::BIGINT,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_payments))::BIGINT,
       ((SELECT COUNT(*) FROM shop_payments) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_payments)))::BIGINT
UNION ALL
SELECT 'shop_refunds', (SELECT COUNT(*) FROM shop_refunds)::BIGINT,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_refunds))::BIGINT,
       ((SELECT COUNT(*) FROM shop_refunds) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_refunds)))::BIGINT
