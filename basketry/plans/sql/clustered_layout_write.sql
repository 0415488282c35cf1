SELECT 'orders_by_customer' AS layout, COUNT(*)::BIGINT AS rows FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'completed_orders_by_time', COUNT(*)::BIGINT FROM (SELECT DISTINCT * FROM shop_orders) WHERE status = 'completed'
UNION ALL
SELECT 'lines_by_order', COUNT(*)::BIGINT FROM (SELECT DISTINCT * FROM shop_order_lines)
UNION ALL
SELECT 'returns_by_line', COUNT(*)::BIGINT FROM (SELECT DISTINCT * FROM shop_refunds)
