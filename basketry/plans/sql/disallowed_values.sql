SELECT 'customers' AS table_name, 'acquisition_channel' AS column_name, acquisition_channel AS value,
       COUNT(*)::BIGINT AS rows
FROM shop_customers
WHERE acquisition_channel NOT IN ('organic', 'paid_search', 'social', 'email', 'referral')
GROUP BY 3
UNION ALL
SELECT 'orders', 'status', status, COUNT(*)::BIGINT
FROM shop_orders WHERE status NOT IN ('completed', 'cancelled') GROUP BY 3
UNION ALL
SELECT 'payments', 'payment_method', payment_method, COUNT(*)::BIGINT
FROM shop_payments WHERE payment_method NOT IN ('card', 'sbp', 'wallet', 'cash') GROUP BY 3
UNION ALL
SELECT 'returns', 'reason', reason, COUNT(*)::BIGINT
FROM shop_refunds WHERE reason NOT IN ('damaged', 'wrong_item', 'quality', 'changed_mind') GROUP BY 3
