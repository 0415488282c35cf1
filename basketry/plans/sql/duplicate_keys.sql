WITH d AS (
  SELECT 'customers' AS table_name, customer_id AS id, COUNT(*) AS occurrences,
         COUNT(DISTINCT (customer_id, registered_at, city, acquisition_channel)) AS versions
  FROM shop_customers GROUP BY 2
  UNION ALL
  SELECT 'products', product_id, COUNT(*), COUNT(DISTINCT (product_id, product_name, category, unit_price, unit_cost))
  FROM shop_products GROUP BY 2
  UNION ALL
  SELECT 'orders', order_id, COUNT(*),
         COUNT(DISTINCT (order_id, customer_id, ordered_at, status, delivery_days, promo_code))
  FROM shop_orders GROUP BY 2
  UNION ALL
  SELECT 'order_items', order_item_id, COUNT(*),
         COUNT(DISTINCT (order_item_id, order_id, product_id, quantity, unit_price, discount_pct))
  FROM shop_order_lines GROUP BY 2
  UNION ALL
  SELECT 'payments', payment_id, COUNT(*),
         COUNT(DISTINCT (payment_id, order_id, paid_at, payment_method, amount))
  FROM shop_payments GROUP BY 2
  UNION ALL
  SELECT 'returns', return_id, COUNT(*),
         COUNT(DISTINCT (return_id, order_item_id, returned_at, reason, refunded_amount))
  FROM shop_refunds GROUP BY 2)
SELECT table_name, id, occurrences::BIGINT AS occurrences, versions::BIGINT AS versions
FROM d WHERE occurrences > 1
