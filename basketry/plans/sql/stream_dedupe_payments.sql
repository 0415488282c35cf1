SELECT DISTINCT payment_id, order_id, paid_at, payment_method, amount FROM shop_payments
