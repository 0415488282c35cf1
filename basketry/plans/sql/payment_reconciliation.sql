WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM shop_order_lines),
     pay AS (SELECT DISTINCT * FROM shop_payments),
     owed AS (SELECT order_id, SUM(ROUND(quantity * unit_price * (1 - discount_pct), 2)) AS owed
              FROM l GROUP BY 1),
     paid AS (SELECT order_id, SUM(amount) AS paid, COUNT(*) AS n FROM pay GROUP BY 1),
     ids AS (SELECT order_id, status FROM o
             UNION ALL
             SELECT order_id, NULL FROM paid WHERE order_id NOT IN (SELECT order_id FROM o)),
     j AS (
       SELECT ids.order_id, ids.status AS order_status,
              CAST(CASE WHEN ids.status = 'completed' THEN COALESCE(owed.owed, 0) ELSE 0 END AS DECIMAL(38, 2)) AS owed,
              CAST(COALESCE(paid.paid, 0) AS DECIMAL(38, 2)) AS paid,
              COALESCE(paid.n, 0)::BIGINT AS payments
       FROM ids LEFT JOIN paid USING (order_id) LEFT JOIN owed USING (order_id)
       WHERE ids.status = 'completed' OR paid.n IS NOT NULL)
SELECT order_id, order_status, owed, paid, payments,
       CASE WHEN paid = owed THEN 'matched'
            WHEN payments = 0 AND owed > 0 THEN 'unpaid'
            WHEN paid < owed THEN 'short'
            ELSE 'over' END AS state
FROM j
