WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM shop_order_lines),
     a AS (
       SELECT o.customer_id, COUNT(DISTINCT o.order_id) AS orders,
              SUM(l.quantity * l.unit_price * (1 - l.discount_pct)) AS rev
       FROM o JOIN l USING (order_id) WHERE o.status = 'completed' GROUP BY 1),
     r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY rev DESC, customer_id) AS rk FROM a)
SELECT rk::INTEGER AS rank, customer_id, orders::BIGINT AS orders, CAST(ROUND(rev, 2) AS DECIMAL(38, 2)) AS revenue
FROM r WHERE rk <= 100
ORDER BY 1
