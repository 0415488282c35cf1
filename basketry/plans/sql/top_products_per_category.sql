WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM shop_order_lines),
     p AS (SELECT DISTINCT * FROM shop_products),
     a AS (
       SELECT p.category, l.product_id, SUM(l.quantity) AS units,
              SUM(l.quantity * l.unit_price * (1 - l.discount_pct)) AS rev
       FROM o JOIN l USING (order_id) JOIN p USING (product_id)
       WHERE o.status = 'completed' GROUP BY 1, 2),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY rev DESC, product_id) AS rk FROM a)
SELECT category, rk::INTEGER AS rank, product_id, units::BIGINT AS units,
       CAST(ROUND(rev, 2) AS DECIMAL(38, 2)) AS revenue
FROM r WHERE rk <= 5
ORDER BY 1, 2
