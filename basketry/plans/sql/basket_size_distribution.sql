WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM shop_order_lines),
     b AS (
       SELECT o.order_id, COUNT(*) AS lc, SUM(l.quantity) AS units,
              SUM(l.quantity * l.unit_price * (1 - l.discount_pct)) AS rev
       FROM o JOIN l USING (order_id) WHERE o.status = 'completed' GROUP BY 1),
     a AS (SELECT lc, COUNT(*)::HUGEINT AS orders, SUM(units) AS units, ROUND(SUM(rev), 2) AS revenue
           FROM b GROUP BY 1),
     u AS (SELECT *, SUM(orders) OVER () AS total FROM a)
SELECT lc::BIGINT AS line_count, orders::BIGINT AS orders, units::BIGINT AS units,
       CAST(revenue AS DECIMAL(38, 2)) AS revenue,
       CAST(CAST((20000 * orders + total) // (2 * total) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2))
         AS order_share_pct
FROM u
ORDER BY 1
