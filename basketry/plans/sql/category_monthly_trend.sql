WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM shop_order_lines),
     p AS (SELECT DISTINCT * FROM shop_products),
     a AS (
       SELECT date_trunc('month', o.ordered_at AT TIME ZONE 'UTC')::DATE AS month, p.category,
              SUM(l.quantity) AS units, SUM(l.quantity * l.unit_price * (1 - l.discount_pct)) AS rev
       FROM o JOIN l USING (order_id) JOIN p USING (product_id)
       WHERE o.status = 'completed' GROUP BY 1, 2),
     u AS (
       SELECT *, RANK() OVER (PARTITION BY month ORDER BY rev DESC) AS rk,
              CAST(CAST(rev AS DECIMAL(38, 6)) * 1000000 AS HUGEINT) AS ru,
              CAST(CAST(SUM(rev) OVER (PARTITION BY month) AS DECIMAL(38, 6)) * 1000000 AS HUGEINT) AS tu
       FROM a)
SELECT month, category, units::BIGINT AS units, CAST(ROUND(rev, 2) AS DECIMAL(38, 2)) AS revenue,
       rk::INTEGER AS revenue_rank,
       CASE WHEN tu = 0 THEN NULL
            ELSE CAST(CAST(sign(ru) * sign(tu) * ((20 * abs(100 * ru) + abs(tu)) // (2 * abs(tu)))
                           AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(38, 1)) END AS revenue_share_pct
FROM u
ORDER BY 1, 5, 2
