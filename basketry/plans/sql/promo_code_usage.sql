WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM shop_order_lines),
     s AS (
       SELECT o.order_id, o.customer_id,
              CASE WHEN trim(o.promo_code) = '' THEN NULL ELSE upper(trim(o.promo_code)) END AS code,
              l.quantity * l.unit_price * (1 - l.discount_pct) AS rev
       FROM o JOIN l USING (order_id) WHERE o.status = 'completed'),
     a AS (
       SELECT code, COUNT(DISTINCT order_id)::HUGEINT AS orders, COUNT(DISTINCT customer_id) AS buyers,
              ROUND(SUM(rev), 2) AS revenue
       FROM s GROUP BY 1),
     u AS (SELECT *, CAST(revenue * 100 AS HUGEINT) AS ru, SUM(orders) OVER () AS total FROM a)
SELECT code, orders::BIGINT AS orders, buyers::BIGINT AS buyers, CAST(revenue AS DECIMAL(38, 2)) AS revenue,
       CAST(CAST(sign(ru) * ((200 * abs(ru) + 100 * orders) // (200 * orders)) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(38, 2)) AS avg_order_value,
       CAST(CAST((2000 * orders + total) // (2 * total) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(38, 1))
         AS order_share_pct
FROM u
