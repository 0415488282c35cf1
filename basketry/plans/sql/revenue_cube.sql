WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM shop_order_lines),
     p AS (SELECT DISTINCT * FROM shop_products),
     lc AS (
       SELECT * FROM (
         SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
                                      ORDER BY registered_at DESC NULLS LAST, city ASC NULLS FIRST,
                                               acquisition_channel ASC NULLS FIRST) AS rn
         FROM (SELECT DISTINCT * FROM shop_customers)) WHERE rn = 1),
     j AS (
       SELECT date_trunc('month', o.ordered_at AT TIME ZONE 'UTC')::DATE AS month, p.category,
              lc.acquisition_channel AS channel, o.order_id,
              l.quantity * l.unit_price * (1 - l.discount_pct) AS rev
       FROM o JOIN l USING (order_id) JOIN p USING (product_id)
       LEFT JOIN lc ON lc.customer_id = o.customer_id
       WHERE o.status = 'completed')
SELECT GROUPING(month, category, channel)::INTEGER AS level, month, category, channel,
       COUNT(DISTINCT order_id)::BIGINT AS orders,
       CAST(ROUND(SUM(rev), 2) AS DECIMAL(38, 2)) AS revenue
FROM j
GROUP BY CUBE (month, category, channel)
