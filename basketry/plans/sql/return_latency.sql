WITH r AS (SELECT DISTINCT * FROM shop_refunds),
     l AS (SELECT DISTINCT * FROM shop_order_lines),
     o AS (SELECT DISTINCT * FROM shop_orders),
     p AS (SELECT DISTINCT * FROM shop_products),
     j AS (
       SELECT p.category,
              CAST(r.returned_at AT TIME ZONE 'UTC' AS DATE) - CAST(o.ordered_at AT TIME ZONE 'UTC' AS DATE) AS d
       FROM r JOIN l USING (order_item_id)
       JOIN o ON o.order_id = l.order_id
       JOIN p ON p.product_id = l.product_id)
SELECT category, COUNT(*)::BIGINT AS returns, AVG(d) AS mean_days, MIN(d)::INTEGER AS min_days,
       MAX(d)::INTEGER AS max_days
FROM j GROUP BY 1
