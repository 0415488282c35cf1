WITH o AS (SELECT DISTINCT * FROM shop_orders),
     c AS (SELECT customer_id, epoch_us(ordered_at) AS t FROM o WHERE status = 'completed'),
     g AS (SELECT customer_id, t, t - LAG(t) OVER (PARTITION BY customer_id ORDER BY t) AS gap FROM c)
SELECT customer_id, COUNT(*)::BIGINT AS orders,
       ((MAX(t) - MIN(t))::DOUBLE / 86400000000.0::DOUBLE) / (COUNT(*) - 1) AS mean_gap_days,
       MAX(gap)::DOUBLE / 86400000000.0::DOUBLE AS max_gap_days
FROM g
GROUP BY 1
HAVING COUNT(*) >= 2
