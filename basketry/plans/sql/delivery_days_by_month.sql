WITH o AS (SELECT DISTINCT * FROM shop_orders),
     d AS (SELECT date_trunc('month', ordered_at AT TIME ZONE 'UTC')::DATE AS month, delivery_days AS v
           FROM o WHERE status = 'completed' AND delivery_days IS NOT NULL),
     r AS (SELECT month, v, ROW_NUMBER() OVER (PARTITION BY month ORDER BY v) AS rn,
                  COUNT(*) OVER (PARTITION BY month) AS n
           FROM d)
SELECT month, n::BIGINT AS orders, AVG(v) AS mean_days,
       (MIN(v) FILTER (WHERE 2 * rn >= n))::INTEGER AS median_days,
       (MIN(v) FILTER (WHERE 10 * rn >= 9 * n))::INTEGER AS p90_days,
       MAX(v)::INTEGER AS max_days,
       (COUNT(*) FILTER (WHERE v > 60))::BIGINT AS over_limit
FROM r
GROUP BY month, n
ORDER BY month
