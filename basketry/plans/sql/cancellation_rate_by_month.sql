WITH o AS (SELECT DISTINCT * FROM shop_orders),
     a AS (
       SELECT date_trunc('month', ordered_at AT TIME ZONE 'UTC')::DATE AS month,
              (COUNT(DISTINCT order_id))::HUGEINT AS orders,
              (COUNT(*) FILTER (WHERE status = 'completed'))::HUGEINT AS completed,
              (COUNT(*) FILTER (WHERE status = 'cancelled'))::HUGEINT AS cancelled
       FROM o GROUP BY 1)
SELECT month, orders::BIGINT AS orders, completed::BIGINT AS completed, cancelled::BIGINT AS cancelled,
       (orders - completed - cancelled)::BIGINT AS other,
       CASE WHEN completed + cancelled = 0 THEN NULL
            ELSE CAST(CAST((2000 * cancelled + completed + cancelled) // (2 * (completed + cancelled))
                           AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(38, 1)) END AS cancel_rate_pct
FROM a
ORDER BY 1
