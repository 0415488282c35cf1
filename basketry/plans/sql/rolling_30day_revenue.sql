WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM shop_order_lines),
     d AS (
       SELECT CAST(o.ordered_at AT TIME ZONE 'UTC' AS DATE) AS order_date,
              SUM(l.quantity * l.unit_price * (1 - l.discount_pct)) AS rev
       FROM o JOIN l USING (order_id) WHERE o.status = 'completed' GROUP BY 1),
     cal AS (SELECT unnest(generate_series((SELECT MIN(order_date) FROM d), (SELECT MAX(order_date) FROM d),
                                           INTERVAL 1 DAY))::DATE AS order_date),
     f AS (SELECT cal.order_date, d.rev FROM cal LEFT JOIN d ON d.order_date = cal.order_date)
SELECT order_date, CAST(ROUND(COALESCE(rev, 0), 2) AS DECIMAL(38, 2)) AS day_revenue,
       CAST(ROUND(COALESCE(SUM(rev) OVER w, 0), 2) AS DECIMAL(38, 2)) AS revenue_30d,
       (COUNT(rev) OVER w)::INTEGER AS active_days_30d
FROM f
WINDOW w AS (ORDER BY order_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
ORDER BY 1
