WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM shop_order_lines),
     v AS (
       SELECT o.order_id, date_trunc('month', o.ordered_at AT TIME ZONE 'UTC')::DATE AS month,
              SUM(l.quantity * l.unit_price * (1 - l.discount_pct)) AS value
       FROM o JOIN l USING (order_id) WHERE o.status = 'completed' GROUP BY 1, 2)
SELECT order_id, month, CAST(ROUND(value, 2) AS DECIMAL(38, 2)) AS order_value
FROM v
WHERE ('0x' || substr(md5('42:sample:' || order_id), 1, 13))::BIGINT::DOUBLE / 4503599627370496.0 < 0.01
